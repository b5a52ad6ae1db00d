"""Builders for small test inputs. All stations, trips and weather readings are synthetic."""

import io
import zipfile
from datetime import datetime

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema

from docktide import schemas

TRIP_HEADER = [name for name in schemas.TRIPS_SCHEMA.names if name != "source_file"]


def make_arrow_table(rows, schema):
    """Build an Arrow table from dicts or a pandas DataFrame. NaNs in a pandas DataFrame become nulls."""
    if isinstance(rows, pd.DataFrame):
        return pa.Table.from_pandas(rows[schema.names], preserve_index=False).cast(
            to_arrow_schema(schema)
        )
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_df(spark, rows, schema):
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_trip(started_at, ended_at, start="A", end="B", **overrides):
    """Build a raw trip record. Times without a date default to 2025-01-31."""
    times = [
        f"2025-01-31 {time}" if time and time[2:3] == ":" else time
        for time in (started_at, ended_at)
    ]
    values = [
        "ride",
        "classic_bike",
        *times,
        start,
        "1",
        end,
        "2",
        40.0,
        -70.0,
        41.0,
        -71.0,
        "member",
        "202501-a.csv",
    ]
    return dict(zip(schemas.TRIPS_SCHEMA.names, values)) | overrides


def make_trips_df(spark, trips):
    return make_df(spark, trips, schemas.TRIPS_SCHEMA)


def generate_random_trips(
    n_trips, start_date, days, stations=("A", "B", "C", "D"), seed=1
):
    """Generate valid trips with monthly source files, skewed so the first station gets a third or more of endpoints."""
    rng = np.random.default_rng(seed)
    trips = []
    for i in range(n_trips):
        start = pd.Timestamp(start_date) + pd.Timedelta(
            seconds=int(rng.integers(days * 86400))
        )
        end = start + pd.Timedelta(seconds=int(rng.integers(60, 7200)))
        endpoints = [
            stations[0 if rng.random() < 1 / 3 else rng.integers(len(stations))]
            for _ in range(2)
        ]
        overrides = {
            "ride_id": f"{seed}-{i}",
            "start_lat": round(40 + rng.random(), 4),
            "end_lng": round(-71 + rng.random(), 4),
            "member_casual": ("member", "casual")[i % 2],
            "source_file": f"{start:%Y%m}-a.csv",
        }
        trips.append(make_trip(str(start), str(end), *endpoints, **overrides))
    return trips


def make_trip_csv(trips, header=TRIP_HEADER, line_end="\n"):
    return pd.DataFrame(trips, columns=header).to_csv(
        index=False, lineterminator=line_end
    )


def make_weather_csv(first_hour, n_hours):
    header = "time,temperature_2m (°C),precipitation (mm),snowfall (cm)"
    times = pd.date_range(first_hour, periods=n_hours, freq="h")
    lines = [f"{time:%Y-%m-%dT%H:%M},{time.hour},{time.day % 2},0" for time in times]
    return "\n".join(["latitude,longitude", "40.0,-70.0", "", header, *lines]) + "\n"


def make_file_line_rows(files):
    """Convert ``{path: text}`` to one row per line."""
    return [
        {"path": path, "line_no": line_no, "line": line}
        for path, text in files.items()
        for line_no, line in enumerate(text.splitlines(), start=1)
    ]


def write_files(directory, files):
    for name, content in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(directory)


def make_zip_bytes(members, compression=zipfile.ZIP_DEFLATED):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def weather_hours(first_hour, n_hours, seed=2):
    """Generate hourly weather with about 5% missing values in each measure."""
    rng = np.random.default_rng(seed)
    values = np.maximum(
        rng.normal(0, 3, (n_hours, len(schemas.WEATHER_MEASURES))).round(1), 0
    )
    values[rng.random(values.shape) < 0.05] = np.nan
    weather = pd.DataFrame(values, columns=schemas.WEATHER_MEASURES)
    return weather.assign(
        datetime_hour=pd.date_range(first_hour, periods=n_hours, freq="h")
    )


def make_station_series(station, demand, first_hour="2024-11-04", lat=40.0, lng=-70.0):
    """Compute the 30 panel columns for one station from its hourly demand, using pandas."""
    panel = weather_hours(first_hour, len(demand)).assign(
        station=station, lat=lat, lng=lng
    )
    dt = panel.datetime_hour.dt
    panel = panel.assign(
        net_demand=np.asarray(demand, float),
        date=dt.date,
        hour=dt.hour,
        day_of_week=dt.dayofweek,
    )
    for name, angle in {
        "hour": 2 * np.pi * panel.hour / 24,
        "day": 2 * np.pi * panel.day_of_week / 7,
    }.items():
        panel[f"{name}_sin"], panel[f"{name}_cos"] = np.sin(angle), np.cos(angle)
    for name, lag_hours in schemas.LAGS.items():
        panel[name] = panel.net_demand.shift(lag_hours, fill_value=0)
    return panel.assign(
        rolling_mean_3h=(panel.lag_1h + panel.lag_2h + panel.lag_3h) / 3,
        is_weekend=(panel.day_of_week >= 5).astype(int),
        is_raining=(panel.precip_mm > 0).astype(int),
        is_snowing=(panel.snow_cm > 0).astype(int),
    )


def make_synthetic_panel(stations=3, days=28, seed=3):
    """Build a panel whose demand is a weekday-only daily sine wave of amplitude 5 plus unit-variance noise."""
    rng = np.random.default_rng(seed)
    hours = np.arange(days * 24)
    wave = 5 * np.sin(2 * np.pi * hours / 24) * (hours // 24 % 7 < 5)
    series = [
        make_station_series(
            f"S{i}", np.rint(wave + rng.normal(size=len(hours))) + 0.0, lat=40.0 + i
        )
        for i in range(stations)
    ]
    return pd.concat(series, ignore_index=True)


def make_panel_df(spark, rows):
    return make_df(spark, rows, schemas.WEATHER_PANEL_SCHEMA)


def perturb_test_week(panel, columns=("net_demand",)):
    """Return a copy of the panel with 1000 added to ``columns`` in the last seven days."""
    perturbed = panel.copy()
    perturbed.loc[
        panel.datetime_hour > panel.datetime_hour.max() - pd.Timedelta(days=7),
        list(columns),
    ] += 1000
    return perturbed


def scored_rows(
    y_true,
    y_pred,
    run_id=1,
    station="A",
    split="test",
    first_hour=datetime(2024, 12, 1),
):
    hours = pd.date_range(first_hour, periods=len(y_true), freq="h")
    rows = [
        (run_id, station, hour, split, *pair)
        for hour, *pair in zip(hours, y_true, y_pred)
    ]
    return [dict(zip(schemas.PREDICTIONS_SCHEMA.names, row)) for row in rows]
