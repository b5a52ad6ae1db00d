"""Build a complete data directory of edge-case tables. All data, including the corrupted text, is synthetic."""

from datetime import datetime

import numpy as np
import pandas as pd
import pyarrow.parquet as pq

from docktide.sources.tables import TABLE_SCHEMAS
from tests import builders
from tests.builders import (
    TRIP_HEADER,
    generate_random_trips,
    scored_rows,
    make_station_series,
    make_trip,
    make_trip_csv,
)

# Names that differ only in case, whitespace or Unicode normalization form, names that need quoting, and two that sort
# differently by code point than by UTF-16 code unit.
EDGE_CASE_STATION_NAMES = (
    "Main St",
    "main st",
    " Main St ",
    "Café",
    "Cafe\u0301",
    'Mill, "Old" \\',
    "\uff21",
    "\U0001f6b2",
)


def make_edge_case_trips():
    """Return trips around New Year and the spring DST transition, with none in February."""
    trips = generate_random_trips(
        500, "2024-12-30", 5, EDGE_CASE_STATION_NAMES
    ) + generate_random_trips(
        300, "2025-03-08", 3, (*EDGE_CASE_STATION_NAMES, ""), seed=2
    )
    late_arriving_trips = [
        row | {"source_file": "202504-late.csv"}
        for row in generate_random_trips(
            40, "2024-12-31", 2, EDGE_CASE_STATION_NAMES, seed=3
        )
    ]
    route = {"start": "Main St", "end": "main st"}
    edge_cases = [
        make_trip("2025-03-09 01:59:30", "2025-03-09 02:00:30", **route),
        make_trip("2025-03-09 02:30:00", "2025-03-09 03:00:00.123456", **route),
        make_trip("2025-03-08 12:00:00", "2025-03-09 12:00:00", **route),
        make_trip("2025-03-08 12:00:00", "2025-03-09 12:00:00.000001", **route),
        make_trip("09:00:00.900", "09:01:00.100", **route),
        make_trip("11:00:00", "10:00:00", **route),
        *(
            make_trip(started_at, "12:00:00", **route)
            for started_at in (
                None,
                "",
                "2025",
                "2025-01-31T11:00:00",
                "2025-01-31 11:00",
            )
        ),
        *(
            make_trip(started_at, "12:00:00", **route)
            for started_at in (
                "11:00:00\n",
                "11:00:00Z",
                "11:00:00.1234567",
                "11:60:00",
            )
        ),
        make_trip("2025-01-30 24:00:00", "2025-02-30 01:00:00", **route),
        make_trip("08:00:00", "08:10:00", None, "Only Arrivals", member_casual=None),
        make_trip("08:00:00", "08:10:00", "Main St", None),
        make_trip("08:00:00", "08:10:00", end_lng=None, **route),
        make_trip(
            "17:00:00", "17:10:00", start_lat=None, member_casual="Member", **route
        ),
        make_trip("17:00:00", "17:10:00", "Main St", "Hubert St"),
        make_trip("17:00:00", "17:10:00", "Main St", "CHECK Point"),
        make_trip(
            "17:00:00",
            "17:10:00",
            "Main St",
            "Only Late",
            source_file="202503-late.csv",
        ),
        make_trip(
            "2025-03-12 10:00:00",
            "2025-03-12 11:10:00",
            source_file="202504-late.csv",
            **route,
        ),
        *[make_trip("08:30:00", "08:40:00", "Rare", "Main St")] * 4,
        *[
            make_trip(
                "08:30:00",
                "09:40:00",
                "Unplaced",
                "Main St",
                start_lat=None,
                start_lng=None,
            )
        ]
        * 5,
        *[
            make_trip(
                "2025-01-20 08:30:00",
                "2025-01-20 08:40:00",
                "TEST Dock",
                "Main St",
                start_lat=0.0,
            )
        ]
        * 6,
        *[make_trip("13:00:00", "13:30:00", "Main St", "Main St")] * 400,
    ]
    return trips + late_arriving_trips + edge_cases


def make_edge_case_trip_files():
    january = generate_random_trips(120, "2023-01-29", 2, EDGE_CASE_STATION_NAMES)
    march = generate_random_trips(80, "2023-03-01", 2, EDGE_CASE_STATION_NAMES)
    malformed_lines = [
        "short,classic_bike,2023-01-30 10:00:00",
        "",
        'x,NA,"NULL",N/A,"",1,NaN,2,north,1e999,1.5f, 7 ,member,surplus,fields',
        "#7,electric_bike",
        ",".join(TRIP_HEADER),
    ]
    return {
        "2022/202212-a.csv": make_trip_csv(january[:5]),
        "2023/202301-a.csv": make_trip_csv(january) + "\n".join(malformed_lines) + "\n",
        "2023/sent again + 100%/202301-a.csv": "\ufeff"
        + make_trip_csv(january[:20], line_end="\r\n"),
        "202303-b.csv": make_trip_csv(march, ["bike_no", *reversed(TRIP_HEADER)]),
        "2023/202303-few-columns.csv": '\ufeff"ride_id","end_lat"\nr1,1.5\nr1,1.5\n',
        "2023/EX-202301.csv": make_trip_csv(january[:3]),
        "2023/202301-a.CSV": make_trip_csv(january[:3]),
        "2023/202301-notes.txt": "Not a trip file.\n",
        "2024/202401-header-only.csv": make_trip_csv([]),
    }


def make_edge_case_weather_files():
    reordered_csv_lines = [
        "latitude,longitude",
        "40.0,-70.0",
        "",
        "cloud_cover_low (%),cloud_cover (%),pressure (hPa),temperature_2m (Â°C),time,rain (mm)",
        "1,2,990,-3.5,2023-03-01T05:00,NaN",
        "1,,990,cold,2023-03-12T02:00",
        "",
        "1,2,990,4,offline,0",
        "1,2,990,4,2023-02-30T05:00,0",
        "1,2,990,4,2023-03-01 06:00,0",
    ]
    return {
        "january.csv": builders.make_weather_csv("2023-01-28", 60),
        "more/march.csv": "\r\n".join(reordered_csv_lines),
    }


def make_edge_case_panel():
    """Return a panel of unequal-length series that end mid-day, with one constant and one all-null weather feature."""
    demand = np.random.default_rng(4).integers(-6, 7, 24 * 40)
    end = pd.Timestamp("2024-12-31 14:00")
    hours_by_station = dict(
        zip(EDGE_CASE_STATION_NAMES, (930, 930, 700, 366, 360, 100, 30, 30))
    )
    series = [
        make_station_series(
            name,
            demand[:hours],
            end - pd.Timedelta(hours=hours - 1),
            lat=40 + index / 1000,
            lng=-70.1,
        )
        for index, (name, hours) in enumerate(hours_by_station.items())
    ]
    series += [
        make_station_series("", demand[:50], "2024-11-25"),
        make_station_series("Idle", [0] * 300, "2024-12-18"),
    ]
    series += [
        make_station_series(f"Pop-up {i}", demand[i:][:2], "2024-12-27")
        for i in range(45)
    ]
    return pd.concat(series).assign(cloud_high=np.nan, cloud_mid=0.1, lng=-70.1)


def make_faulty_panels():
    """Return panels keyed by name. Each, except ``sound``, has one defect and is named after the check it must fail."""
    valid_df = (
        builders.make_synthetic_panel(stations=2, days=9)
        .query("datetime_hour >= '2024-11-05'")
        .reset_index(drop=True)
    )

    def corrupt_cell(column, value):
        panel = valid_df.copy()
        panel.loc[60, column] = value
        return panel

    latest_station_row = valid_df[
        valid_df.datetime_hour == valid_df.datetime_hour.max()
    ].head(1)
    daily_periodic_df = make_station_series("S0", np.tile(np.arange(24), 9)).iloc[24:]
    return {
        "sound": valid_df,
        "schema_complete": valid_df.assign(lng=np.nan),
        "no_key_duplicates": pd.concat([valid_df, *[latest_station_row] * 200]),
        "hourly_continuity": valid_df.drop(index=60),
        **{
            f"{name}_exact": corrupt_cell(name, 99)
            for name in ("lag_1h", "lag_2h", "lag_3h")
        },
        "lag_24h_exact": corrupt_cell("lag_24h", np.nan),
        "rolling_mean_exact": corrupt_cell(
            "rolling_mean_3h", valid_df.rolling_mean_3h[60] + 0.001
        ),
        "not_perfect_lag24_leakage": valid_df.assign(lag_24h=valid_df.net_demand),
        "not_all_station_hour_constant": daily_periodic_df,
        "cyclic_features_valid": corrupt_cell("day_sin", 2),
        "is_weekend_consistent": corrupt_cell("is_weekend", 1),
        "hour_range_valid": valid_df.query("hour < 23"),
        "day_range_valid": valid_df.query("day_of_week < 6"),
    }


def concat_panels_as_drafts(panels):
    """Concatenate the panels into a single drafts table in shuffled row order."""
    drafts = pd.concat(
        [panel.assign(dataset=name) for name, panel in panels.items()],
        ignore_index=True,
    )
    return drafts.assign(row_no=drafts.index).sample(frac=1, random_state=5)


def make_edge_case_drafts():
    panels = make_faulty_panels()
    scattered_nulls_df = panels["sound"].copy()
    for offset, column in enumerate(
        ["net_demand", "hour", "day_of_week", "is_weekend", "lag_1h", "hour_cos"]
    ):
        scattered_nulls_df[column] = scattered_nulls_df[column].mask(
            scattered_nulls_df.index % 17 == offset
        )
    null_columns_df = panels["sound"].head(3).assign(hour=np.nan, net_demand=np.nan)
    return concat_panels_as_drafts(
        panels | {"Övre/100% " * 40: scattered_nulls_df, "": null_columns_df}
    )


def make_edge_case_predictions():
    rng, rows = np.random.default_rng(6), []
    for station in (*EDGE_CASE_STATION_NAMES, *(f"Unknown {i}" for i in range(45))):
        y_true = rng.integers(-4, 5, 30).astype(float)
        rows += scored_rows(
            y_true, rng.normal(-2, 2, 30), 1, station, first_hour=datetime(2024, 12, 20)
        )
    rows = [row for index, row in enumerate(rows) if index % 31]
    for station in EDGE_CASE_STATION_NAMES:
        rows += scored_rows([2.0] * 4, [-3.0] * 4, 2, station)
    rows += scored_rows(
        [1.0, 2.0, 0.0, 3.0, 1.0],
        [None, float("nan"), float("inf"), float("-inf"), 1e9],
        1,
        "Wild",
    )
    rows += scored_rows(
        [1.0, 0.0], [0.5, 0.25], 1, "Main St", "train", datetime(2024, 11, 1)
    )
    rows += scored_rows([0.0, 0.0], [0.0, 0.0], 3, "Nowhere")
    rows += scored_rows([1.0], [2.0], 4, split="train") + scored_rows([1.0], [None], 5)
    return rows


def make_edge_case_reports():
    reports = [
        '{\n "test_mae": 0.5, "test_rmse": 1, "mae": 9\n}',
        '{"test_mae": "0.1", "test": {"mae": 5e-1, "rmse": null}, "rmse": 2.25}',
        '{"test": [1], "model_metrics": {"mae": 1, "rmse": 3}}',
        '{"baseline": {"mae": 1}, "rmse": 4}',
        '{"mae": true}',
        '{"test_mae": 0.2, "log": "cut o',
        '{"mae": 1} and more',
        '[{"mae": 1}]',
        "",
        None,
    ]
    reports += [f'{{"mae": {i % 7}}}' for i in range(90)]
    families = ("mlp", "mlp", "arimax")
    return [
        {"run_id": run_id, "family": families[run_id % 3], "report": report}
        for run_id, report in enumerate(reports)
    ]


def write_edge_case_tables(output_dir):
    weather = pd.concat(
        [
            builders.weather_hours("2024-12-31", 60),
            builders.weather_hours("2025-03-08", 50),
        ]
    )
    tables = {
        "trips": make_edge_case_trips(),
        "trip_lines": builders.make_file_line_rows(make_edge_case_trip_files()),
        "trip_archives": [],
        "weather_hours": weather[weather.index % 9 > 0],
        "weather_lines": builders.make_file_line_rows(make_edge_case_weather_files()),
        "station_hours": make_edge_case_panel(),
        "panel_drafts": make_edge_case_drafts(),
        "predictions": make_edge_case_predictions(),
        "tuning_trials": [],
        "run_reports": make_edge_case_reports(),
    }
    for name, rows in tables.items():
        pq.write_table(
            builders.make_arrow_table(rows, TABLE_SCHEMAS[name]),
            output_dir / f"{name}.parquet",
        )
