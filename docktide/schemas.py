"""Column names and fixed schemas of the tables that the library reads and writes."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TIMESTAMP_NTZ = TimestampNTZType()

STATION_HOUR_KEY = ("station", "datetime_hour")
COORDINATE_COLUMNS = ("lat", "lng")
TARGET = "net_demand"
FLOW_COUNT_COLUMNS = ("outflow", "inflow", TARGET)
CYCLICAL_COLUMNS = ("hour_sin", "hour_cos", "day_sin", "day_cos")
LAGS = {"lag_1h": 1, "lag_2h": 2, "lag_3h": 3, "lag_24h": 24}
HISTORY_COLUMNS = (*LAGS, "rolling_mean_3h")
MAX_LAG_HOURS = max(LAGS.values())
WEATHER_MEASURES = (
    "temp_2m",
    "rh_2m",
    "rain_mm",
    "snow_cm",
    "wind_kmh",
    "precip_mm",
    "cloud_cover",
    "cloud_low",
    "cloud_mid",
    "cloud_high",
)
WEATHER_FLAGS = ("is_raining", "is_snowing")
TRIP_COORDINATES = ("start_lat", "start_lng", "end_lat", "end_lng")


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


TRIPS_SCHEMA = build_schema(
    ride_id=STRING,
    rideable_type=STRING,
    started_at=STRING,
    ended_at=STRING,
    start_station_name=STRING,
    start_station_id=STRING,
    end_station_name=STRING,
    end_station_id=STRING,
    **dict.fromkeys(TRIP_COORDINATES, DOUBLE),
    member_casual=STRING,
    source_file=STRING,
)
FILE_LINES_SCHEMA = build_schema(path=STRING, line_no=LONG, line=STRING)
ARCHIVES_SCHEMA = build_schema(archive_name=STRING, content=BinaryType())
WEATHER_SCHEMA = build_schema(
    datetime_hour=TIMESTAMP_NTZ, **dict.fromkeys(WEATHER_MEASURES, DOUBLE)
)
FLOWS_SCHEMA = build_schema(
    station=STRING,
    datetime_hour=TIMESTAMP_NTZ,
    **dict.fromkeys(FLOW_COUNT_COLUMNS, LONG),
)

DEMAND_PANEL_SCHEMA = build_schema(
    station=STRING,
    date=DateType(),
    hour=INT,
    datetime_hour=TIMESTAMP_NTZ,
    is_weekend=INT,
    net_demand=DOUBLE,
    lat=DOUBLE,
    lng=DOUBLE,
    hour_sin=DOUBLE,
    hour_cos=DOUBLE,
    day_of_week=INT,
    day_sin=DOUBLE,
    day_cos=DOUBLE,
    **dict.fromkeys(HISTORY_COLUMNS, DOUBLE),
)
PROFILE_PANEL_SCHEMA = StructType(
    [f for f in DEMAND_PANEL_SCHEMA if f.name not in ("datetime_hour", "is_weekend")]
)
WEATHER_PANEL_SCHEMA = StructType(
    [
        *DEMAND_PANEL_SCHEMA,
        *WEATHER_SCHEMA[1:],
        *build_schema(**dict.fromkeys(WEATHER_FLAGS, INT)),
    ]
)
PANEL_SCHEMAS = {
    len(schema): schema
    for schema in (PROFILE_PANEL_SCHEMA, DEMAND_PANEL_SCHEMA, WEATHER_PANEL_SCHEMA)
}
PANEL_DRAFTS_SCHEMA = StructType(
    [*build_schema(row_no=LONG, dataset=STRING), *DEMAND_PANEL_SCHEMA]
)
DEMAND_SERIES_SCHEMA = StructType(
    [
        DEMAND_PANEL_SCHEMA[name]
        for name in (*STATION_HOUR_KEY, TARGET, *HISTORY_COLUMNS)
    ]
)

PREDICTIONS_SCHEMA = build_schema(
    run_id=LONG,
    station=STRING,
    datetime_hour=TIMESTAMP_NTZ,
    split=STRING,
    y_true=DOUBLE,
    y_pred=DOUBLE,
)
TUNING_TRIALS_SCHEMA = build_schema(
    run_id=LONG,
    trial=LONG,
    hidden_layer_sizes=STRING,
    alpha=STRING,
    learning_rate_init=STRING,
    batch_size=STRING,
    max_iter=STRING,
    val_mae=DOUBLE,
    val_rmse=DOUBLE,
    train_seconds=DOUBLE,
)
RUN_REPORTS_SCHEMA = build_schema(run_id=LONG, family=STRING, report=STRING)


def require_columns(df: DataFrame, required: Iterable[str]) -> None:
    """Raise ``ValueError`` listing any required columns missing from the DataFrame."""
    missing = [name for name in dict.fromkeys(required) if name not in df.columns]
    if missing:
        raise ValueError(f"Missing required columns: {', '.join(missing)}")
