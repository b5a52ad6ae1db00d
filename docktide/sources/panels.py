"""Read and write training panels with 16-, 18- and 30-column schemas, as Parquet or CSV."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docktide.functions.clock import combine_date_and_hour
from docktide.schemas import (
    STRING,
    TARGET,
    WEATHER_PANEL_SCHEMA,
    require_columns,
    build_schema,
)
from docktide.sources.csv_tables import READ_OPTIONS, read_csv, write_csv
from docktide.sources.monthly import MONTH_KEY, read_monthly_table, write_monthly_table
from docktide.storage import write_table

# "monthly" is Parquet partitioned by month, which supports incremental monthly loads.
PANEL_FORMATS = ("parquet", "monthly", "csv")
REQUIRED_COLUMNS = ("date", "station", TARGET)


def conform_to_schema(panel: DataFrame, schema: StructType) -> DataFrame:
    """Select, reorder and cast columns to match ``schema``."""
    require_columns(panel, schema.names)
    return panel.to(schema)


def write_panel(
    panel: DataFrame, path: str, schema: StructType, panel_format: str = "parquet"
) -> DataFrame:
    """Write a panel with the given schema, overwriting existing output, and read it back."""
    _validate_format(panel_format)
    panel = conform_to_schema(panel, schema)
    if panel_format == "monthly":
        write_monthly_table(panel, path)
        return read_monthly_table(panel.sparkSession, path, schema).drop(MONTH_KEY)
    return write_csv(panel, path) if panel_format == "csv" else write_table(panel, path)


def scan_panel(
    spark: SparkSession, path: str, panel_format: str = "parquet"
) -> DataFrame:
    """Read a panel without filtering rows, casting known columns to their expected types."""
    _validate_format(panel_format)
    types = {field.name: field.dataType for field in WEATHER_PANEL_SCHEMA}
    if panel_format == "csv":
        header = spark.read.options(**READ_OPTIONS).csv(path).columns
        return read_csv(
            spark,
            path,
            build_schema(**{name: types.get(name, STRING) for name in header}),
        )
    panel = spark.read.parquet(path).drop(MONTH_KEY)
    return panel.to(
        build_schema(
            **{
                field.name: types.get(field.name, field.dataType)
                for field in panel.schema
            }
        )
    )


def filter_valid_rows(
    panel: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Drop rows missing a date, station or target. Derive ``datetime_hour`` from date and hour if it is absent."""
    require_columns(panel, REQUIRED_COLUMNS)
    if "datetime_hour" not in panel.columns and "hour" in panel.columns:
        panel = panel.withColumn(
            "datetime_hour", combine_date_and_hour(F.col("date"), F.col("hour"))
        )
    require_columns(panel, columns or ())
    return panel.dropna(subset=REQUIRED_COLUMNS).select(*(columns or panel.columns))


def read_panel(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    panel_format: str = "parquet",
) -> DataFrame:
    """Read a panel for training, keeping only valid rows and the requested columns."""
    return filter_valid_rows(scan_panel(spark, path, panel_format), columns)


def _validate_format(panel_format: str) -> None:
    if panel_format not in PANEL_FORMATS:
        raise ValueError(
            f"Unknown panel format {panel_format!r}; choose from {PANEL_FORMATS}"
        )
