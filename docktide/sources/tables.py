"""Read the Parquet tables in a data directory by name."""

from pyspark.sql import DataFrame, SparkSession

from docktide import schemas

TABLE_SCHEMAS = {
    "trips": schemas.TRIPS_SCHEMA,
    "trip_lines": schemas.FILE_LINES_SCHEMA,
    "trip_archives": schemas.ARCHIVES_SCHEMA,
    "weather_hours": schemas.WEATHER_SCHEMA,
    "weather_lines": schemas.FILE_LINES_SCHEMA,
    "station_hours": schemas.WEATHER_PANEL_SCHEMA,
    "panel_drafts": schemas.PANEL_DRAFTS_SCHEMA,
    "predictions": schemas.PREDICTIONS_SCHEMA,
    "tuning_trials": schemas.TUNING_TRIALS_SCHEMA,
    "run_reports": schemas.RUN_REPORTS_SCHEMA,
}


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its explicit schema to avoid a schema inference job."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )
