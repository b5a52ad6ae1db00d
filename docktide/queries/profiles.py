"""Data profiling queries for the raw trips and the stored panel."""

from pyspark.sql import DataFrame, SparkSession

from docktide.operators import profiling
from docktide.operators.cleaning import parse_trip_times
from docktide.operators.correlation import correlation_matrix
from docktide.schemas import (
    CYCLICAL_COLUMNS,
    HISTORY_COLUMNS,
    STATION_HOUR_KEY,
    TARGET,
    TRIP_COORDINATES,
    WEATHER_FLAGS,
    WEATHER_MEASURES,
)
from docktide.sources.csv_tables import write_csv
from docktide.sources.tables import read_table
from docktide.storage import new_scratch_path

SUMMARIZED_COLUMNS = (TARGET, *HISTORY_COLUMNS, *WEATHER_MEASURES)
CORRELATED_COLUMNS = (
    *SUMMARIZED_COLUMNS,
    *WEATHER_FLAGS,
    "hour",
    "day_of_week",
    *CYCLICAL_COLUMNS,
    "lat",
    "lng",
)


def trip_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count and percentage for each column of the raw trips."""
    return profiling.profile_nulls(read_table(spark, data_dir, "trips"))


def trip_overview_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, time range and approximate distinct ride and station counts per monthly batch."""
    return profiling.summarize_monthly_batches(read_table(spark, data_dir, "trips"))


def trip_numeric_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for raw trip coordinates and durations, with approximate quartiles."""
    trips = parse_trip_times(read_table(spark, data_dir, "trips"))
    return profiling.compute_approx_summary(trips, [*TRIP_COORDINATES, "duration_mins"])


def duration_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the density of trip durations up to two hours, before and after cleaning."""
    return profiling.compute_duration_density(read_table(spark, data_dir, "trips"))


def panel_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the stored panel's size, time range and minimum and maximum rows per station."""
    return profiling.summarize_panel(read_table(spark, data_dir, "station_hours"))


def panel_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics and the fraction of zeros for the target, lag and weather columns."""
    return profiling.compute_exact_summary(
        read_table(spark, data_dir, "station_hours"), SUMMARIZED_COLUMNS
    )


def feature_correlation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the correlation matrix of the target and all features to CSV."""
    matrix = correlation_matrix(
        read_table(spark, data_dir, "station_hours"), CORRELATED_COLUMNS
    )
    return write_csv(
        matrix, f"{output_dir or new_scratch_path(spark)}/feature_correlation"
    )


def panel_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panel's first and last five rows, ordered by station and by time."""
    panel = read_table(spark, data_dir, "station_hours")
    return profiling.preview_panel(
        panel.select(*STATION_HOUR_KEY, TARGET, "lag_1h", "lag_24h")
    )
