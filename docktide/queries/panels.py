"""Queries that build training panels."""

from pyspark.sql import DataFrame, SparkSession

from docktide.operators.history import add_history_features, drop_warmup
from docktide.plans import panels
from docktide.schemas import STATION_HOUR_KEY, TARGET
from docktide.sources.tables import read_table
from docktide.sources.trip_files import DEFAULT_YEARS, trips_from_lines
from docktide.sources.weather_exports import parse_weather_lines
from docktide.storage import new_scratch_path


def weather_panel_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the dense 30-column panel from the trip and weather tables, along with its flows and summaries."""
    trips = read_table(spark, data_dir, "trips")
    weather = read_table(spark, data_dir, "weather_hours")
    return panels.build_weather_panel(
        trips, weather, output_dir or new_scratch_path(spark)
    )


def weather_panel_from_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the weather panel from the raw lines of the 2023-2025 monthly trip files and the weather exports."""
    trips = trips_from_lines(read_table(spark, data_dir, "trip_lines"), DEFAULT_YEARS)
    weather = parse_weather_lines(read_table(spark, data_dir, "weather_lines"))
    return panels.build_weather_panel(
        *panels.parse_once(trips, weather), output_dir or new_scratch_path(spark)
    )


def demand_panel_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and validate the 18-column panel from the trips table, unless target leakage is detected."""
    return panels.build_demand_panel(
        read_table(spark, data_dir, "trips"), output_dir or new_scratch_path(spark)
    )


def demand_panel_from_archives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and validate the demand panel from downloaded ZIP archives, unless target leakage is detected."""
    base_dir = output_dir or new_scratch_path(spark)
    trips = panels.trips_of_archives(
        read_table(spark, data_dir, "trip_archives"), base_dir
    )
    return panels.build_demand_panel(trips, base_dir)


def profile_panel_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write the 16-column panel that repeats the same hour-of-day profile on every date.

    If ``strict`` is set, an invalid timestamp fails the build.
    """
    trips = read_table(spark, data_dir, "trips")
    return panels.build_profile_panel(
        trips, output_dir or new_scratch_path(spark), strict=strict
    )


def panel_history_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the stored panel's history features from its target.

    Each station's first day is dropped because its lags are padded.
    """
    panel = read_table(spark, data_dir, "station_hours")
    return drop_warmup(add_history_features(panel.select(*STATION_HOUR_KEY, TARGET)))
