"""Exploratory ridership queries by hour, day, month, rider type, station and weather."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docktide.models.clusters import cluster_stations
from docktide.operators import cleaning, dispatch, flows, ridership, stations
from docktide.operators.weather import rain_effect
from docktide.plans.summaries import TripDigest, publish_summaries
from docktide.queries.trips import clean_trips
from docktide.sources.tables import read_table
from docktide.storage import new_scratch_path


def demand_by_rider_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count member and casual rider trips by hour of day."""
    return ridership.aggregate_by_hour_and_rider_type(
        ridership.count_trips_by_rider_type(clean_trips(spark, data_dir))
    )


def demand_by_day_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by hour of day, pivoted into weekday and weekend columns."""
    profile = ridership.aggregate_by_hour_and_day_type(
        ridership.count_trips_by_hour(clean_trips(spark, data_dir))
    )
    return ridership.pivot_profile(profile, "day_type", ["weekday", "weekend"])


def demand_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by day of week and rider type."""
    return ridership.aggregate_by_weekday_and_rider_type(
        ridership.count_trips_by_rider_type(clean_trips(spark, data_dir))
    )


def monthly_trip_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize monthly volume and coverage for trips with known start and end locations."""
    trips = read_table(spark, data_dir, "trips")
    return ridership.summarize_trips_by_month(
        cleaning.clean_trips(trips, cleaning.KNOWN_START_AND_END)
    )


def network_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hourly trips between stations that pass screening, omitting hours with no trips."""
    return ridership.count_trips_by_hour(
        stations.filter_trips_by_station_screening(clean_trips(spark, data_dir))
    )


def top_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest stations by departures and by arrivals."""
    return ridership.get_top_stations(
        stations.compute_station_usage(clean_trips(spark, data_dir))
    )


def hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each station's flows by hour of day across all dates."""
    return flows.hour_of_day_profile(clean_trips(spark, data_dir))


def imbalance_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return station coordinates and net flow at 8:00 and 17:00 for plotting on a map."""
    return ridership.compute_station_imbalance(clean_trips(spark, data_dir))


def rain_effect_on_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean departures in wet and dry hours by day type and hour of day."""
    hourly_counts = ridership.count_trips_by_hour(clean_trips(spark, data_dir))
    return rain_effect(hourly_counts, read_table(spark, data_dir, "weather_hours"))


def station_clusters(
    spark: SparkSession, data_dir: str, n_clusters: int = 8
) -> DataFrame:
    """Cluster stations by their coordinates."""
    return cluster_stations(
        stations.station_coordinates(clean_trips(spark, data_dir)), n_clusters
    )


def station_inventory_swing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stations by intraday inventory swing to identify those most likely to run empty or overflow."""
    return dispatch.inventory_swings(read_table(spark, data_dir, "station_hours"))


def trip_summary_publish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the exploration tables as CSV and return their counts as ``(summary, item, value)`` rows."""
    digest = TripDigest.of(read_table(spark, data_dir, "trips"))
    published_tables = publish_summaries(digest, output_dir or new_scratch_path(spark))
    item_value_columns = {
        "cleaning_summary": ("metric", "value"),
        "hourly_member_casual": (_append_hour_suffix("member_casual"), "trip_count"),
        "hourly_weekday_weekend": (_append_hour_suffix("day_type"), "trip_count"),
        "top_start_stations": ("station", "trip_count"),
        "top_end_stations": ("station", "trip_count"),
        "monthly_processing_summary": ("month_key", "n_rows"),
    }
    summary_dfs = (
        published_tables[name].select(F.lit(name), *columns)
        for name, columns in item_value_columns.items()
    )
    return reduce(DataFrame.union, summary_dfs).toDF("summary", "item", "value")


def _append_hour_suffix(column: str) -> Column:
    return F.concat(column, F.lit(":"), F.lpad(F.col("hour").cast("string"), 2, "0"))
