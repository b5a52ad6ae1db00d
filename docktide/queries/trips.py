"""Queries that transform raw trips into hourly time series per station."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docktide.functions.calendar import calendar_columns, day_name, day_type
from docktide.functions.clock import floor_hour, month_key
from docktide.operators import cleaning, flows, stations, weather
from docktide.operators.grid import Timeline, flow_grid
from docktide.plans.panels import lag_series
from docktide.schemas import (
    CYCLICAL_COLUMNS,
    FLOW_COUNT_COLUMNS,
    HISTORY_COLUMNS,
    STATION_HOUR_KEY,
    TARGET,
    WEATHER_FLAGS,
    WEATHER_MEASURES,
)
from docktide.sources.csv_tables import write_csv
from docktide.sources.tables import read_table
from docktide.sources.trip_files import TRIP_COLUMNS
from docktide.storage import materialize, new_scratch_path


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips with valid start and end timestamps, a duration of 1 to 1440 minutes, and a known destination."""
    cleaned_trips = cleaning.clean_trips(read_table(spark, data_dir, "trips"))
    return cleaned_trips.select(*TRIP_COLUMNS, "source_file", "duration_mins")


def cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw trips and the trips dropped by each cleaning rule."""
    return cleaning.cleaning_summary(read_table(spark, data_dir, "trips"))


def stations_to_remove(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the list of service stations and stations with 1 to 4 departures, sorted by name."""
    excluded_stations = stations.get_stations_to_remove(
        stations.compute_station_usage(clean_trips(spark, data_dir))
    )
    return write_csv(
        excluded_stations.orderBy("station"),
        f"{output_dir or new_scratch_path(spark)}/stations_removed",
    )


def trips_without_removed_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned trips that neither start nor end at a station on the removal list."""
    filtered_trips = stations.filter_trips_by_station_screening(
        clean_trips(spark, data_dir)
    )
    return filtered_trips.select(
        "ride_id",
        "started_at",
        "ended_at",
        "start_station_name",
        "end_station_name",
        "member_casual",
    )


def hourly_net_flow(
    spark: SparkSession, data_dir: str, arrival_time: str = flows.END_HOUR
) -> DataFrame:
    """Compute outflow, inflow and net demand per active station-hour. ``START_HOUR`` groups arrivals by start hour."""
    return flows.net_flow(clean_trips(spark, data_dir), arrival_time)


def station_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's mean coordinates across all of its trips."""
    return stations.station_coordinates(clean_trips(spark, data_dir))


def start_hour_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sparse flow table for the 18-column panel.

    Only trips with a known origin and destination are used. Both the departure and the arrival count in the start hour.
    """
    trips = cleaning.clean_trips(
        read_table(spark, data_dir, "trips"), cleaning.KNOWN_START_AND_END
    )
    activity = materialize(flows.hourly_activity(trips, flows.START_HOUR))
    return stations.attach_coordinates(
        activity.select(*STATION_HOUR_KEY, *FLOW_COUNT_COLUMNS),
        stations.compute_mean_coordinates(activity),
    )


def station_hour_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dense station-hour grid from the network's first flow to its last, filling missing counts with 0."""
    activity = materialize(flows.hourly_activity(clean_trips(spark, data_dir)))
    grid = flow_grid(
        activity,
        stations.compute_mean_coordinates(activity),
        Timeline.spanning(activity),
    )
    return grid.select(*STATION_HOUR_KEY, *FLOW_COUNT_COLUMNS, "lat", "lng")


def station_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly net demand with its 1, 2, 3 and 24-hour lags for each station that passes screening."""
    series = lag_series(
        stations.filter_trips_by_station_screening(clean_trips(spark, data_dir))
    )
    return series.select(*STATION_HOUR_KEY, TARGET, "lat", "lng", *HISTORY_COLUMNS)


def trip_calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive time keys, calendar fields and cyclical encodings for each trip with a valid start timestamp."""
    started_at = F.col("started_at")
    trips = cleaning.parse_trip_times(read_table(spark, data_dir, "trips")).filter(
        started_at.isNotNull()
    )
    return trips.withColumns(calendar_columns(started_at)).select(
        "ride_id",
        floor_hour(started_at).alias("datetime_hour"),
        "date",
        month_key(started_at).alias("month_key"),
        F.month("date").alias("month"),
        "hour",
        "day_of_week",
        day_name(F.col("day_of_week")).alias("day_name"),
        "is_weekend",
        day_type(started_at).alias("day_type"),
        *CYCLICAL_COLUMNS,
    )


def flows_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join hourly flows with same-hour weather and the previous hour's temperature and precipitation."""
    hourly_weather = weather.checked_weather(
        read_table(spark, data_dir, "weather_hours")
    )
    enriched_flows = weather.attach_weather(
        hourly_net_flow(spark, data_dir), hourly_weather
    )
    enriched_flows = weather.attach_previous_weather(
        enriched_flows, hourly_weather, ["temp_2m", "precip_mm"]
    )
    return enriched_flows.select(
        *STATION_HOUR_KEY,
        TARGET,
        *WEATHER_MEASURES,
        *WEATHER_FLAGS,
        "prev_temp_2m",
        "prev_precip_mm",
    )
