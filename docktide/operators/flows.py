"""Departures and arrivals per station and hour.

Each trip is exploded into two endpoint rows in a single scan, and one aggregation counts both. Partial aggregation
reduces skew from busy stations before the shuffle, and no join between departures and arrivals is needed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docktide.functions.clock import floor_hour
from docktide.schemas import (
    COORDINATE_COLUMNS,
    FLOW_COUNT_COLUMNS,
    FLOWS_SCHEMA,
    TARGET,
)

# Timestamp columns that can be used to assign an arrival to an hour.
END_HOUR, START_HOUR = "ended_at", "started_at"


def trip_endpoints(trips: DataFrame, arrival_time_col: str = END_HOUR) -> DataFrame:
    """Explode each trip into two endpoint rows with ``is_start``, ``station``, ``time``, ``lat`` and ``lng``."""

    def endpoint_value(start_col: str, end_col: str) -> Column:
        return F.when(F.col("is_start"), F.col(start_col)).otherwise(F.col(end_col))

    return trips.withColumn("is_start", F.explode(F.lit([True, False]))).withColumns(
        {
            "station": endpoint_value("start_station_name", "end_station_name"),
            "time": endpoint_value("started_at", arrival_time_col),
            "lat": endpoint_value("start_lat", "end_lat"),
            "lng": endpoint_value("start_lng", "end_lng"),
        }
    )


def station_endpoints(trips: DataFrame, arrival_time_col: str = END_HOUR) -> DataFrame:
    """Return the trip endpoints with a non-null station."""
    return trip_endpoints(trips, arrival_time_col).filter(F.col("station").isNotNull())


def flow_counts() -> list[Column]:
    """Return endpoint aggregates for ``outflow``, ``inflow`` and ``net_demand`` (inflow minus outflow)."""
    outflow = F.count_if("is_start")
    inflow = F.count("*") - outflow
    return [
        outflow.alias("outflow"),
        inflow.alias("inflow"),
        (inflow - outflow).alias(TARGET),
    ]


def position_sums() -> list[Column]:
    """Return aggregates for the count and coordinate sums of endpoints that have both coordinates."""
    has_coordinates = F.col("lat").isNotNull() & F.col("lng").isNotNull()
    sums = (
        F.sum(F.when(has_coordinates, F.col(axis))).alias(f"{axis}_sum")
        for axis in COORDINATE_COLUMNS
    )
    return [F.count_if(has_coordinates).alias("observations"), *sums]


def hourly_activity(
    trips: DataFrame, arrival_time_col: str = END_HOUR, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate flows and coordinate sums per station-hour, so that both come from a single scan."""
    endpoints = station_endpoints(trips, arrival_time_col)
    station_hours = endpoints.groupBy(
        *by, "station", floor_hour(F.col("time")).alias("datetime_hour")
    )
    return station_hours.agg(*flow_counts(), *position_sums())


def net_flow(
    trips: DataFrame, arrival_time_col: str = END_HOUR, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate clean trips into flows per station, hour and ``by`` columns, omitting hours with no activity."""
    return hourly_activity(trips, arrival_time_col, by).select(*by, *FLOWS_SCHEMA.names)


def flow_totals() -> list[Column]:
    """Return aggregates that sum partial flow counts."""
    return [F.sum(name).alias(name) for name in FLOW_COUNT_COLUMNS]


def hour_of_day_activity(trips: DataFrame) -> DataFrame:
    """Aggregate flows per station and hour of day, with the sum and non-null count of each coordinate."""
    station_hours = station_endpoints(trips, START_HOUR).groupBy(
        "station", F.hour("time").alias("hour")
    )
    return station_hours.agg(
        *flow_counts(),
        *(F.sum(axis).alias(f"{axis}_sum") for axis in COORDINATE_COLUMNS),
        *(F.count(axis).alias(f"{axis}_count") for axis in COORDINATE_COLUMNS),
    )


def hour_of_day_profile(trips: DataFrame) -> DataFrame:
    """Sum flows per station and hour of day across all dates, assigning both endpoints to the trip's start hour."""
    return hour_of_day_activity(trips).select("station", "hour", *FLOW_COUNT_COLUMNS)


def monthly_flow_summary(flows: DataFrame) -> DataFrame:
    """Compute the row count, departures and arrivals per ``month_key`` of stored flows."""
    totals = (F.sum(name).alias(name) for name in ("outflow", "inflow"))
    return flows.groupBy("month_key").agg(F.count("*").alias("n_rows"), *totals)
