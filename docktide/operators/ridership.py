"""Exploratory ridership aggregations of clean trips by time and station."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docktide.functions.calendar import day_name, day_of_week, day_type
from docktide.functions.clock import floor_hour, month_label
from docktide.operators.flows import hour_of_day_activity
from docktide.operators.ordering import top_n_per_group
from docktide.operators.stations import compute_per_axis_mean_coordinates
from docktide.schemas import COORDINATE_COLUMNS, TARGET
from docktide.storage import materialize

RUSH_HOURS = (8, 17)


def count_trips_by_rider_type(trips: DataFrame) -> DataFrame:
    """Count trips per start hour and rider type. All time profiles are rolled up from this small table."""
    start_hour = floor_hour(F.col("started_at")).alias("datetime_hour")
    return trips.groupBy(start_hour, "member_casual").agg(
        F.count("*").alias("trip_count")
    )


def count_trips_by_hour(trips: DataFrame) -> DataFrame:
    """Count network-wide trips per start hour, omitting hours with no trips."""
    return trips.groupBy(floor_hour(F.col("started_at")).alias("datetime_hour")).agg(
        F.count("*").alias("trip_count")
    )


def aggregate_by_hour_and_rider_type(counts: DataFrame) -> DataFrame:
    """Sum trip counts by hour of day and rider type, excluding null rider types."""
    return _total(
        counts.dropna(subset="member_casual"),
        F.hour("datetime_hour").alias("hour"),
        "member_casual",
    )


def aggregate_by_hour_and_day_type(counts: DataFrame) -> DataFrame:
    """Sum trip counts by hour of day and day type (weekday or weekend). These are totals, not daily means."""
    return _total(
        counts,
        F.hour("datetime_hour").alias("hour"),
        day_type(F.col("datetime_hour")).alias("day_type"),
    )


def aggregate_by_weekday_and_rider_type(counts: DataFrame) -> DataFrame:
    """Sum trip counts by day of week and rider type, excluding null rider types."""
    day = day_of_week(F.col("datetime_hour"))
    with_rider_type = counts.dropna(subset="member_casual")
    return _total(
        with_rider_type,
        day.alias("day_of_week"),
        day_name(day).alias("day_name"),
        "member_casual",
    )


def pivot_profile(
    profile: DataFrame, pivot_col: str, values: Sequence[str]
) -> DataFrame:
    """Pivot an hourly profile to one row per hour and one ``<value>_trips`` column per value, filling gaps with 0."""
    counts = {
        value: F.when(F.col(pivot_col) == value, F.col("trip_count")).otherwise(0)
        for value in values
    }
    return profile.groupBy("hour").agg(
        *(F.sum(count).alias(f"{value}_trips") for value, count in counts.items())
    )


def summarize_trips_by_month(trips: DataFrame) -> DataFrame:
    """Compute the trip count, distinct start station count, and first and last start time per month."""
    return trips.groupBy(month_label(F.col("started_at")).alias("month")).agg(
        F.count("*").alias("trip_count"),
        F.count_distinct("start_station_name").alias("start_stations"),
        F.min("started_at").alias("first_start"),
        F.max("started_at").alias("last_start"),
    )


def get_top_stations(usage: DataFrame, n: int | None = 10) -> DataFrame:
    """Return the ``n`` busiest stations (all if None) by departures (side ``start``) and by arrivals (``end``)."""
    counts = usage.select(
        "station", F.col("departures").alias("start"), F.col("arrivals").alias("end")
    )
    active = counts.unpivot("station", ["start", "end"], "side", "trip_count").filter(
        F.col("trip_count") > 0
    )
    top_stations = top_n_per_group(
        active, n, "rank", [F.desc("trip_count"), "station"], by=["side"]
    )
    return top_stations.select(
        "side", F.col("rank").cast("int"), "station", "trip_count"
    )


def compute_station_imbalance(
    trips: DataFrame, hours: Sequence[int] = RUSH_HOURS
) -> DataFrame:
    """Classify stations as sinks (net inflow), sources (net outflow) or balanced for trips starting in ``hours``."""
    activity = materialize(hour_of_day_activity(trips))
    net_flow = F.col(TARGET)
    kind = (
        F.when(net_flow > 0, "sink").when(net_flow < 0, "source").otherwise("balanced")
    )
    imbalances = activity.filter(F.col("hour").isin(*hours)).withColumns(
        {"magnitude": F.abs(net_flow), "kind": kind}
    )
    # Safe to broadcast: at most one row per hour of day.
    hourly_max = F.broadcast(
        imbalances.groupBy("hour").agg(F.max("magnitude").alias("max_magnitude"))
    )
    enriched = imbalances.join(
        compute_per_axis_mean_coordinates(activity), "station"
    ).join(hourly_max, "hour")
    return enriched.select(
        "hour",
        "station",
        *COORDINATE_COLUMNS,
        TARGET,
        "magnitude",
        "kind",
        "max_magnitude",
    )


def _total(counts: DataFrame, *keys: Column | str) -> DataFrame:
    return counts.groupBy(*keys).agg(F.sum("trip_count").alias("trip_count"))
