"""Incremental appends and backfills for a panel partitioned by month."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docktide.functions.clock import (
    month_key,
    parse_month_key,
    month_start,
    add_hours,
    time_literal,
)
from docktide.functions.text import extract_file_month
from docktide.operators.cleaning import clean_trips
from docktide.operators.flows import net_flow
from docktide.operators.grid import (
    BLOCK_KEY,
    Timeline,
    demand_series,
    demand_series_of_blocks,
)
from docktide.operators.weather import attach_weather, checked_weather
from docktide.plans.panels import with_calendar
from docktide.schemas import (
    COORDINATE_COLUMNS,
    DEMAND_SERIES_SCHEMA,
    HISTORY_COLUMNS,
    MAX_LAG_HOURS,
    LAGS,
    STATION_HOUR_KEY,
    TARGET,
    WEATHER_PANEL_SCHEMA,
)
from docktide.sources.monthly import (
    MONTH_KEY,
    read_monthly_table,
    overwrite_month_partitions,
    write_monthly_table,
)
from docktide.sources.panels import conform_to_schema
from docktide.storage import materialize, read_json, write_json, write_table

STATIONS_FOLDER = "_stations"


def get_next_month(panel: DataFrame) -> date:
    """Return the first day of the month after the panel's latest hour."""
    month = panel.agg(F.add_months(month_start(F.max("datetime_hour")), 1)).first()[0]
    if month is None:
        raise ValueError("An empty panel has no next month")
    return month


def append_month(
    panel_path: str, trips: DataFrame, weather: DataFrame, month: date
) -> DataFrame:
    """Append or overwrite one month partition of a stored 30-column panel, and return its rows.

    The month uses the stations from earlier months with their latest coordinates, and its lags look back into the last
    24 stored hours. The stations are saved to the panel's hidden ``_stations`` directory, so the next append reads
    only that snapshot and this month.
    """
    spark = trips.sparkSession
    partition_value = f"{month:%Y%m}"
    month = month.replace(day=1)
    previous_month = (month - timedelta(days=1)).replace(day=1)
    month_timeline = Timeline.of_months([month])
    hour = F.col("datetime_hour")
    first_hour = time_literal(month_timeline.first_hour)
    last_hour = time_literal(month_timeline.last_hour)

    history = read_monthly_table(spark, panel_path, WEATHER_PANEL_SCHEMA).filter(
        F.col(MONTH_KEY) < partition_value
    )
    previous_snapshot_path = f"{panel_path}/{STATIONS_FOLDER}/{previous_month:%Y%m}"
    if read_json(spark, f"{previous_snapshot_path}.json"):
        coordinates = spark.read.parquet(previous_snapshot_path)
    else:
        coordinates = history.groupBy("station").agg(
            *(F.max_by(axis, hour).alias(axis) for axis in COORDINATE_COLUMNS)
        )
    write_json(spark, f"{panel_path}/{STATIONS_FOLDER}/{partition_value}.json", None)
    stations = write_table(
        coordinates, f"{panel_path}/{STATIONS_FOLDER}/{partition_value}"
    )
    lookback = history.filter(
        (F.col(MONTH_KEY) == f"{previous_month:%Y%m}")
        & (hour >= add_hours(first_hour, -MAX_LAG_HOURS))
    )
    new_flows = net_flow(clean_trips(_prefilter_trips_by_month(trips, month))).filter(
        hour.between(first_hour, last_hour)
    )
    flows = lookback.select(*STATION_HOUR_KEY, TARGET).unionByName(
        new_flows.select(*STATION_HOUR_KEY, TARGET)
    )

    timeline = Timeline.of_months([previous_month, month]).starting_at(
        month_timeline.first_hour
    )
    month_panel = attach_weather(
        with_calendar(demand_series(flows, stations, timeline)),
        checked_weather(weather),
    )
    overwrite_month_partitions(
        conform_to_schema(month_panel, WEATHER_PANEL_SCHEMA), panel_path
    )
    write_json(
        spark,
        f"{panel_path}/{STATIONS_FOLDER}/{partition_value}.json",
        {"month": partition_value},
    )
    return (
        read_monthly_table(spark, panel_path, WEATHER_PANEL_SCHEMA)
        .filter(F.col(MONTH_KEY) == partition_value)
        .drop(MONTH_KEY)
    )


def is_late() -> Column:
    """Return a predicate for trips whose source file month is after their start month. Requires parsed timestamps."""
    return extract_file_month(F.col("source_file")) > month_key(F.col("started_at"))


def write_demand_series(flows: DataFrame, path: str) -> None:
    """Write each station's demand and history features over the time range of ``flows``, partitioned by month."""
    write_monthly_table(
        demand_series(
            flows, flows.select("station").distinct(), Timeline.spanning(flows)
        ),
        path,
    )


def backfill_demand_series(
    path: str, flows: DataFrame, late_flows: DataFrame
) -> DataFrame:
    """Backfill the stored series to match ``flows``, where ``late_flows`` is the subset not yet applied.

    Only stale station-months are recomputed and upserted: those affected by a late flow, directly or through a lag,
    and those missing rows for a new station or hour. They are recomputed from the complete flows, so the backfill is
    idempotent. Returns the rows whose values changed, with their ``old_net_demand``.
    """
    timeline = Timeline.spanning(flows)
    stored_series = read_monthly_table(flows.sparkSession, path, DEMAND_SERIES_SCHEMA)
    affected_hours = _get_affected_hours(late_flows)
    stale_blocks = materialize(
        _find_stale_station_months(stored_series, flows, affected_hours, timeline)
    )
    months = [
        f"{row.month:%Y%m}" for row in stale_blocks.select("month").distinct().collect()
    ]
    recomputed = materialize(
        demand_series_of_blocks(
            _filter_flows_for_months(flows, months), stale_blocks, timeline
        )
    )

    existing_rows = stored_series.filter(F.col(MONTH_KEY).isin(months)).withColumn(
        "month", parse_month_key(F.col(MONTH_KEY))
    )
    unchanged = existing_rows.join(stale_blocks, list(BLOCK_KEY), "left_anti")
    overwrite_month_partitions(
        unchanged.select(*DEMAND_SERIES_SCHEMA.names).unionByName(recomputed), path
    )

    old_demand = (F.col(TARGET) - F.col("late_demand")).alias("old_net_demand")
    return recomputed.join(affected_hours, list(STATION_HOUR_KEY)).select(
        *STATION_HOUR_KEY, old_demand, TARGET, *HISTORY_COLUMNS
    )


def _prefilter_trips_by_month(trips: DataFrame, month: date) -> DataFrame:
    """Filter to trips overlapping the month at scan time. Valid timestamp strings sort chronologically."""
    next_month = (month + timedelta(days=31)).replace(day=1)
    return trips.filter(
        (F.col("ended_at") >= month.isoformat())
        & (F.col("started_at") < next_month.isoformat())
    )


def _filter_flows_for_months(flows: DataFrame, months: Sequence[str]) -> DataFrame:
    """Keep the flows needed to compute demand and lags for the given months."""
    hour = F.col("datetime_hour")
    return flows.filter(
        month_key(hour).isin(months)
        | month_key(add_hours(hour, MAX_LAG_HOURS)).isin(months)
    )


def _get_affected_hours(late_flows: DataFrame) -> DataFrame:
    """Return the station-hours whose demand or lags are changed by late flows, with the demand delta."""
    offset = F.col("offset")
    exploded = late_flows.filter(F.col(TARGET) != 0).withColumn(
        "offset", F.explode(F.lit([0, *LAGS.values()]))
    )
    grouped = exploded.groupBy(
        "station", add_hours(F.col("datetime_hour"), offset).alias("datetime_hour")
    )
    return grouped.agg(
        F.sum(F.when(offset == 0, F.col(TARGET)).otherwise(0)).alias("late_demand")
    )


def _find_stale_station_months(
    stored_series: DataFrame,
    flows: DataFrame,
    affected_hours: DataFrame,
    timeline: Timeline,
) -> DataFrame:
    """Return the timeline's station-months that are missing, incomplete or affected by late flows."""
    first_hour, last_hour = timeline.hour_range(F.col("month"))
    row_counts = (
        stored_series.groupBy("station", MONTH_KEY)
        .count()
        .withColumn("month", parse_month_key(F.col(MONTH_KEY)))
    )
    affected_blocks = affected_hours.select(
        "station", month_start(F.col("datetime_hour")).alias("month")
    )
    up_to_date = row_counts.filter(F.col("count") == last_hour - first_hour + 1).join(
        affected_blocks, list(BLOCK_KEY), "left_anti"
    )
    return timeline.blocks(flows.select("station").distinct()).join(
        up_to_date, list(BLOCK_KEY), "left_anti"
    )
