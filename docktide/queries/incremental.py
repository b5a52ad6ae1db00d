"""Incremental table updates for incoming trips. Streaming jobs process all available files, then stop."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docktide.operators.flows import flow_totals, net_flow
from docktide.plans import panel_upkeep
from docktide.plans.flow_store import merge_monthly_batches, read_flow_store
from docktide.queries.trips import clean_trips
from docktide.schemas import FLOWS_SCHEMA, STATION_HOUR_KEY, WEATHER_PANEL_SCHEMA
from docktide.sources.panels import write_panel
from docktide.sources.tables import read_table, table_path
from docktide.storage import materialize, new_scratch_path
from docktide.streaming.flows import (
    read_settled_flows,
    start_flow_upkeep,
    start_settled_flows,
)
from docktide.streaming.intake import read_ingestion_counts, start_trip_intake
from docktide.streaming.screening import read_station_list, start_station_screening
from docktide.streaming.sources import read_trip_stream


def stream_net_flow(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream trips into the flow table and return it. Late-arriving trips are not dropped."""
    base_dir = output_dir or new_scratch_path(spark)
    start_flow_upkeep(_trip_stream(spark, data_dir), base_dir).awaitTermination()
    return read_flow_store(spark, base_dir).select(*FLOWS_SCHEMA.names)


def stream_settled_net_flow(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream trips and return all flows with a ``status`` of settled, pending or late.

    A flow is settled once the watermark, 25 hours behind the latest trip, reaches the end of its hour.
    """
    base_dir = output_dir or new_scratch_path(spark)
    start_settled_flows(_trip_stream(spark, data_dir), base_dir).awaitTermination()
    return read_settled_flows(spark, base_dir)


def stream_trip_intake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and ingest the trip stream into a table, and return row counts by source file and outcome."""
    base_dir = output_dir or new_scratch_path(spark)
    start_trip_intake(_trip_stream(spark, data_dir), base_dir).awaitTermination()
    return read_ingestion_counts(spark, base_dir)


def stream_station_screening(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream trips and return each station's trip counts and screening status."""
    base_dir = output_dir or new_scratch_path(spark)
    start_station_screening(_trip_stream(spark, data_dir), base_dir).awaitTermination()
    return read_station_list(spark, base_dir)


def late_trip_flow_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge monthly batches into the flow table sequentially and return the table."""
    base_dir = output_dir or new_scratch_path(spark)
    merge_monthly_batches(read_table(spark, data_dir, "trips"), base_dir)
    return read_flow_store(spark, base_dir)


def panel_append_month(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a copy of the panel partitioned by month, append the next month and return the new rows."""
    path = f"{output_dir or new_scratch_path(spark)}/panel"
    panel, trips, weather = (
        read_table(spark, data_dir, name)
        for name in ("station_hours", "trips", "weather_hours")
    )
    write_panel(panel, path, WEATHER_PANEL_SCHEMA, "monthly")
    return panel_upkeep.append_month(
        path, trips, weather, panel_upkeep.get_next_month(panel)
    )


def panel_late_trip_repair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the demand series from on-time trips, backfill late-arriving trips and return the changed rows."""
    path = f"{output_dir or new_scratch_path(spark)}/series"
    trips = clean_trips(spark, data_dir).withColumn("is_late", panel_upkeep.is_late())
    flows = materialize(net_flow(trips, by=["is_late"]))
    panel_upkeep.write_demand_series(flows.filter(~F.col("is_late")), path)
    all_flows = flows.groupBy(*STATION_HOUR_KEY).agg(*flow_totals())
    return panel_upkeep.backfill_demand_series(path, all_flows, flows.filter("is_late"))


def _trip_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    # File streams require a directory or glob. The empty alternation turns a single-file table path into a glob.
    return read_trip_stream(spark, table_path(data_dir, "trips") + "{}")
