"""Compute station-hour flows from a stream of trips without dropping late data.

A streaming aggregation would either keep unbounded state for all station-hours or drop data older than its
watermark. Instead, each micro-batch is merged idempotently into a flow store, so replays are not double-counted.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from docktide.functions.clock import add_hours
from docktide.operators.cleaning import clean_trips
from docktide.operators.flows import net_flow
from docktide.plans.flow_store import merge_delivery, merge_flows, read_flow_store
from docktide.schemas import FLOWS_SCHEMA
from docktide.storage import commit_state, materialize, read_state
from docktide.streaming.sources import start

# A departure is only reported when its trip ends, up to 24 hours later.
SETTLING_HOURS = 25
ON_TIME_FOLDER = "on_time"
CORRECTIONS_FOLDER = "corrections"


def start_flow_upkeep(
    trips: DataFrame, store_dir: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that merges incoming trips into a flow store, regardless of how late they arrive."""

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_delivery(batch_df, _format_batch_id(batch_id), store_dir)

    return start(trips.writeStream.foreachBatch(merge_batch), store_dir, every)


def start_settled_flows(
    trips: DataFrame,
    output_dir: str,
    every: str | None = None,
    settling_hours: int = SETTLING_HOURS,
) -> StreamingQuery:
    """Start a query that keeps settled flows immutable and stores late trips separately as corrections.

    An hour is settled once a batch has reported a trip at least ``settling_hours`` after the end of that hour.
    """

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        state = read_state(spark, output_dir)
        flows = materialize(net_flow(clean_trips(batch_df)))
        merge_flows(
            flows.filter(~_is_settled(state)),
            _format_batch_id(batch_id),
            f"{output_dir}/{ON_TIME_FOLDER}",
        )
        merge_flows(
            flows.filter(_is_settled(state)),
            _format_batch_id(batch_id),
            f"{output_dir}/{CORRECTIONS_FOLDER}",
        )
        # Advance the watermark last, so that replaying a partially processed batch gives the same on-time/late split.
        watermark = F.greatest(
            add_hours(F.max("datetime_hour"), -settling_hours), _watermark_hour(state)
        )
        commit_state(
            spark,
            output_dir,
            state,
            first_open_hour=flows.agg(watermark.cast("string")).first()[0],
        )

    return start(trips.writeStream.foreachBatch(merge_batch), output_dir, every)


def read_settled_flows(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the flows of all trips with a ``status``: settled (final), pending, or late (corrects a settled hour)."""
    status = F.when(_is_settled(read_state(spark, output_dir)), "settled").otherwise(
        "pending"
    )
    on_time, late = (
        read_flow_store(spark, f"{output_dir}/{name}")
        for name in (ON_TIME_FOLDER, CORRECTIONS_FOLDER)
    )
    return on_time.select(*FLOWS_SCHEMA.names, status.alias("status")).union(
        late.select(*FLOWS_SCHEMA.names, F.lit("late"))
    )


def _format_batch_id(batch_id: int) -> str:
    return f"batch-{batch_id:010d}"


def _watermark_hour(state: dict) -> Column:
    return F.lit(state.get("first_open_hour")).cast("timestamp_ntz")


def _is_settled(state: dict) -> Column:
    return F.coalesce(F.col("datetime_hour") < _watermark_hour(state), F.lit(False))
