"""Incremental flow table that merges trip deliveries, assigning late-arriving trips to their event hour and month.

Totals are partitioned by month and day. A delivery reads and rewrites only the affected days, regardless of how many
deliveries preceded it. Each day is double-buffered: new totals go to the inactive slot and become visible once the
store's state points to it. Deliveries are therefore atomic, both on failure and for concurrent readers.
"""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docktide.functions.text import extract_file_month
from docktide.operators.cleaning import clean_trips
from docktide.operators.flows import flow_totals, net_flow
from docktide.schemas import FLOWS_SCHEMA, STATION_HOUR_KEY, STRING, build_schema
from docktide.session import estimate_num_tasks
from docktide.sources.monthly import MONTH_KEY, add_month_key
from docktide.storage import (
    commit_state,
    materialize,
    read_json,
    read_state,
    replacing_writer,
    write_json,
)

MERGED_FLOWS = StructType(
    [*FLOWS_SCHEMA, *build_schema(first_delivery=STRING, last_delivery=STRING)]
)
FLOWS_PER_TASK = 5_000_000


def merge_delivery(trips: DataFrame, delivery: str, store_dir: str) -> bool:
    """Merge one delivery of raw trips. Returns False without modifying the store if it was already merged."""
    return merge_flows(net_flow(clean_trips(trips)), delivery, store_dir)


def merge_flows(flows: DataFrame, delivery: str, store_dir: str) -> bool:
    """Merge a delivery's aggregated flows, or return False if already merged. Concurrent writers are not supported."""
    spark = flows.sparkSession
    state = read_state(flows.sparkSession, store_dir)
    if state.get("delivery") == delivery or read_json(
        spark, _commit_marker_path(store_dir, delivery)
    ):
        return False
    # The state records only the latest delivery, so write that delivery's commit marker before replacing it.
    if state:
        write_json(
            spark,
            _commit_marker_path(store_dir, state["delivery"]),
            {"delivery": state["delivery"]},
        )

    day_expr = F.col("datetime_hour").cast("date").cast("string")
    new_flows = materialize(
        flows.select(*FLOWS_SCHEMA.names, F.lit(delivery), F.lit(delivery)).toDF(
            *MERGED_FLOWS.names
        )
    )
    row_counts = dict(new_flows.groupBy(day_expr).count().collect())
    slots = state.get("slots", {})
    target_slots = {day: 1 - slots.get(day, 1) for day in row_counts}
    if target_slots:
        existing_flows = _read_days(
            spark, store_dir, {day: slots[day] for day in target_slots if day in slots}
        )
        totals = existing_flows.unionByName(new_flows).groupBy(*STATION_HOUR_KEY)
        totals = totals.agg(
            *flow_totals(), F.min("first_delivery"), F.max("last_delivery")
        ).toDF(*MERGED_FLOWS.names)
        slot_expr = day_expr.isin(
            [day for day in target_slots if target_slots[day]]
        ).cast("int")
        output_df = add_month_key(totals).withColumns(
            {"day": day_expr, "slot": slot_expr}
        )
        # Range partitioning keeps a small day in one file and splits a large day across tasks.
        output_df = output_df.repartitionByRange(
            estimate_num_tasks(spark, sum(row_counts.values()), FLOWS_PER_TASK),
            "day",
            "station",
        )
        path = f"{store_dir}/flows"
        replacing_writer(output_df, path, whole_table=False).partitionBy(
            MONTH_KEY, "day", "slot"
        ).parquet(path)
    commit_state(spark, store_dir, state, delivery=delivery, slots=slots | target_slots)
    return True


def merge_monthly_batches(trips: DataFrame, store_dir: str) -> None:
    """Merge raw trips as one delivery per ``source_file`` month, skipping months that are already merged."""
    cleaned_trips = clean_trips(trips).withColumn(
        "delivery", extract_file_month(F.col("source_file"))
    )
    flows = materialize(
        net_flow(cleaned_trips, by=["delivery"]).sortWithinPartitions("delivery")
    )
    for delivery in sorted(
        row.delivery for row in flows.select("delivery").distinct().collect()
    ):
        merge_flows(flows.filter(F.col("delivery") == delivery), delivery, store_dir)


def read_flow_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read current flows with each row's first and last delivery. The snapshot stays valid through the next merge."""
    return _read_days(spark, store_dir, read_state(spark, store_dir).get("slots", {}))


def _read_days(
    spark: SparkSession, store_dir: str, slots: Mapping[str, int]
) -> DataFrame:
    if not slots:
        return spark.createDataFrame([], MERGED_FLOWS).limit(0)
    partitions = (
        f"{MONTH_KEY}={day[:4]}{day[5:7]}/day={day}/slot={slot}"
        for day, slot in slots.items()
    )
    return spark.read.schema(MERGED_FLOWS).parquet(
        *(f"{store_dir}/flows/{partition}" for partition in partitions)
    )


def _commit_marker_path(store_dir: str, delivery: str) -> str:
    """Return the delivery's unique commit marker path, escaping special characters."""
    escaped_name = re.sub(
        r"[^A-Za-z0-9-]", lambda match: f"_{ord(match[0]):x}_", delivery
    )
    return f"{store_dir}/receipts/of-{escaped_name}.json"
