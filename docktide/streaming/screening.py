"""Maintain the station exclusion list from a stream of trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from docktide.operators.cleaning import clean_trips
from docktide.operators.stations import (
    DEFAULT_SCREENING_RULES,
    ScreeningRules,
    screen_stations,
    compute_station_usage,
)
from docktide.schemas import LONG, STRING, build_schema
from docktide.storage import commit_state, read_state, write_table
from docktide.streaming.sources import start

STATION_LIST = build_schema(
    station=STRING, departures=LONG, arrivals=LONG, status=STRING
)


def start_station_screening(
    trips: DataFrame,
    output_dir: str,
    every: str | None = None,
    rules: ScreeningRules = DEFAULT_SCREENING_RULES,
) -> StreamingQuery:
    """Start a query that writes a snapshot of every station's counts and status after each batch.

    The state holds two counts per station and the status is derived from them, so a low-usage station is included
    as soon as it has enough departures. Each snapshot is written to the inactive slot and activated only once complete.
    """

    def write_snapshot(usage: DataFrame, _batch_id: int) -> None:
        state = read_state(usage.sparkSession, output_dir)
        inactive_slot = 1 - state.get("slot", 1)
        write_table(
            screen_stations(usage, rules).select(*STATION_LIST.names),
            f"{output_dir}/stations-{inactive_slot}",
        )
        commit_state(usage.sparkSession, output_dir, state, slot=inactive_slot)

    usage = compute_station_usage(clean_trips(trips))
    return start(
        usage.writeStream.outputMode("complete").foreachBatch(write_snapshot),
        output_dir,
        every,
    )


def read_station_list(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the latest snapshot of station counts and statuses. The result is empty until the first batch commits."""
    active_slot = read_state(spark, output_dir).get("slot")
    if active_slot is None:
        return spark.createDataFrame([], STATION_LIST)
    return spark.read.schema(STATION_LIST).parquet(
        f"{output_dir}/stations-{active_slot}"
    )
