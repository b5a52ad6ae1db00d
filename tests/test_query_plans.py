"""Tests for the physical plan properties that scalability depends on."""

import re

import pytest
from pyspark.sql import functions as F
from docktide.operators.lookups import Lookup
from docktide.operators.stations import exclude_stations
from docktide.queries import exploration, scorecards, trips
from docktide.sources.tables import read_table
from tests.helpers import assert_same_rows, settings


def get_executed_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@pytest.fixture(autouse=True)
def whole_plan_text(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 2000}):
        yield


def test_flows_use_one_pruned_scan_one_parse_and_one_shuffle(spark, odd_dir):
    plan = get_executed_plan(trips.hourly_net_flow(spark, odd_dir))
    assert (
        plan.count("FileScan"),
        plan.count("Exchange"),
        plan.count("RLIKE(started_at"),
    ) == (1, 1, 1)
    assert "partial_count" in plan and "IsNotNull(end_station_name)" in plan
    assert "start_lat" not in plan and "ride_id" not in plan


def test_dense_rows_are_never_shuffled_sorted_or_joined(spark, odd_dir):
    plan = get_executed_plan(trips.station_lag_features(spark, odd_dir))
    post_explode_plan = plan[: plan.index("Generate explode(sequence")]
    assert not re.search("Exchange|Sort|Window|Join", post_explode_plan)
    assert not re.search("Cartesian|NestedLoop", plan)


def test_holdout_filter_is_pushed_down_to_scan(spark, odd_dir):
    assert "GreaterThan(datetime_hour" in get_executed_plan(
        scorecards.naive_baselines(spark, odd_dir)
    )


@pytest.mark.parametrize(
    "query", [exploration.top_stations, scorecards.best_and_worst_stations]
)
def test_rankings_apply_window_group_limit_before_shuffle(spark, odd_dir, query):
    assert re.search(
        "WindowGroupLimit .* Partial", get_executed_plan(query(spark, odd_dir))
    )


def make_skewed_trips(spark):
    station_name = F.when(F.col("id") % 3 == 0, "hot").otherwise(
        F.col("id").cast("string")
    )
    station_cols = station_name.alias("start_station_name"), station_name.alias(
        "end_station_name"
    )
    return spark.range(30_000, numPartitions=8).select(
        F.md5(F.col("id").cast("string")).alias("ride_id"), *station_cols
    )


def test_small_exclusion_list_is_broadcast(spark):
    plan = get_executed_plan(
        exclude_stations(
            make_skewed_trips(spark), spark.createDataFrame([("7",)], "station string")
        )
    )
    assert plan.count("BroadcastHashJoin") == 2 and "hashpartitioning" not in plan


@pytest.mark.usefixtures("tight_limits")
def test_skewed_station_key_is_salted_above_broadcast_limit(spark):
    with settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": 32},
    ):
        filtered_df = exclude_stations(
            make_skewed_trips(spark), spark.createDataFrame([("7",)], "station string")
        )
        partition_sizes = [
            size
            for _, size in filtered_df.groupBy(F.spark_partition_id()).count().collect()
        ]
        assert "Broadcast" not in get_executed_plan(filtered_df)
    assert (
        sum(partition_sizes) == 29_999
        and max(partition_sizes) < 2 * sum(partition_sizes) / 32
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, how):
    df = spark.range(300).select(
        F.nullif(F.col("id") % 4, F.lit(3)).alias("key"),
        (F.col("id") % 100).alias("value"),
    )
    lookup_df = spark.createDataFrame(
        [(0, "a"), (1, "b"), (1, "c"), (None, "d"), (9, "e")], "key long, name string"
    )
    assert_same_rows(
        Lookup(lookup_df, is_small=False).attach(df, ["key"], how),
        df.join(lookup_df, "key", how),
    )
