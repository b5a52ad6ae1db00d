import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from docktide.operators.ordering import (
    top_n_per_group,
    add_lookback_columns,
    add_row_number,
    add_running_total,
)
from docktide.operators.sampling import sample_rows
from tests.helpers import assert_same_rows, collect_sorted_rows


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame with about half its rows on one hot key and some null keys."""
    rng = random.Random(1)
    data = [
        (rng.choice(["hot", "hot", None, f"g{rng.randrange(9)}"]), n, rng.randrange(5))
        for n in range(600)
    ]
    return spark.createDataFrame(data, "key string, n long, amount long").repartition(5)


@pytest.mark.usefixtures("tight_limits")
@pytest.mark.parametrize("by", [[], ["key"]])
def test_partitioned_row_numbers_and_running_totals_match_native_window(rows, by):
    order_by = [F.desc("amount"), "n"]
    window = Window.partitionBy(*by).orderBy(*order_by)
    assert_same_rows(
        add_row_number(rows, "x", order_by, by),
        rows.withColumn("x", F.row_number().over(window).cast("long")),
    )
    totals_df = add_running_total(rows, "x", F.col("amount"), order_by, by)
    assert_same_rows(totals_df, rows.withColumn("x", F.sum("amount").over(window)))


@pytest.mark.usefixtures("tight_limits")
@pytest.mark.parametrize("reach", [1, 7, 100])
def test_lookback_columns_match_native_window_across_partitions(rows, reach):
    def build_lag_columns(window):
        return {"near": F.lag("n").over(window), "far": F.lag("n", reach).over(window)}

    expected_df = rows.withColumns(
        build_lag_columns(Window.partitionBy("key").orderBy("n"))
    )
    assert_same_rows(
        add_lookback_columns(rows, build_lag_columns, reach, ["n"], ["key"]),
        expected_df,
    )


@pytest.mark.parametrize("by", [[], ["key"]])
@pytest.mark.parametrize("count", [3, 20_000, None])
def test_top_n_per_group_with_small_large_and_no_limit(rows, by, count):
    ranked_df = rows.withColumn(
        "x",
        F.row_number().over(Window.partitionBy(*by).orderBy(F.desc("n"))).cast("long"),
    )
    assert_same_rows(
        top_n_per_group(rows, count, "x", [F.desc("n")], by),
        ranked_df.filter(F.col("x") <= (count or 600)),
    )


def test_sample_has_exact_size_and_is_independent_of_input_order(rows):
    sample_df = sample_rows(rows, 50, ["n"], ["key"])
    group_sizes = dict(rows.groupBy("key").count().collect())
    assert dict(sample_df.groupBy("key").count().collect()) == {
        key: min(size, 50) for key, size in group_sizes.items()
    }
    assert collect_sorted_rows(sample_df) == collect_sorted_rows(
        sample_rows(rows.orderBy(F.desc("n")), 50, ["n"], ["key"])
    )
    assert collect_sorted_rows(sample_df) != collect_sorted_rows(
        sample_rows(rows, 50, ["n"], ["key"], seed=1)
    )


def test_sample_is_uniform(spark):
    decile_counts_df = (
        sample_rows(spark.range(200_000), 8000, ["id"])
        .groupBy(F.floor(F.col("id") / 20_000))
        .count()
    )
    assert [row["count"] for row in decile_counts_df.collect()] == pytest.approx(
        [800] * 10, abs=100
    )
