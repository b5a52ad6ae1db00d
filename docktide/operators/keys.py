"""Detect duplicate keys, enumerate expected keys and merge tables by key."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def duplicate_key_report(
    df: DataFrame, key_cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count rows, duplicate keys and surplus rows (those beyond the first for each key) per group."""
    key_counts = df.groupBy(*by, *key_cols).count()
    return key_counts.groupBy(*by).agg(
        F.sum("count").alias("n_rows"),
        F.count_if(F.col("count") > 1).alias("repeated_keys"),
        F.sum(F.col("count") - 1).alias("surplus_rows"),
    )


def require_unique_key(
    df: DataFrame, key_cols: Sequence[str], key_description: str
) -> None:
    """Raise ``ValueError`` with an example if any key is duplicated."""
    duplicate = (
        df.groupBy(*key_cols)
        .count()
        .filter(F.col("count") > 1)
        .select(*key_cols)
        .first()
    )
    if duplicate:
        raise ValueError(
            f"Repeated {key_description}: {', '.join(map(str, duplicate))}"
        )


def labels_table(spark: SparkSession, labels: Sequence) -> DataFrame:
    """Build an ``(index, label)`` DataFrame from a short list, so that reports can include labels with no data."""
    return spark.range(1, numPartitions=1).select(
        F.posexplode(F.lit(list(labels))).alias("index", "label")
    )


def merge_on_key(dfs: Sequence[DataFrame], key_cols: Sequence[str]) -> DataFrame:
    """Merge the columns of all DataFrames into one row per key. Each input must have at most one row per key.

    This takes one shuffle for any number of inputs, and unlike a join it does not turn into a cross join when the
    key happens to be a constant.
    """
    unioned = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
    agg_exprs = (
        F.first(name, ignorenulls=True).alias(name)
        for name in unioned.drop(*key_cols).columns
    )
    return unioned.groupBy(*key_cols).agg(*agg_exprs)
