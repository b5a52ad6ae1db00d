"""Exact-size random samples that do not depend on how the input is ordered or partitioned."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docktide.operators.lookups import Lookup


def sample_rows(
    df: DataFrame,
    size: int,
    key_cols: Sequence[str],
    by: Sequence[str] = (),
    seed: int = 42,
) -> DataFrame:
    """Sample ``size`` rows per group (all if fewer) uniformly without replacement; ``key_cols`` identifies each row.

    Selects the rows with the lowest seeded hashes. A log2 histogram of the hashes gives a cutoff bucket, so only
    about twice ``size`` candidates per group are shuffled, regardless of group size.
    """
    row_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *by, *key_cols), 1)
    hashed = df.withColumn("_ticket", row_hash).withColumn(
        "_magnitude", F.floor(F.log2(F.col("_ticket") + 1.0))
    )

    preceding = (
        Window.partitionBy(*by)
        .orderBy("_magnitude")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    counts = hashed.groupBy(*by, "_magnitude").count()
    buckets = counts.withColumn(
        "_lower", F.coalesce(F.sum("count").over(preceding), F.lit(0))
    ).filter(F.col("_lower") < size)
    if by:
        cutoffs = buckets.groupBy(F.struct(*by).alias("_group")).agg(
            F.max("_magnitude").alias("_reach")
        )
        hashed = Lookup.of(cutoffs).attach(hashed, F.struct(*by) == F.col("_group"))
    else:
        hashed = hashed.withColumn(
            "_reach", F.lit(buckets.agg(F.max("_magnitude")).first()[0])
        )

    candidates = hashed.filter(F.col("_magnitude") <= F.col("_reach"))
    hash_rank = F.row_number().over(
        Window.partitionBy(*by).orderBy("_ticket", *key_cols)
    )
    return (
        candidates.withColumn("_draw", hash_rank)
        .filter(F.col("_draw") <= size)
        .select(*df.columns)
    )
