"""Pearson correlations between columns, using pairwise-complete observations.

MLlib's correlation requires complete rows, and hundreds of ``corr`` aggregates are too wide for code generation.
Instead, each task computes partial sums per column pair with matrix products, and Spark aggregates them.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SUM_COLUMNS = ("n_pairs", "sum_a", "sum_b", "sum_aa", "sum_bb", "sum_ab")
MIN_MAX_COLUMNS = ("min_a", "min_b", "max_a", "max_b")
PARTIAL_SCHEMA = "pair long, " + ", ".join(
    f"{name} double" for name in (*SUM_COLUMNS, *MIN_MAX_COLUMNS)
)


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per ordered column pair. The correlation is null if either is constant over the pair's rows."""
    values_df = df.select(*(F.col(name).cast("double") for name in columns))
    # Center the values for numerical stability when the spread is tiny relative to the mean (e.g. latitudes).
    centers = np.array(
        [mean or 0.0 for mean in values_df.agg(*map(F.avg, columns)).first()]
    )
    partials_df = values_df.mapInArrow(partial(_pair_sums, centers), PARTIAL_SCHEMA)
    all_pairs_df = df.sparkSession.range(len(columns) ** 2, numPartitions=1).toDF(
        "pair"
    )
    totals_df = (
        partials_df.unionByName(all_pairs_df, allowMissingColumns=True)
        .groupBy("pair")
        .agg(
            *(F.sum(name).alias(name) for name in SUM_COLUMNS),
            (
                (F.max("max_a") > F.min("min_a")) & (F.max("max_b") > F.min("min_b"))
            ).alias("both_vary"),
        )
    )

    def comoment(first: str, second: str) -> Column:
        return F.col(f"sum_{first}{second}") - F.col(f"sum_{first}") * F.try_divide(
            f"sum_{second}", "n_pairs"
        )

    pearson = F.try_divide(
        comoment("a", "b"), F.sqrt(comoment("a", "a") * comoment("b", "b"))
    )
    clamped = F.when(F.abs(pearson) > 1, F.signum(pearson)).otherwise(pearson)
    column_names = F.lit(list(columns))
    return totals_df.select(
        F.get(column_names, (F.col("pair") / len(columns)).cast("int")).alias(
            "column_a"
        ),
        F.get(column_names, (F.col("pair") % len(columns)).cast("int")).alias(
            "column_b"
        ),
        F.coalesce("n_pairs", F.lit(0)).cast("long").alias("n_pairs"),
        F.when(F.col("both_vary"), clamped).alias("correlation"),
    )


def _pair_sums(
    centers: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Reduce a partition to one row per column pair. Matrix entry (a, b) aggregates a where b is also non-null."""
    n_cols = len(centers)
    counts, sums, squares, products = np.zeros((4, n_cols, n_cols))
    mins = np.full((n_cols, n_cols), np.inf)
    maxs = np.full((n_cols, n_cols), -np.inf)
    for batch in batches:
        raw = np.array(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        not_null = ~np.isnan(raw)
        mask = not_null.astype(float)
        centered = np.where(not_null, raw - centers[:, None], 0.0)
        counts += mask @ mask.T
        sums += centered @ mask.T
        squares += centered**2 @ mask.T
        products += centered @ centered.T
        is_complete = not_null.all(axis=1)
        for b_cols, values in [
            (is_complete, raw),
            *(([b], raw[:, not_null[b]]) for b in np.flatnonzero(~is_complete)),
        ]:
            mins[:, b_cols] = np.fmin(
                mins[:, b_cols],
                np.fmin.reduce(values, 1, keepdims=True, initial=np.inf),
            )
            maxs[:, b_cols] = np.fmax(
                maxs[:, b_cols],
                np.fmax.reduce(values, 1, keepdims=True, initial=-np.inf),
            )
    matrices = (
        counts,
        sums,
        sums.T,
        squares,
        squares.T,
        products,
        mins,
        mins.T,
        maxs,
        maxs.T,
    )
    yield pa.record_batch(
        [np.arange(n_cols**2), *(m.ravel() for m in matrices)],
        names=["pair", *SUM_COLUMNS, *MIN_MAX_COLUMNS],
    )
