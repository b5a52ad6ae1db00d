"""Ranks, running totals and lookback windows over groups of any size.

A window function processes each group in a single task. The ``add_*`` operators first measure the largest group
and use a plain window only if it is within ``spark.docktide.maxWindowRows``. Otherwise they range-partition the rows
into ordered slices, process each slice, and combine the results using a few rows per slice. Both paths give the same
result. The input is read twice, so materialize it first if it is expensive to compute.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from docktide.session import MAX_WINDOW_ROWS_KEY, get_size_limit, estimate_num_tasks
from docktide.storage import materialize

Order = Sequence[Column | str]

# Largest N for which a global top N is computed per partition and then merged in a single task.
MAX_MERGED_LEADERS = 10_000
# Cap on the number of slices; beyond it, slices grow instead. Also bounds the rows needed to combine a group's slices.
MAX_SLICES = 50_000


def add_running_total(
    df: DataFrame, name: str, amount: Column, order: Order, by: Sequence[str] = ()
) -> DataFrame:
    """Add the cumulative sum of a non-null ``amount`` within each group, including the current row."""

    def cumsum(*keys: str) -> Column:
        return F.sum(amount).over(
            Window.partitionBy(*keys)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )

    sliced = _range_partition_if_needed(df, order, by)
    if sliced is None:
        return df.withColumn(name, cumsum(*by))

    sliced = sliced.withColumn("_part", F.struct(*by, "_slice"))
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = sliced.groupBy(*by, "_slice", "_part").agg(F.sum(amount).alias("_total"))
    offsets = totals.select(
        "_part",
        F.coalesce(F.sum("_total").over(preceding_window), F.lit(0)).alias("_offset"),
    )
    return sliced.join(offsets, "_part").select(
        *df.columns, (F.col("_offset") + cumsum("_part")).alias(name)
    )


def add_row_number(
    df: DataFrame, name: str, order: Order, by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number of type long within each group. The order must have no ties."""
    return add_running_total(df, name, F.lit(1), order, by)


def add_lookback_columns(
    df: DataFrame,
    columns_fn: Callable[[WindowSpec], dict[str, Column]],
    max_lag: int,
    order: Order,
    by: Sequence[str],
) -> DataFrame:
    """Add window columns that look at most ``max_lag`` rows back within a group. The order must have no ties."""
    group_window = Window.partitionBy(*by).orderBy(*order)
    sliced = _range_partition_if_needed(df, order, by)
    if sliced is None:
        return df.withColumns(columns_fn(group_window))

    # Only a slice's first rows depend on earlier slices, and they can be computed from slice boundary rows alone.
    slice_window = Window.partitionBy(*by, "_slice")
    numbered = sliced.withColumns(
        {
            "_at": F.row_number().over(slice_window.orderBy(*order)),
            "_size": F.count("*").over(slice_window),
        }
    )
    is_head = F.col("_at") <= max_lag
    is_tail = F.col("_at") > F.col("_size") - max_lag
    within_slice = numbered.withColumns(
        columns_fn(slice_window.orderBy(*order))
    ).filter(~is_head)
    cross_slice = (
        numbered.filter(is_head | is_tail)
        .withColumns(columns_fn(group_window))
        .filter(is_head)
    )
    return within_slice.unionByName(cross_slice).drop("_slice", "_at", "_size")


def top_n_per_group(
    df: DataFrame, n: int | None, name: str, order: Order, by: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``n`` rows of each group (all if None), numbered from 1 in the column ``name``.

    For small ``n``, Spark applies the limit to each input partition before the shuffle.
    """
    group_limit_threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if n is None or n > (group_limit_threshold if by else MAX_MERGED_LEADERS):
        ranked = add_row_number(df, name, order, by)
        return ranked if n is None else ranked.filter(F.col(name) <= n)
    candidates = df if by else df.orderBy(*order).limit(n)
    ranked = candidates.withColumn(
        name, F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    )
    return ranked.filter(F.col(name) <= n).withColumn(name, F.col(name).cast("long"))


def _range_partition_if_needed(
    df: DataFrame, order: Order, by: Sequence[str]
) -> DataFrame | None:
    """Range-partition ``df`` and add a ``_slice`` ID in sort order, or return None if every group fits in one task."""
    limit = get_size_limit(df.sparkSession, MAX_WINDOW_ROWS_KEY)
    n_rows, max_group_size = (
        df.groupBy(*by).count().agg(F.sum("count"), F.max("count")).first()
    )
    if (max_group_size or 0) <= limit:
        return None
    partitioned = df.repartitionByRange(
        min(estimate_num_tasks(df.sparkSession, n_rows, limit), MAX_SLICES), *by, *order
    )
    # Range bounds are sampled, so materialize to ensure both downstream readers see the same slices.
    return materialize(partitioned.withColumn("_slice", F.spark_partition_id()))
