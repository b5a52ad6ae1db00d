"""Gaussian kernel density estimation (KDE) on an evenly spaced grid, without sampling.

Values are pre-aggregated into bins of 1/200 bandwidth, so the shuffle and the kernel sums scale with the grid rather
than the data. Each bin is represented by the mean of its values, which keeps the relative error below 0.5% even far
out in the tails.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docktide.operators.keys import merge_on_key
from docktide.operators.lookups import Lookup

CELLS_PER_BANDWIDTH = 200
# Beyond this many bandwidths the kernel underflows to 0 in double precision.
KERNEL_CUTOFF = 39


def bandwidth_stats(df: DataFrame, by: str) -> Lookup:
    """Compute the count, min, max and Scott's rule bandwidth of ``value`` per group, excluding constant groups."""
    stats_df = df.groupBy(by).agg(
        F.count("value").alias("n_values"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        (F.stddev_samp("value") * F.pow(F.count("value"), -0.2)).alias("bandwidth"),
    )
    return Lookup.of(stats_df.filter(F.col("high") > F.col("low")))


def kernel_density(
    df: DataFrame,
    stats: Lookup,
    by: str,
    origin: Column,
    spacing: Column,
    n_points: int,
) -> DataFrame:
    """Evaluate each group's KDE, returning the ``stats`` columns plus ``point``, ``location`` and ``density``.

    Grid point i lies at ``origin + i * spacing``; both may be expressions over the columns of ``stats``.
    """
    value = F.col("value")
    bandwidth = F.col("bandwidth")
    radius = KERNEL_CUTOFF * bandwidth
    in_range = value.between(
        origin - radius, origin + (n_points - 1) * spacing + radius
    )
    in_range_df = stats.attach(df, [by]).filter(in_range)
    bin_id = F.rint(F.try_divide(value - origin, bandwidth) * CELLS_PER_BANDWIDTH)
    bins_df = in_range_df.groupBy(*stats.table.columns, bin_id).agg(
        F.count("*").alias("weight"), F.avg("value").alias("value")
    )

    first = F.ceil(F.greatest((value - radius - origin) / spacing, F.lit(0)))
    last = F.floor(F.least((value + radius - origin) / spacing, F.lit(n_points - 1)))
    exploded_df = bins_df.filter(first <= last).withColumn(
        "point", F.explode(F.sequence(first, last))
    )
    location = origin + F.col("point") * spacing
    distance = F.try_divide(location - value, bandwidth)
    mass = F.col("weight") * F.exp(-distance * distance / 2)
    mass_df = exploded_df.groupBy(by, "point").agg(F.sum(mass).alias("mass"))

    grid_df = stats.table.withColumn(
        "point", F.explode(F.sequence(F.lit(0), F.lit(n_points - 1)))
    )
    merged_df = merge_on_key([grid_df, mass_df], [by, "point"])
    density = F.try_divide(
        F.coalesce("mass", F.lit(0)),
        F.col("n_values") * bandwidth * math.sqrt(2 * math.pi),
    )
    return merged_df.select(
        *stats.table.columns,
        F.col("point").cast("int"),
        location.alias("location"),
        density.alias("density")
    )
