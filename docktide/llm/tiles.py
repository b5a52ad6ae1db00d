"""Tiled pairwise comparison of groups of any size. Groups are split into bounded blocks; a tile is a pair of blocks.

Each tile's task compares its rows by matrix multiplication and emits one result per row, so row pairs are never
written out.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docktide.llm.frames import with_group_aggregates


def assign_blocks(df: DataFrame, weight: Column, capacity: int) -> DataFrame:
    """Add ``block`` by hash-partitioning each ``group`` on ``key`` into blocks of up to about ``capacity`` weight."""
    with_counts = with_group_aggregates(
        df, "group", {"n_blocks": F.ceil(F.sum(weight) / capacity)}, spread_by="key"
    )
    block_number = F.pmod(F.xxhash64("group", "key"), F.col("n_blocks"))
    return with_counts.withColumn(
        "block", F.struct("group", block_number.alias("number"))
    ).drop("n_blocks")


def replicate_to_tiles(df: DataFrame, group_pairs: DataFrame) -> DataFrame:
    """Replicate each row to every ``tile`` that contains its block.

    ``group_pairs`` must list each ``(group, other_group)`` pair to compare in both directions. ``left`` and ``right``
    flag which side of the tile a row is on. Both are true when a block is paired with itself.
    """
    blocks = df.select("group", "block").distinct()
    block_pairs = group_pairs.join(blocks, "group").join(
        blocks.toDF("other_group", "other_block"), "other_group"
    )
    block = F.col("block")
    other = F.col("other_block")
    tile_cols = {
        "tile": F.struct(F.least(block, other), F.greatest(block, other)),
        "left": block <= other,
        "right": block >= other,
    }
    return (
        df.join(block_pairs.select(block, other), "block")
        .withColumns(tile_cols)
        .drop("group", "block", "other_block")
    )
