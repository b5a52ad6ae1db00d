"""Exact near-duplicate detection for embeddings, using tiled comparison with PCA-based pruning.

Unit vectors are rotated onto their principal axes, which preserves cosine similarity and concentrates most of the
variance in the leading dimensions. This enables two optimizations, neither of which misses a match:

- Matching vectors differ by at most sqrt(2 - 2 * threshold) along the first axis. Vectors are binned into cells of
  that width, and each cell is compared only with itself and its neighbours.
- Within a tile, dot products are accumulated a few dimensions at a time. The remaining dimensions add at most the
  product of the two suffix norms, so a vector is pruned as soon as none of its pairs can reach the threshold.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docktide.llm.arrays import list_array, flatten_list_array
from docktide.llm.components import find_component_roots, with_component_aggregates
from docktide.llm.frames import (
    content_hash,
    salted_left_join,
    map_column,
    slice_batches,
)
from docktide.llm.tiles import replicate_to_tiles, assign_blocks
from docktide.storage import materialize

MAX_ROTATED_DIMENSIONS = 4096
STEPS, STRIPE_ROWS = 4, 256
# Margin added to the pruning bounds, well above the rounding error of the rotation.
TOLERANCE = 1e-9
TILE_EDGES_SCHEMA = "key binary, other binary, n_links long"


@dataclass(frozen=True)
class CosineComparison:
    """A cosine threshold and principal axes (as columns). Vectors of a different dimension are compared unrotated."""

    threshold: float
    axes: np.ndarray

    def rotate(self, unit_vectors: np.ndarray) -> np.ndarray:
        return (
            unit_vectors @ self.axes
            if unit_vectors.shape[1] == len(self.axes)
            else unit_vectors
        )

    def cells(self, vectors: pa.Array) -> list[pa.Array]:
        """Return each vector's cell index along the first axis."""
        dims = vectors.value_lengths().to_numpy()
        projections = np.empty(len(vectors))
        for dim in np.unique(dims):
            projections[dims == dim] = self.rotate(
                l2_normalize(vectors.filter(dims == dim))
            )[:, 0]
        return [
            pa.array(
                np.floor(
                    projections / math.sqrt(2 - 2 * self.threshold + TOLERANCE)
                ).astype(np.int32)
            )
        ]

    def links(
        self, unit_vectors: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield matching row pairs between ``left`` and ``right``, one stripe at a time, excluding self-pairs."""
        rotated = self.rotate(unit_vectors)
        dim_offsets = np.unique(
            np.linspace(0, unit_vectors.shape[1], STEPS + 1).astype(int)
        )
        suffix_norms = {
            offset: np.linalg.norm(rotated[:, offset:], axis=1)
            for offset in dim_offsets[1:]
        }
        for stripe_start in range(0, len(left), STRIPE_ROWS):
            rows = left[stripe_start : stripe_start + STRIPE_ROWS]
            columns = right
            dot_products = 0
            for start, end in pairwise(dim_offsets):
                dot_products = (
                    dot_products
                    + rotated[rows, start:end] @ rotated[columns, start:end].T
                )
                residual = np.outer(suffix_norms[end][rows], suffix_norms[end][columns])
                is_candidate = dot_products + residual >= self.threshold - TOLERANCE
                row_mask = is_candidate.any(axis=1)
                col_mask = is_candidate.any(axis=0)
                rows = rows[row_mask]
                columns = columns[col_mask]
                dot_products = dot_products[row_mask][:, col_mask]
                if not len(rows):
                    break
            # Verify candidates on the unrotated vectors, so rotation error cannot affect results at the threshold.
            cosines = unit_vectors[rows] @ unit_vectors[columns].T
            row_idx, col_idx = np.nonzero(
                (cosines >= self.threshold) & (rows[:, None] != columns)
            )
            yield rows[row_idx], columns[col_idx]

    def compare(self, tile: pa.Table) -> pa.Table:
        """Return each matched vector in a tile with its matching row count and the first vector of its component."""
        left, right = (
            np.flatnonzero(tile[side].to_numpy()) for side in ("left", "right")
        )
        copies = tile["copies"].to_numpy()
        n_links = np.zeros(len(tile), np.int64)
        roots = np.arange(len(tile))
        for rows, columns in self.links(l2_normalize(tile["embedding"]), left, right):
            np.add.at(n_links, rows, copies[columns])
            # A block compared with itself already yields each pair in both directions.
            if len(left) < len(tile):
                np.add.at(n_links, columns, copies[rows])
            roots = find_component_roots(roots[rows], roots[columns], len(tile))[roots]
        return pa.table(
            {"key": tile["key"], "other": tile["key"].take(roots), "n_links": n_links}
        ).filter(n_links > 0)


def l2_normalize(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Normalize finite, non-zero vectors of equal dimension into float64 unit rows, avoiding overflow."""
    matrix = flatten_list_array(vectors)[0].astype(np.float64).reshape(len(vectors), -1)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def principal_axes(vectors: DataFrame) -> np.ndarray:
    """Return the principal axes of the normalized vectors of the most common dimension, by descending variance.

    Only the aggregated moments are collected to the driver.
    """
    dim_counts = vectors.groupBy(F.size("embedding").alias("length")).count()
    most_common = (
        dim_counts.filter(F.col("length") <= MAX_ROTATED_DIMENSIONS)
        .orderBy(F.desc("count"), "length")
        .first()
    )
    if most_common is None:
        return np.empty((0, 0))
    size = most_common["length"] + 1

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in slice_batches(batches, "embedding"):
            augmented = np.column_stack(
                [l2_normalize(batch["embedding"]), np.ones(len(batch))]
            )
            total += augmented.T @ augmented
        yield pa.record_batch(
            {"moments": list_array(total.ravel(), np.array([0, total.size]))}
        )

    embeddings = vectors.filter(F.size("embedding") == most_common["length"]).select(
        "embedding"
    )
    partial_moments = embeddings.mapInArrow(
        compute_moments, "moments array<double>"
    ).select(F.posexplode("moments"))
    sums = (
        partial_moments.groupBy("pos")
        .agg(F.sum("col").alias("moment"))
        .toArrow()
        .sort_by("pos")
    )
    moments = sums["moment"].to_numpy().reshape(size, size)
    scatter = (
        moments[:-1, :-1]
        - np.outer(moments[-1, :-1], moments[-1, :-1]) / moments[-1, -1]
    )
    return np.ascontiguousarray(np.linalg.eigh(scatter)[1][:, ::-1])


def near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.93, block_rows: int = 2048
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each ``(vec_id, embedding, label)`` row.

    Rows match if they have the same label and dimension and a cosine similarity of at least ``threshold``. A row never
    matches if its label is null, or if its vector is null, empty, all zeros or contains a null or non-finite value.
    ``n_links`` counts the other matching rows, including exact duplicates. ``component_id`` is the minimum non-null id
    in the row's connected component, and ``kept`` is true when it equals the row's own id.

    Identical vectors are deduplicated before comparison. The cost is quadratic in the number of distinct vectors per
    label in neighbouring cells, so for large tables use the cluster ids of a coarse quantizer as labels.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold}"
        )
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    is_valid = (
        F.col("label").isNotNull() & is_finite & F.exists("embedding", lambda x: x != 0)
    )
    key = F.when(is_valid, content_hash(F.to_json(F.struct("label", "embedding"))))
    keyed_vectors = materialize(
        vectors.select("vec_id", "label", "embedding", key.alias("key"))
    )
    dedup_aggs = [
        *(F.min(name).alias(name) for name in ("vec_id", "label", "embedding")),
        F.count("*").alias("copies"),
    ]
    deduped = materialize(
        keyed_vectors.dropna(subset="key").groupBy("key").agg(*dedup_aggs)
    )

    comparison = CosineComparison(threshold, principal_axes(deduped))
    tiles = _build_tiles(deduped, comparison, block_rows).groupBy("tile")
    edges = materialize(
        tiles.applyInArrow(lambda tile: comparison.compare(tile), TILE_EDGES_SCHEMA)
    )

    clustered = with_component_aggregates(
        deduped.select("key", "vec_id", "copies"), edges, {"smallest": F.min("vec_id")}
    )
    totals = clustered.join(
        edges.groupBy("key").agg(F.sum("n_links").alias("n_links")), "key", "left"
    )
    lookup = totals.select(
        "key",
        "smallest",
        (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    component_id = F.coalesce("smallest", "vec_id")
    return salted_left_join(
        keyed_vectors.select("vec_id", "key"), lookup, "key", spread_by="vec_id"
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _build_tiles(
    deduped: DataFrame, comparison: CosineComparison, block_rows: int
) -> DataFrame:
    binned = map_column(
        deduped,
        "embedding",
        comparison.cells,
        "cell int",
        ["key", "label", "embedding", "copies"],
    )
    group = F.struct("label", F.size("embedding").alias("length"), "cell").alias(
        "group"
    )
    blocked = materialize(
        assign_blocks(
            binned.select("key", "embedding", "copies", group), F.lit(1), block_rows
        )
    )
    neighbours = F.array(
        *(
            F.col("group").withField("cell", F.col("group.cell") + offset)
            for offset in (-1, 0, 1)
        )
    )
    return replicate_to_tiles(
        blocked,
        blocked.select("group")
        .distinct()
        .withColumn("other_group", F.explode(neighbours)),
    )
