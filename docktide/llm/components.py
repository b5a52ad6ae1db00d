"""Connected components of a graph of content keys, computed by repeated per-partition edge contraction."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docktide.llm.frames import salted_left_join, with_group_aggregates
from docktide.storage import materialize

EDGES_PER_TASK = 500_000


def find_component_roots(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the smallest node in each node's component, for an in-memory graph with edges ``(src[i], dst[i])``."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        roots_differ = roots[src] != roots[dst]
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
    return roots


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK, level: int = 0
) -> DataFrame:
    """Label each connected ``key`` in the edges ``(key, other)`` with its ``component``, a representative key.

    Each task contracts a bounded partition of the edges to local roots. A key that appears in several partitions
    connects their roots, and that smaller graph is contracted recursively. Roots are chosen by a different hash at each
    level, so even a chain shrinks by a third per level, and a high-degree node is eliminated after two levels no matter
    how many partitions it spans.
    """
    materialized = materialize(
        edges.filter(F.col("key") != F.col("other")).select("key", "other")
    )
    n_partitions = math.ceil(materialized.count() / edges_per_task)
    if n_partitions <= 1:
        return _contract_edges(materialized.coalesce(1), level)

    local_roots = _contract_edges(
        materialized.repartitionByRange(n_partitions, "other", "key"), level
    )
    selected_roots = materialize(
        local_roots.groupBy("key").agg(
            F.min_by("component", _draw("component", level + 1)).alias("other")
        )
    )
    root_edges = (
        local_roots.join(selected_roots, "key")
        .select(F.col("component").alias("key"), "other")
        .distinct()
    )
    root_components = connected_components(
        root_edges, edges_per_task, level + 1
    ).withColumnRenamed("key", "other")
    resolved = salted_left_join(
        selected_roots, root_components, "other", spread_by="key"
    )
    return materialize(
        resolved.select("key", F.coalesce("component", "other").alias("component"))
    )


def with_component_aggregates(
    nodes: DataFrame, edges: DataFrame, aggregates: dict[str, Column]
) -> DataFrame:
    """Add the ``component`` and per-component aggregates to each ``key``. An isolated key is its own component."""
    labelled_nodes = nodes.join(connected_components(edges), "key", "left")
    return with_group_aggregates(
        labelled_nodes.withColumn("component", F.coalesce("component", "key")),
        "component",
        aggregates,
        "key",
    )


def _draw(column_name: str, level: int) -> Column:
    return F.xxhash64(F.lit(level), column_name)


def _contract_edges(edges: DataFrame, level: int) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if buffered_batches := list(batches):
            endpoints = pa.concat_arrays(
                [batch[side] for side in ("one", "other") for batch in buffered_batches]
            )
            order = np.argsort(endpoints.field("draw").to_numpy())
            encoded_keys = endpoints.field("key").take(order).dictionary_encode()
            node_ids = np.empty_like(order)
            node_ids[order] = encoded_keys.indices.to_numpy()
            keys = encoded_keys.dictionary
            yield pa.record_batch(
                {
                    "key": keys,
                    "component": keys.take(
                        find_component_roots(*np.split(node_ids, 2), len(keys))
                    ),
                }
            )

    src, dst = (
        F.struct(F.col(name).alias("key"), _draw(name, level).alias("draw"))
        for name in ("key", "other")
    )
    endpoints = edges.select(src.alias("one"), dst.alias("other"))
    return materialize(
        endpoints.mapInArrow(contract_partition, "key binary, component binary")
    )
