"""Train the deep trees of a random forest on binned rows, several at a time (Panda et al., 2009).

Large nodes are split using histograms aggregated across all tasks. The rows of each smaller node are then shuffled to
a single task, which grows the entire subtree locally. This avoids full passes over the data for the many deep nodes.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial

import numpy as np
from pyspark import RDD

from docktide.models.binned import MAX_TASK_ROWS, Block, sum_over_blocks
from docktide.models.passes import prepare_worker
from docktide.models.tree_nodes import (
    MAX_BINS,
    TreeParams,
    Tree,
    TreeTraverser,
    build_histograms,
    rows_in_leaves,
)

MAX_BRANCH_ROWS = 1_500_000
# Subtree histograms are accumulated in chunks of this many rows, which fit in the CPU cache.
RUN_ROWS = 8_192
# A row's count in a bootstrap sample is Poisson(1) distributed. These thresholds are its CDF scaled to 32 bits.
COPY_LIMITS = (
    np.cumsum([math.exp(-1) / math.factorial(copies) for copies in range(12)]) * 2**32
).astype(np.uint32)


def fit_bagged_trees(
    blocks: RDD, n_rows: int, growth: TreeParams, tree_ids: Iterable[int]
) -> RDD:
    """Fit each tree on its own bootstrap sample of all rows, and return an RDD of (tree id, tree) pairs."""
    tops = {
        tree_id: Tree.root()._replace(rows=np.array([float(n_rows)]))
        for tree_id in tree_ids
    }
    new_leaves = dict.fromkeys(tops, np.arange(1))
    small_leaves = defaultdict(list)
    n_partitions = blocks.getNumPartitions()
    for depth in range(growth.max_depth):
        nodes_to_split = {}
        for tree_id, leaves in new_leaves.items():
            is_large = tops[tree_id].rows[leaves] > min(MAX_BRANCH_ROWS, n_rows / 2)
            small_leaves[tree_id] += leaves[~is_large].tolist()
            if is_large.any():
                features = growth.draw_features(
                    tree_id, tops[tree_id].path[leaves[is_large]]
                )
                nodes_to_split[tree_id] = tops[tree_id], leaves[is_large], features
        if not nodes_to_split:
            break
        sums = sum_over_blocks(
            blocks, partial(_top_histograms, nodes_to_split, growth.seed)
        )
        new_leaves = {}
        for tree_id, (top_tree, leaves, features) in nodes_to_split.items():
            histograms, sums = np.split(sums, [len(leaves)])
            tops[tree_id] = top_tree.split(
                leaves, features, histograms, growth.min_leaf_rows
            )
            new_leaves[tree_id] = np.arange(top_tree.size, tops[tree_id].size)

    # Assign subtrees to partitions round-robin in descending size order to balance row counts across tasks.
    subtree_keys = [
        (tree_id, leaf) for tree_id, leaves in small_leaves.items() for leaf in leaves
    ]
    size_ranks = {
        key: rank
        for rank, key in enumerate(
            sorted(subtree_keys, key=lambda k: -tops[k[0]].rows[k[1]])
        )
    }
    subtree_rows = blocks.flatMap(
        partial(_subtree_rows, tops, small_leaves, growth.seed)
    )
    partitioned = subtree_rows.partitionBy(
        max(n_partitions, math.ceil(len(tops) * n_rows / MAX_TASK_ROWS)), size_ranks.get
    )
    subtrees = partitioned.mapPartitions(partial(_grow_subtrees, tops, growth))
    placeholders = blocks.context.parallelize([(tree_id, {}) for tree_id in tops], 1)
    by_tree = subtrees.union(placeholders).reduceByKey(
        lambda acc, x: acc | x, min(n_partitions, len(tops))
    )
    return by_tree.map(lambda kv: (kv[0], tops[kv[0]].grafted(kv[1])))


def _bootstrap_rows(
    tree: Tree, leaves: np.ndarray, seed: int, tree_id: int, block: Block
) -> tuple[np.ndarray, ...]:
    """Return the indices, leaf slots and bootstrap counts of the tree's sampled rows that reach ``leaves``."""
    draws = block.draws(seed, tree_id)
    rows, slots = rows_in_leaves(tree, leaves, block.bins, draws > COPY_LIMITS[0])
    draws = draws.take(rows)
    return (
        rows,
        slots,
        sum((draws > threshold).view(np.uint8) for threshold in COPY_LIMITS),
    )


def _histograms(
    bins: np.ndarray,
    rows: np.ndarray,
    slots: np.ndarray,
    features: np.ndarray,
    labels: np.ndarray,
    copies: np.ndarray,
) -> np.ndarray:
    """Build histograms of the candidate split features for the leaf in each slot."""
    slots, counts = slots.astype(np.intp), copies.astype(float)
    candidate_bins = [
        bins.take(offsets.take(slots) + rows) for offsets in features.T * bins.shape[1]
    ]
    return build_histograms(
        slots, len(features), candidate_bins, labels * counts, counts
    )


def _top_histograms(wanted: Mapping[int, tuple], seed: int, block: Block) -> np.ndarray:
    """Build one block's histograms for the leaves in ``wanted``, concatenated tree by tree."""
    histograms = []
    for tree_id, (top_tree, leaves, features) in wanted.items():
        rows, slots, copies = _bootstrap_rows(top_tree, leaves, seed, tree_id, block)
        histograms.append(
            _histograms(
                block.bins, rows, slots, features, block.labels.take(rows), copies
            )
        )
    return np.concatenate(histograms)


def _subtree_rows(
    tops: Mapping[int, Tree], leaves: Mapping[int, list[int]], seed: int, block: Block
) -> Iterator[tuple]:
    """Yield the bins, labels and bootstrap counts of the block's sampled rows, keyed by (tree id, leaf)."""
    for tree_id, tree_leaves in leaves.items():
        rows, slots, copies = _bootstrap_rows(
            tops[tree_id], np.array(tree_leaves, int), seed, tree_id, block
        )
        for leaf, group in zip(
            tree_leaves,
            np.split(slots.argsort(kind="stable"), np.bincount(slots).cumsum()),
        ):
            if len(leaf_rows := rows.take(group)):
                yield (tree_id, leaf), (
                    block.bins.take(leaf_rows, axis=1),
                    block.labels.take(leaf_rows),
                    copies.take(group),
                )


def _grow_subtrees(
    tops: Mapping[int, Tree], growth: TreeParams, pieces: Iterable[tuple]
) -> Iterator[tuple]:
    prepare_worker()
    chunks_by_subtree = defaultdict(list)
    for subtree_key, chunk in pieces:
        chunks_by_subtree[subtree_key].append(chunk)
    for tree_id, leaf in list(chunks_by_subtree):
        columns = [
            np.concatenate(arrays, axis=-1)
            for arrays in zip(*chunks_by_subtree.pop((tree_id, leaf)))
        ]
        root = Tree.root(tops[tree_id].level[leaf], tops[tree_id].path[leaf])
        yield tree_id, {leaf: _grow_subtree(root, growth, tree_id, *columns)}


def _grow_subtree(
    subtree: Tree,
    growth: TreeParams,
    tree_id: int,
    bins: np.ndarray,
    labels: np.ndarray,
    copies: np.ndarray,
) -> Tree:
    """Grow a subtree level by level from a single node and its rows."""
    packed_stats, unpack = _pack_sums_and_counts(labels.astype(float) * copies, copies)
    chunks = [
        slice(start, start + RUN_ROWS) for start in range(0, len(labels), RUN_ROWS)
    ]
    traversers = [TreeTraverser(bins[:, chunk]) for chunk in chunks]
    level_start = 0
    row_nodes = np.zeros(len(labels), np.intp)
    while level_start < subtree.size and subtree.level[-1] < growth.max_depth:
        leaves = np.arange(level_start, subtree.size)
        routes = subtree.routes()
        features = growth.draw_features(tree_id, subtree.path[leaves])
        # Rows that already ended in a leaf at an earlier level accumulate in a dummy slot at index 0.
        candidate_features = np.concatenate([features[:1], features]).T.copy()
        packed_histograms = np.zeros(
            (*candidate_features.shape, MAX_BINS), packed_stats.dtype
        )
        for chunk, traverser in zip(chunks, traversers):
            row_nodes[chunk] = nodes = traverser.step(routes, row_nodes[chunk])
            slots = np.maximum(nodes - (level_start - 1), 0)
            slot_offsets = slots * MAX_BINS
            for histogram, slot_features in zip(packed_histograms, candidate_features):
                bin_indices = traverser.bins_of(slot_features.take(slots))
                bin_indices += slot_offsets
                np.add.at(histogram.reshape(-1), bin_indices, packed_stats[chunk])
        histograms = unpack(
            np.ascontiguousarray(packed_histograms[:, 1:].swapaxes(0, 1))
        )
        level_start = subtree.size
        subtree = subtree.split(leaves, features, histograms, growth.min_leaf_rows)
    return subtree


def _pack_sums_and_counts(
    sums: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, Callable[[np.ndarray], np.ndarray]]:
    """Pack each row's integer sum and count into one number.

    Returns the packed values and a function that unpacks their totals into histogram cells. Integer addition is faster
    than complex addition, so the count is stored in the bits below the sum. Falls back to complex numbers if that could
    overflow.
    """
    int_sums = sums.astype(np.int64)
    count_mask = 2 ** int(counts.sum()).bit_length() - 1
    used_bits = int(np.bitwise_or.reduce(int_sums)) or 1
    scale = (count_mask + 1) / (used_bits & -used_bits)
    if np.abs(sums).sum() * max(scale, 1) >= 2**62:
        return sums + 1j * counts, np.asarray

    def unpack(totals: np.ndarray) -> np.ndarray:
        cells = np.empty(totals.shape, complex)
        cells.real, cells.imag = (totals & ~count_mask) * (
            1 / scale
        ), totals & count_mask
        return cells

    return (sums * scale).astype(np.int64) + counts, unpack
