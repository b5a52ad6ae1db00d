"""Data-parallel gradient boosting on binned rows.

Each tree level is one Spark job with no shuffle: every task builds histograms from its cached rows, and splits are
chosen from their sum. Only the smaller child's histogram is computed; the larger one is derived by subtracting it
from the parent's.

The first element of a cached partition is its list of feature bundles. The rest are row blocks that hold bundle codes
instead of bins, and the residuals of every model being trained instead of labels.
"""

import logging
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from py4j.protocol import Py4JJavaError
from pyspark import RDD

from docktide.models.binned import Block, make_row_hasher, sum_over_tasks
from docktide.models.bundles import (
    LEAVES_PER_SIEVE,
    LeafMatcher,
    HistogramAccumulator,
    bundle_features,
    leaf_masks,
)
from docktide.models.passes import (
    CACHE_STORAGE_LEVEL,
    PickleCachedFunction,
    prepare_worker,
)
from docktide.models.tree_nodes import LEAF_CUT, TreeParams, Tree

logger = logging.getLogger(__name__)

TREES_PER_LINEAGE = 5
LOST_BLOCK = "CHECKPOINT_RDD_BLOCK_ID_NOT_FOUND"
MAX_REBUILDS = 10
# Encoded blocks of this many rows fit in the CPU cache while histograms are computed.
CODED_BLOCK_ROWS = 32_768


class BoosterParams(NamedTuple):
    """Hyperparameters of one boosted model, excluding the number of trees."""

    growth: TreeParams
    learning_rate: float
    row_sampling: float


def fit_boosted_trees(
    blocks: RDD,
    params: TreeParams,
    n_trees: int,
    learning_rate: float,
    row_sampling: float,
) -> list[Tree]:
    """Fit one boosted model. The first tree has full weight, and the rest are scaled by the learning rate."""
    (trees,) = fit_boosted_models(
        blocks, [BoosterParams(params, learning_rate, row_sampling)], n_trees
    )
    return trees


def fit_boosted_models(
    blocks: RDD, boosters: Sequence[BoosterParams], n_trees: int
) -> list[list[Tree]]:
    """Fit several boosted models in shared passes over the data, producing the same trees as separate fits.

    The residuals' lineage is truncated with local checkpoints, which avoids rewriting all rows to shared storage.
    If checkpoint blocks are lost with an executor, the residuals are recomputed from the input and the fitted trees.
    """
    encoded = blocks.mapPartitions(partial(_encode_partition, len(boosters)))
    n_features = boosters[0].growth.n_features
    rounds, rebuilds = [], 0
    cached_rdds = [_residuals(encoded, [], n_features)]
    try:
        while len(rounds) < n_trees:
            try:
                trees = _grow(cached_rdds[-1], boosters, len(rounds))
            except Py4JJavaError as error:
                rebuilds += 1
                if LOST_BLOCK not in str(error) or rebuilds > MAX_REBUILDS:
                    raise
                logger.warning("Rebuilding the lost residuals of %d trees", len(rounds))
                cached_rdds.append(_residuals(encoded, rounds, n_features))
                continue
            while len(cached_rdds) > 1:
                cached_rdds.pop(0).unpersist()
            rates = [booster.learning_rate if rounds else 1 for booster in boosters]
            rounds.append(
                [
                    tree._replace(value=tree.value * rate)
                    for tree, rate in zip(trees, rates)
                ]
            )
            cached_rdds.append(_residuals(cached_rdds[-1], rounds[-1:], n_features))
            if len(rounds) % TREES_PER_LINEAGE == 0:
                cached_rdds[-1].localCheckpoint()
    finally:
        for residuals in cached_rdds:
            residuals.unpersist()
    return [
        [round_trees[model_idx] for round_trees in rounds]
        for model_idx in range(len(boosters))
    ]


class _TreeBuilder:
    """Grows a tree level by level. ``wanted`` holds the leaves that need histograms, and is empty once it is done."""

    def __init__(self, params: TreeParams, number: int):
        self.growth = params
        self.number = number
        self.tree = Tree.root()
        self.wanted = np.arange(1)
        self.siblings = np.arange(0)
        self.parents = None

    def deepen(self, computed: np.ndarray) -> None:
        leaves = np.concatenate([self.wanted, self.siblings])
        histograms = (
            computed
            if self.parents is None
            else np.concatenate([computed, self.parents - computed])
        )
        features = self.growth.draw_features(self.number, self.tree.path[leaves])
        candidate_histograms = histograms[np.arange(len(leaves))[:, None], features]
        self.tree = tree = self.tree.split(
            leaves, features, candidate_histograms, self.growth.min_leaf_rows
        )
        should_expand = (tree.left[leaves] != leaves) & (
            tree.level[-1] < self.growth.max_depth
        )
        left = tree.left[leaves[should_expand]]
        right_is_smaller = tree.rows[left + 1] < tree.rows[left]
        self.wanted, self.siblings = left + right_is_smaller, left + ~right_is_smaller
        self.parents = histograms[should_expand]


def _grow(residuals: RDD, boosters: Sequence[BoosterParams], number: int) -> list[Tree]:
    """Grow each model's tree for boosting round ``number``, subsampling rows per tree and features per node."""
    builders = [_TreeBuilder(booster.growth, number) for booster in boosters]
    samples = [
        (booster.growth.seed, int(booster.row_sampling * (2**32 - 1)))
        for booster in boosters
    ]
    while active := {
        model_idx: builder
        for model_idx, builder in enumerate(builders)
        if len(builder.wanted)
    }:
        requests = [
            (model_idx, masks, len(leaves))
            for model_idx, builder in active.items()
            for leaves, masks in _leaf_groups(
                builder.tree, builder.wanted, builder.growth.n_features
            )
        ]
        histograms = sum_over_tasks(
            residuals, partial(_histograms, requests, samples, number)
        )
        for builder in active.values():
            tree_histograms, histograms = np.split(histograms, [len(builder.wanted)])
            builder.deepen(tree_histograms)
    return [builder.tree for builder in builders]


def _leaf_groups(
    tree: Tree, leaves: np.ndarray, n_features: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield groups of leaves small enough for one ``LeafMatcher``, each with its bitmasks."""
    allowed_bins = tree.admitted_bins(n_features)
    for group in np.split(
        leaves, range(LEAVES_PER_SIEVE, len(leaves), LEAVES_PER_SIEVE)
    ):
        yield group, leaf_masks(allowed_bins[group])


def _residuals(encoded: RDD, rounds: Sequence[Sequence[Tree]], n_features: int) -> RDD:
    """Return a persisted RDD of the residuals after the given boosting rounds, each with one tree per model."""
    changes = [
        (model_idx, masks, np.rint(tree.value[leaves]).astype(np.float32))
        for trees in rounds
        for model_idx, tree in enumerate(trees)
        for leaves, masks in _leaf_groups(
            tree, np.flatnonzero(tree.cut == LEAF_CUT), n_features
        )
    ]
    return encoded.mapPartitions(partial(_update_residuals, changes)).persist(
        CACHE_STORAGE_LEVEL
    )


def _encode_partition(n_models: int, blocks: Iterable[Block]) -> Iterator:
    if columns := [np.concatenate(arrays, axis=-1) for arrays in zip(*blocks)]:
        bins, keys, labels = columns
        bundles, codes = bundle_features(bins)
        yield bundles
        for start in range(0, len(keys), CODED_BLOCK_ROWS):
            rows = slice(start, start + CODED_BLOCK_ROWS)
            # Use a plain tuple to avoid pickling a class definition with the block.
            yield codes[:, rows].copy(), keys[rows], np.tile(
                labels[rows], (n_models, 1)
            )


@PickleCachedFunction
def _update_residuals(changes: Sequence[tuple], partition: Iterable) -> Iterator:
    prepare_worker()
    blocks = iter(partition)
    if bundles := next(blocks, None):
        yield bundles
        matchers = [
            (model_idx, LeafMatcher(bundles, masks), leaf_values)
            for model_idx, masks, leaf_values in changes
        ]
        for codes, keys, labels in blocks:
            residuals = labels.copy()
            for model_idx, matcher, leaf_values in matchers:
                residuals[model_idx] -= matcher.values(codes, leaf_values)
            yield codes, keys, residuals


@PickleCachedFunction
def _histograms(
    wanted: Sequence[tuple],
    samples: Sequence[tuple[int, int]],
    number: int,
    blocks: Iterator,
) -> np.ndarray | int:
    """Compute one task's histograms for the requested leaves, in model order. Return 0 if the task has no rows."""
    if not (bundles := next(blocks, None)):
        return 0
    accumulators = [
        (model_idx, HistogramAccumulator(bundles, masks, n_leaves))
        for model_idx, masks, n_leaves in wanted
    ]
    hashers = {seed: make_row_hasher(seed, number) for seed in dict(samples)}
    for codes, keys, residuals in blocks:
        hashes = {seed: hasher(keys) for seed, hasher in hashers.items()}
        for model_idx, accumulator in accumulators:
            seed, threshold = samples[model_idx]
            accumulator.add(codes, residuals[model_idx], hashes[seed] <= threshold)
    return np.concatenate([accumulator.histograms() for _, accumulator in accumulators])
