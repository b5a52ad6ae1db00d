"""NumPy routines for growing and scoring a regression tree on binned features.

``bins`` arrays have shape (n_features, n_samples). Each histogram entry is a complex number with the label sum as its
real part and the row count as its imaginary part, so a single addition updates both.
"""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np

MAX_BINS = 32
# Sentinel threshold for leaves. No bin exceeds it and a leaf is its own left child, so traversal stays at the leaf.
LEAF_CUT = 255
# For the first TOP_NODES nodes, one vectorized comparison per split is faster than a per-row split lookup.
TOP_NODES = 127
# Minimum rows per node at which a joint histogram of two features saves more time than marginalizing it costs.
ROWS_FOR_PAIRS = 3_000
# A route is a bit-packed split. From the lowest bits up: feature index, ``LEAF_CUT - cut``, left child index.
FEATURE_BITS, CUT_BITS = 16, 8
SCORING_TYPES = {
    "feature": np.int16,
    "cut": np.uint8,
    "left": np.int32,
    "level": np.uint8,
    "value": np.float64,
}
NODE_TYPES = SCORING_TYPES | {"rows": np.float64, "gain": np.float64, "path": np.uint64}


class TreeParams(NamedTuple):
    """Tree hyperparameters: per-node feature subsampling, stopping criteria and the random seed."""

    n_features: int
    tried_features: int
    max_depth: int
    min_leaf_rows: int
    seed: int

    def draw_features(self, tree_id: int, paths: np.ndarray) -> np.ndarray:
        """Sample each node's features without replacement. Hashing its path gives the same sample in any task."""
        factors = (
            np.random.SeedSequence([self.seed, tree_id, 1]).generate_state(
                self.n_features, np.uint64
            )
            | 1
        )
        hashes = paths[:, None] * factors
        for _ in range(2):
            hashes = (hashes ^ hashes >> 32) * factors
        return np.sort(hashes.argsort(axis=1)[:, : self.tried_features])


class Tree(NamedTuple):
    """A regression tree stored as parallel arrays with one entry per node, parents before children.

    Rows go to child ``left``, or to ``left + 1`` if their bin exceeds ``cut``. After a leading 1, the bits of ``path``
    encode the left/right decisions from the root. Fields after ``value`` are not needed for scoring.
    """

    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    level: np.ndarray
    value: np.ndarray
    rows: np.ndarray | None = None
    gain: np.ndarray | None = None
    path: np.ndarray | None = None

    @classmethod
    def root(cls, level: int = 0, path: int = 1) -> "Tree":
        """Create the root node of a tree, or of a subtree at the given level and path."""
        tree = cls(*(np.empty(0, dtype) for dtype in NODE_TYPES.values()))._with_leaves(
            1
        )
        tree.level[0], tree.path[0] = level, path
        return tree

    @property
    def size(self) -> int:
        return len(self.left)

    def leaves_of(self, bins: np.ndarray) -> np.ndarray:
        """Return the leaf index for each row."""
        nodes = np.zeros(bins.shape[1], np.uint8)
        for node, (feature, cut, left) in enumerate(
            zip(*(column[:TOP_NODES].tolist() for column in self[:3]))
        ):
            if node < left < TOP_NODES:
                step = (bins[feature] > cut).view(np.uint8)
                step += left - node
                step *= (nodes == node).view(np.uint8)
                nodes += step
        levels = self.level[TOP_NODES:]
        return (
            self.descend(bins, nodes, int(np.ptp(levels)) + 1) if len(levels) else nodes
        )

    def descend(
        self, bins: np.ndarray, nodes: np.ndarray, n_levels: int = 1
    ) -> np.ndarray:
        """Return each row's node index after descending ``n_levels`` from ``nodes``."""
        row_indices = np.arange(len(nodes))
        for _ in range(n_levels):
            nodes = nodes.astype(np.intp)
            flat_indices = np.multiply(
                self.feature.take(nodes), len(row_indices), dtype=np.intp
            )
            flat_indices += row_indices
            nodes = self.left.take(nodes) + (
                bins.take(flat_indices) > self.cut.take(nodes)
            )
        return nodes

    def predict(self, bins: np.ndarray) -> np.ndarray:
        return self.value.take(self.leaves_of(bins))

    def routes(self) -> np.ndarray:
        """Pack each node's split into a single integer for ``TreeTraverser``."""
        return (
            self.left.astype(np.int64) << CUT_BITS | LEAF_CUT - self.cut
        ) << FEATURE_BITS | self.feature

    def admitted_bins(self, n_features: int) -> np.ndarray:
        """Return a (node, feature, bin) mask of the bins that satisfy all of a node's ancestor splits."""
        mask = np.ones((self.size, n_features, MAX_BINS), bool)
        for level in range(self.level.max()):
            parents = np.flatnonzero((self.level == level) & (self.cut != LEAF_CUT))
            left = self.left[parents]
            features = self.feature[parents]
            above_cut = np.arange(MAX_BINS) > self.cut[parents, None]
            mask[left] = mask[left + 1] = mask[parents]
            mask[left, features] &= ~above_cut
            mask[left + 1, features] &= above_cut
        return mask

    def split(
        self,
        leaves: np.ndarray,
        features: np.ndarray,
        histograms: np.ndarray,
        min_leaf_rows: int,
    ) -> "Tree":
        """Split each leaf to maximize the reduction in squared error, using its candidate features' histograms."""
        cumsum = histograms.cumsum(axis=2).reshape(len(leaves), -1)
        # Skip empty bins: they yield the same split as the previous threshold, and most bins of deep nodes are empty.
        cuts = np.flatnonzero(histograms.imag > 0)
        gains = np.zeros(cumsum.shape)
        gains.put(
            cuts,
            _split_gains(
                cumsum.take(cuts),
                cumsum[:, -1].take(cuts // cumsum.shape[1]),
                min_leaf_rows,
            ),
        )
        best = gains.argmax(axis=1)
        to_split = np.flatnonzero(gains[np.arange(len(leaves)), best] > 0)
        best, parents = best[to_split], leaves[to_split]

        tree = self._with_leaves(2 * len(to_split))
        tree.feature[parents], tree.cut[parents] = (
            features[to_split, best // MAX_BINS],
            best % MAX_BINS,
        )
        tree.left[parents], tree.gain[parents] = (
            np.arange(self.size, tree.size, 2),
            gains[to_split, best],
        )
        tree.level[self.size :] = (self.level[parents] + 1).repeat(2)
        tree.path[self.size :] = (
            2 * self.path[parents, None] + np.arange(2, dtype=np.uint64)
        ).ravel()
        nodes = np.concatenate([leaves, np.arange(self.size, tree.size)])
        child_totals = np.column_stack(
            [cumsum[to_split, best], cumsum[to_split, -1] - cumsum[to_split, best]]
        )
        totals = np.concatenate([cumsum[:, -1], child_totals.ravel()])
        tree.rows[nodes], tree.value[nodes] = totals.imag, totals.real / np.maximum(
            totals.imag, 1
        )
        return tree

    def grafted(self, subtrees: Mapping[int, "Tree"]) -> "Tree":
        """Return a copy of the tree with the given leaves replaced by subtrees."""
        top = Tree(*(column.copy() for column in self))
        parts, size = [top], self.size
        for leaf, subtree in sorted(subtrees.items()):
            reindexed = subtree._replace(left=subtree.left + (size - 1))
            for column, source in zip(top, reindexed):
                column[leaf] = source[0]
            top.left[leaf] = size if subtree.size > 1 else leaf
            parts.append([column[1:] for column in reindexed])
            size += subtree.size - 1
        return Tree(*map(np.concatenate, zip(*parts)))

    def _with_leaves(self, count: int) -> "Tree":
        tree = Tree(
            *(
                np.concatenate([column, np.zeros(count, column.dtype)])
                for column in self
            )
        )
        tree.cut[self.size :], tree.left[self.size :] = LEAF_CUT, np.arange(
            self.size, tree.size
        )
        return tree


class TreeTraverser:
    """Batch traversal of bit-packed trees with two lookups per level. Each row's bins are stored contiguously."""

    def __init__(self, bins: np.ndarray):
        self.bins = bins.T.ravel()
        self.starts = np.arange(0, bins.size, len(bins))

    def bins_of(self, features: np.ndarray) -> np.ndarray:
        """Look up each row's bin, given one feature index per row."""
        return self.bins.take(features + self.starts).astype(np.int64)

    def step(self, routes: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Descend one level. Adding a bin above the threshold carries into the child bits, giving ``left + 1``."""
        node_routes = routes.take(nodes)
        children = self.bins_of(node_routes & 2**FEATURE_BITS - 1)
        node_routes >>= FEATURE_BITS
        children += node_routes
        children >>= CUT_BITS
        return children

    def predict(self, routes: np.ndarray, depth: int, values: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row."""
        nodes = np.zeros(len(self.starts), np.intp)
        for _ in range(depth):
            nodes = self.step(routes, nodes)
        return values.take(nodes)


def bin_edges(values: np.ndarray) -> list[float]:
    """Return edges for at most ``MAX_BINS`` roughly equal-frequency bins, at midpoints between distinct values."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = ((distinct[:-1] + distinct[1:]) / 2).tolist()
    if len(distinct) <= MAX_BINS:
        return midpoints
    edges = []
    for midpoint, rank in zip(midpoints, (counts.cumsum() - counts / 2)[1:]):
        if rank > (len(edges) + 1) * len(values) / MAX_BINS:
            edges.append(midpoint)
    return edges


def to_bins(values: np.ndarray, edges: Sequence[Sequence[float]]) -> np.ndarray:
    """Convert row-major feature values to bin indices of shape (n_features, n_samples)."""
    columns = values.reshape(-1, len(edges)).T
    return np.array(
        [
            np.searchsorted(column_edges, column)
            for column_edges, column in zip(edges, columns)
        ],
        np.uint8,
    )


def build_histograms(
    slots: np.ndarray,
    n_slots: int,
    bins: Sequence[np.ndarray],
    sums: np.ndarray,
    counts: np.ndarray | None = None,
) -> np.ndarray:
    """Aggregate ``sums`` and ``counts`` (default 1 per row) into histograms indexed by slot, feature and bin."""

    def accumulate(flat_indices: np.ndarray, *shape: int) -> np.ndarray:
        hist = np.empty(math.prod(shape), complex)
        hist.real, hist.imag = np.bincount(flat_indices, sums, len(hist)), np.bincount(
            flat_indices, counts, len(hist)
        )
        return hist.reshape(shape)

    histograms = np.empty((n_slots, len(bins), MAX_BINS), complex)
    n_paired = len(bins) // 2 * 2 if len(slots) >= ROWS_FOR_PAIRS * n_slots else 0
    offsets = np.multiply(slots, MAX_BINS, dtype=np.intp)
    for i in range(n_paired, len(bins)):
        histograms[:, i] = accumulate(offsets + bins[i], n_slots, MAX_BINS)
    offsets *= MAX_BINS
    for i in range(0, n_paired, 2):
        joint = accumulate(
            offsets + (bins[i].astype(np.uint16) * MAX_BINS + bins[i + 1]),
            n_slots,
            MAX_BINS,
            MAX_BINS,
        )
        histograms[:, i], histograms[:, i + 1] = joint.sum(axis=2), joint.sum(axis=1)
    return histograms


def rows_in_leaves(
    tree: Tree, leaves: np.ndarray, bins: np.ndarray, in_bag: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the sampled rows that reach ``leaves``, and each row's slot (its index into ``leaves``)."""
    slot_by_node = np.full(tree.size, -1, np.min_scalar_type(-tree.size))
    slot_by_node[leaves] = np.arange(len(leaves))
    slots = slot_by_node.take(tree.leaves_of(bins))
    row_indices = np.flatnonzero((slots >= 0) & in_bag)
    return row_indices, slots.take(row_indices)


def _split_gains(
    left: np.ndarray, totals: np.ndarray, min_leaf_rows: int
) -> np.ndarray:
    """Return the squared error reduction from splitting ``left`` off ``totals``, or 0 if either child is too small."""
    right = totals - left
    is_valid = np.minimum(left.imag, right.imag) >= max(min_leaf_rows, 1)
    contrast = (left.real * right.imag - right.real * left.imag) * is_valid
    return contrast**2 / np.maximum(left.imag * right.imag * totals.imag, 1)
