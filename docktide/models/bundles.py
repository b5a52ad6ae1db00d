"""Histogram computation on feature bundles: groups of correlated features encoded as one two-byte code per row.

For example, all stations share the same calendar and weather in a given hour, so those features have few distinct bin
combinations. Each row is then accumulated once per bundle instead of once per feature. Every task derives bundles from
its own rows. The encoding is lossless, so bundling affects only performance and never the resulting histograms.
"""

import math
from collections.abc import Sequence
from functools import cache
from itertools import combinations
from typing import NamedTuple

import numpy as np

from docktide.models.tree_nodes import MAX_BINS

MAX_CODES = 2**14
# Approximate per-task sample size for grouping features, and the minimum average rows per code to allow a merge.
GROUPING_ROWS, MIN_ROWS_PER_CODE = 50_000, 5
LEAVES_PER_SIEVE = 64
FLOAT32_FRACTION_BITS, FLOAT32_BIAS = 23, 127


class FeatureBundle(NamedTuple):
    """A group of ``features`` and its decoding table ``bins``, indexed by feature and code."""

    features: list[int]
    bins: np.ndarray


class LeafMatcher:
    """Matches rows to up to ``LEAVES_PER_SIEVE`` leaves with one lookup per bundle, regardless of tree depth.

    Each code maps to a bitmask of the leaves that allow its bins. ANDing the masks of a row's codes gives its leaf.
    """

    def __init__(self, bundles: Sequence[FeatureBundle], masks: np.ndarray):
        self.all_bits = np.bitwise_or.reduce(masks, axis=None)
        self.lookups = {}
        is_split = (masks != self.all_bits).any(axis=1)
        for bundle_idx, bundle in enumerate(bundles):
            if feature_masks := [
                masks[feature].take(bins)
                for feature, bins in zip(*bundle)
                if is_split[feature]
            ]:
                self.lookups[bundle_idx] = np.bitwise_and.reduce(feature_masks)

    def bits(self, codes: np.ndarray) -> np.ndarray:
        """Return each row's leaf bit, or 0 if the row matches none of the leaves."""
        bits = np.full(codes.shape[1], self.all_bits)
        for bundle_idx, lookup in self.lookups.items():
            # Indices are always in range here and in HistogramAccumulator; "wrap" is just NumPy's fastest take mode.
            bits &= lookup.take(codes[bundle_idx], mode="wrap")
        return bits

    def values(self, codes: np.ndarray, leaf_values: np.ndarray) -> np.ndarray:
        """Return each row's leaf value, or 0 if the row matches none of the leaves."""
        return np.concatenate(
            [np.zeros(FLOAT32_BIAS, leaf_values.dtype), leaf_values]
        ).take(_exponents(self.bits(codes)))


class HistogramAccumulator:
    """Accumulates per-code histograms across blocks for the leaves of one ``LeafMatcher``."""

    def __init__(
        self, bundles: Sequence[FeatureBundle], masks: np.ndarray, n_leaves: int
    ):
        self.bundles = bundles
        self.sieve = LeafMatcher(bundles, masks)
        self.shape = (n_leaves, *masks.shape)
        self.tables = [
            np.zeros((n_leaves, bundle.bins.shape[1]), complex) for bundle in bundles
        ]

    def add(
        self, codes: np.ndarray, labels: np.ndarray, is_sampled: np.ndarray
    ) -> None:
        if not self.sieve.lookups:
            self._add_to_root(codes, labels, is_sampled)
            return
        bits = self.sieve.bits(codes)
        rows = np.flatnonzero((bits > 0) & is_sampled)
        leaf_indices = _exponents(bits.take(rows, mode="wrap")) - FLOAT32_BIAS
        stats = np.full(len(rows), 1j)
        stats.real = labels.take(rows, mode="wrap")
        for table, bundle_codes in zip(self.tables, codes):
            flat_indices = bundle_codes.take(rows, mode="wrap").astype(np.int32)
            flat_indices += leaf_indices * table.shape[1]
            np.add.at(table.reshape(-1), flat_indices.astype(np.intp), stats)

    def histograms(self) -> np.ndarray:
        """Return the histograms, indexed by leaf, feature and bin."""
        histograms = np.zeros(self.shape, complex)
        for bundle, table in zip(self.bundles, self.tables):
            nonempty = np.flatnonzero(table.imag > 0)
            (leaf_indices, codes), stats = np.divmod(
                nonempty, table.shape[1]
            ), table.take(nonempty)
            offsets = leaf_indices * histograms[0].size
            for feature, bins in zip(*bundle):
                np.add.at(
                    histograms.reshape(-1)[feature * MAX_BINS :],
                    offsets + bins.take(codes),
                    stats,
                )
        return histograms

    def _add_to_root(
        self, codes: np.ndarray, labels: np.ndarray, is_sampled: np.ndarray
    ) -> None:
        """Add all sampled rows to the root. Adding zeros for unsampled rows is faster than filtering every bundle."""
        stats = np.empty(len(labels), complex)
        stats.real, stats.imag = labels * is_sampled, is_sampled
        for (table,), bundle_codes in zip(self.tables, codes):
            np.add.at(table, bundle_codes.astype(np.intp), stats)


def leaf_masks(allowed_bins: np.ndarray) -> np.ndarray:
    """Return a bitmask of the leaves that allow each feature and bin. ``allowed_bins`` has one entry per leaf."""
    bit_positions = np.arange(
        len(allowed_bins), dtype=np.min_scalar_type(2 ** len(allowed_bins) - 1)
    )
    return np.bitwise_or.reduce(
        allowed_bins.astype(bit_positions.dtype) << bit_positions[:, None, None]
    )


def bundle_features(bins: np.ndarray) -> tuple[list[FeatureBundle], np.ndarray]:
    """Bundle correlated features and return the bundles with their codes, indexed by bundle and row."""
    bundles, codes = [], []
    for group in _group_related_features(
        bins[:, :: math.ceil(bins.shape[1] / GROUPING_ROWS)]
    ):
        for feature in group:
            if feature != group[0]:
                joint_codes = codes[-1].astype(np.intp) * MAX_BINS + bins[feature]
                is_present = np.bincount(joint_codes) > 0
                if np.count_nonzero(is_present) <= MAX_CODES:
                    prev_codes, feature_bins = np.divmod(
                        np.flatnonzero(is_present), MAX_BINS
                    )
                    merged_bins = np.vstack(
                        [bundles[-1].bins[:, prev_codes], feature_bins.astype(np.uint8)]
                    )
                    bundles[-1] = FeatureBundle(
                        [*bundles[-1].features, feature],
                        np.ascontiguousarray(merged_bins),
                    )
                    codes[-1] = (
                        (is_present.cumsum() - 1).astype(np.uint16).take(joint_codes)
                    )
                    continue
            bundles.append(
                FeatureBundle([feature], np.arange(MAX_BINS, dtype=np.uint8)[None])
            )
            codes.append(bins[feature])
    return bundles, np.array(codes, np.uint16)


def _group_related_features(bins: np.ndarray) -> list[tuple[int, ...]]:
    """Group features by greedily merging the pair of groups with the smallest relative increase in cardinality."""
    codes = {
        (feature,): column.astype(np.uint32) for feature, column in enumerate(bins)
    }

    @cache
    def n_distinct(left: tuple[int, ...], right: tuple[int, ...]) -> int:
        return 1 + np.count_nonzero(np.diff(np.sort(codes[left] << 16 | codes[right])))

    while pairs := [
        pair
        for pair in combinations(codes, 2)
        if n_distinct(*pair) * MIN_ROWS_PER_CODE <= bins.shape[1]
    ]:
        left, right = min(
            pairs, key=lambda pair: n_distinct(*pair) / max(map(n_distinct, pair, pair))
        )
        joint_codes = codes.pop(left) << 16 | codes.pop(right)
        codes[left + right] = np.unique(joint_codes, return_inverse=True)[1].astype(
            np.uint32
        )
    return list(codes)


def _exponents(bits: np.ndarray) -> np.ndarray:
    """Return each single-bit mask's float32 exponent (bit position plus ``FLOAT32_BIAS``), or 0 if no bit is set."""
    return bits.astype(np.float32).view(np.int32) >> FLOAT32_FRACTION_BITS
