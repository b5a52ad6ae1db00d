"""Check that histograms built from bundled features match those built from unbundled bins."""

import numpy as np
import pytest

from docktide.models import boosting, bundles
from docktide.models.binned import Block
from docktide.models.tree_nodes import (
    TreeParams,
    Tree,
    build_histograms,
    rows_in_leaves,
)

N_ROWS, N_FEATURES = 6_000, 12


@pytest.fixture(scope="module")
def block():
    """Return a block with six features determined by hour, four determined by station, and two independent ones."""
    rng = np.random.default_rng(0)
    hour_bins = rng.integers(32, size=(6, 150))[:, rng.integers(150, size=N_ROWS)]
    station_bins = rng.integers(32, size=(4, 90))[:, rng.integers(90, size=N_ROWS)]
    bins = np.vstack(
        [hour_bins, station_bins, rng.integers(32, size=(2, N_ROWS))]
    ).astype(np.uint8)
    labels = 1_000 * bins.sum(axis=0) + rng.integers(9_000, size=N_ROWS)
    return Block(
        bins,
        rng.integers(2**32, size=N_ROWS, dtype=np.uint32),
        labels.astype(np.float32),
    )


def test_correlated_features_are_bundled_together(block):
    feature_bundles, codes = bundles.bundle_features(block.bins)
    assert sorted(sorted(bundle.features) for bundle in feature_bundles) == [
        [0, 1, 2, 3, 4, 5],
        [6, 7, 8, 9],
        [10, 11],
    ]
    assert codes.nbytes == block.bins.nbytes / 2


@pytest.mark.parametrize("n_rows", [1, 7, N_ROWS])
@pytest.mark.parametrize("max_codes", [32, 140, bundles.MAX_CODES])
def test_encoding_is_lossless_even_at_bundle_capacity(
    block, monkeypatch, n_rows, max_codes
):
    monkeypatch.setattr(bundles, "MAX_CODES", max_codes)
    feature_bundles, codes = bundles.bundle_features(block.bins[:, :n_rows])
    assert sorted(
        feature for bundle in feature_bundles for feature in bundle.features
    ) == list(range(N_FEATURES))
    assert codes.max() < max_codes
    for bundle, bundle_codes in zip(feature_bundles, codes):
        np.testing.assert_array_equal(
            bundle.bins[:, bundle_codes], block.bins[bundle.features, :n_rows]
        )


def test_task_seeds_sampling_once_and_builds_root_histogram_without_leaf_matching(
    block, monkeypatch
):
    def record_seed(entropy):
        recorded_seeds.append(entropy)
        return seed_sequence(entropy)

    sample_mask = block.draws(42, 3) <= 2**31
    recorded_seeds = []
    seed_sequence = np.random.SeedSequence
    monkeypatch.setattr(boosting, "CODED_BLOCK_ROWS", 500)
    monkeypatch.setattr(np.random, "SeedSequence", record_seed)
    monkeypatch.delattr(bundles.LeafMatcher, "bits")
    root_request = 0, bundles.leaf_masks(Tree.root().admitted_bins(N_FEATURES)), 1
    actual = boosting._histograms(
        [root_request], [(42, 2**31)], 3, boosting._encode_partition(1, [block])
    )
    expected = build_histograms(
        np.zeros(sample_mask.sum(), int),
        1,
        block.bins[:, sample_mask],
        block.labels[sample_mask],
    )
    np.testing.assert_array_equal(actual, expected)
    assert recorded_seeds == [[42, 3]]


def test_deep_trees_match_unbundled_reference_with_empty_partition(spark, block):
    def get_sorted_nodes(tree):
        return sorted(
            zip(tree.path, tree.feature, tree.cut, tree.rows, tree.value, tree.gain)
        )

    tree_params = TreeParams(
        N_FEATURES, tried_features=9, max_depth=9, min_leaf_rows=1, seed=42
    )
    sub_blocks = [
        Block(*(column[..., offset::2].copy() for column in block))
        for offset in range(2)
    ]
    fitted_trees = boosting.fit_boosted_trees(
        spark.sparkContext.parallelize(sub_blocks, 3),
        tree_params,
        2,
        learning_rate=1,
        row_sampling=0.8,
    )
    assert np.count_nonzero(fitted_trees[0].level == 8) > 2 * bundles.LEAVES_PER_SIEVE
    residuals = block.labels.astype(float)
    for tree_id, tree in enumerate(fitted_trees):
        reference_tree = Tree.root()
        sample_mask = block.draws(tree_params.seed, tree_id) < 0.8 * 2**32
        for level in range(tree_params.max_depth):
            leaves = np.flatnonzero(reference_tree.level == level)
            rows, slots = rows_in_leaves(
                reference_tree, leaves, block.bins, sample_mask
            )
            histograms = build_histograms(
                slots, len(leaves), block.bins[:, rows], residuals[rows]
            )
            features = tree_params.draw_features(tree_id, reference_tree.path[leaves])
            reference_tree = reference_tree.split(
                leaves,
                features,
                histograms[np.arange(len(leaves))[:, None], features],
                1,
            )
        assert get_sorted_nodes(tree) == get_sorted_nodes(reference_tree)
        residuals -= np.rint(reference_tree.predict(block.bins))
