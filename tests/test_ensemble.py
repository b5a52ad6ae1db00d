"""Tests that bitmap-based ensemble scoring exactly matches per-tree traversal."""

import numpy as np
import pytest

from docktide.models.ensemble import Ensemble
from docktide.models.tree_nodes import MAX_BINS, Tree, build_histograms, rows_in_leaves

N_ROWS, N_FEATURES = 3_000, 5


@pytest.fixture(scope="module")
def members():
    """Return one tree for each depth from 0 to 10, with leaves at multiple levels."""
    rng = np.random.default_rng(0)
    bins = rng.integers(MAX_BINS, size=(N_FEATURES, N_ROWS), dtype=np.uint8)
    labels = rng.normal(size=N_ROWS)
    trees = [Tree.root()._replace(value=np.array([2.5]))]
    for level in range(10):
        leaves = np.flatnonzero(trees[-1].level == level)
        rows, slots = rows_in_leaves(trees[-1], leaves, bins, True)
        histograms = build_histograms(slots, len(leaves), bins[:, rows], labels[rows])
        trees.append(
            trees[-1].split(
                leaves, np.tile(np.arange(N_FEATURES), (len(leaves), 1)), histograms, 3
            )
        )
    assert [tree.level.max() for tree in trees] == list(range(11))
    return trees


@pytest.mark.parametrize("n_rows", [0, 1, 63, 64, 65, 5_000])
def test_ensemble_predictions_match_individual_trees(members, n_rows):
    bins = np.random.default_rng(1).integers(
        MAX_BINS, size=(N_FEATURES, n_rows), dtype=np.uint8
    )
    np.testing.assert_array_equal(
        list(Ensemble(members).predictions(bins)),
        [tree.predict(bins) for tree in members],
    )


def test_shallow_trees_are_scored_without_traversal(members, monkeypatch):
    monkeypatch.delattr(Tree, "leaves_of")
    assert (
        len(
            list(Ensemble(members[:9]).predictions(np.zeros((N_FEATURES, 3), np.uint8)))
        )
        == 9
    )
