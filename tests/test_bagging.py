"""Tests for random forests in which the subtree under each small node is grown in a single task."""

from dataclasses import replace

import numpy as np
import pytest

from docktide.models import bagging, trees
from docktide.models.binned import Block
from docktide.models.inputs import ModelInputs
from docktide.models.tree_nodes import (
    LEAF_CUT,
    TOP_NODES,
    TreeParams,
    Tree,
    TreeTraverser,
)
from docktide.models.trees import Forest
from docktide.operators.features import BASE_FEATURES
from docktide.plans import training
from tests.builders import make_panel_df, make_synthetic_panel
from tests.helpers import assert_same_rows

N_ROWS = 1_500
TREE_PARAMS = TreeParams(
    n_features=5, tried_features=3, max_depth=11, min_leaf_rows=1, seed=42
)


@pytest.fixture(scope="module")
def block():
    rng = np.random.default_rng(0)
    bins = rng.integers(8, size=(TREE_PARAMS.n_features, N_ROWS), dtype=np.uint8)
    labels = bins[0] * bins[1] + rng.integers(9, size=N_ROWS)
    return Block(
        bins,
        rng.integers(2**32, size=N_ROWS, dtype=np.uint32),
        labels.astype(np.float32),
    )


def train_trees(spark, block, tree_ids):
    sub_blocks = [
        Block(*(column[..., offset::3].copy() for column in block))
        for offset in range(3)
    ]
    return bagging.fit_bagged_trees(
        spark.sparkContext.parallelize(sub_blocks, 2), N_ROWS, TREE_PARAMS, tree_ids
    ).collectAsMap()


def test_each_node_uses_best_candidate_split_on_bootstrap_sample(spark, block):
    def sum_squared_errors(rows):
        return block.labels[rows].astype(float).var() * len(rows) if len(rows) else 0

    def split_rows(rows, feature, threshold):
        return (
            rows[block.bins[feature, rows] <= threshold],
            rows[block.bins[feature, rows] > threshold],
        )

    tree = train_trees(spark, block, [7])[7]
    bootstrap_counts = np.searchsorted(
        bagging.COPY_LIMITS, block.draws(TREE_PARAMS.seed, 7)
    )
    assert (bootstrap_counts.mean(), np.mean(bootstrap_counts == 0)) == pytest.approx(
        (1, np.exp(-1)), abs=0.06
    )
    assert tree.size > TOP_NODES and tree.level.max() == TREE_PARAMS.max_depth
    rows_by_node = {0: np.arange(N_ROWS).repeat(bootstrap_counts)}
    predictions = tree.predict(block.bins)
    for node, features in enumerate(TREE_PARAMS.draw_features(7, tree.path)):
        rows = rows_by_node.pop(node)
        min_error = min(
            sum(map(sum_squared_errors, split_rows(rows, feature, threshold)))
            for feature in features
            for threshold in range(8)
        )
        if tree.cut[node] == LEAF_CUT:
            assert tree.level[
                node
            ] == TREE_PARAMS.max_depth or min_error == pytest.approx(
                sum_squared_errors(rows)
            )
            assert predictions[rows] == pytest.approx(
                block.labels[rows].astype(float).mean()
            )
        else:
            children = split_rows(rows, tree.feature[node], tree.cut[node])
            assert (
                sum(map(sum_squared_errors, children)),
                tree.gain[node],
            ) == pytest.approx((min_error, sum_squared_errors(rows) - min_error))
            rows_by_node[tree.left[node]], rows_by_node[tree.left[node] + 1] = children


def test_task_local_growth_avoids_full_passes_and_matches_level_wise_growth(
    spark, block, monkeypatch
):
    def record_pass(*args):
        passes.append(args)
        return sum_over_blocks(*args)

    passes = []
    sum_over_blocks = bagging.sum_over_blocks
    monkeypatch.setattr(bagging, "sum_over_blocks", record_pass)
    task_local_trees = train_trees(spark, block, range(2))
    assert len(passes) <= 3
    monkeypatch.setattr(bagging, "MAX_BRANCH_ROWS", 0)
    level_wise_trees = train_trees(spark, block, range(2))
    for tree_id in range(2):
        np.testing.assert_array_equal(
            level_wise_trees[tree_id].predict(block.bins),
            task_local_trees[tree_id].predict(block.bins),
        )


def test_predictions_are_independent_of_sub_forest_count(spark, tmp_path):
    panel_df = make_panel_df(spark, make_synthetic_panel())
    inputs = ModelInputs.fit(panel_df, BASE_FEATURES)
    forest = Forest(trees=3, max_depth=5, groves=1)
    split_model = replace(forest, groves=2, groves_in_flight=1).fit(
        panel_df, inputs, str(tmp_path / "parted")
    )
    baseline_model = forest.fit(panel_df, inputs, str(tmp_path / "whole"))
    assert_same_rows(
        split_model.predict(panel_df), baseline_model.predict(panel_df), tolerance=1e-9
    )


@pytest.mark.parametrize(
    "unit, odd, kind", [(0, 0, "i"), (1, 0, "i"), (2**38, 0, "i"), (2**38, 1, "c")]
)
def test_packs_sums_and_counts_into_integers_unless_overflow_is_possible(
    unit, odd, kind
):
    sums = np.arange(-150.0, 50) * unit + odd
    counts = np.full(200, 12, np.uint8)
    packed, unpack = bagging._pack_sums_and_counts(sums, counts)
    assert packed.dtype.kind == kind
    np.testing.assert_array_equal(
        unpack(packed.cumsum()), (sums + 1j * counts).cumsum()
    )


def test_subtrees_are_independent_of_row_chunk_size(spark, block, monkeypatch):
    single_chunk_trees = train_trees(spark, block, [3])
    monkeypatch.setattr(bagging, "RUN_ROWS", 37)
    np.testing.assert_equal(train_trees(spark, block, [3]), single_chunk_trees)


@pytest.mark.parametrize("n_rows", [0, 1, 2_000])
def test_tree_traverser_matches_tree_predictions(spark, block, n_rows):
    bins = (
        np.random.default_rng(1)
        .choice([*range(8), 31], (TREE_PARAMS.n_features, n_rows))
        .astype(np.uint8)
    )
    for tree in (Tree.root(), train_trees(spark, block, [7])[7]):
        predictions = TreeTraverser(bins).predict(
            tree.routes(), tree.level.max(), tree.value
        )
        np.testing.assert_array_equal(predictions, tree.predict(bins))


def test_report_materializes_only_required_columns_between_scoring_passes(
    spark, out, monkeypatch
):
    def record_columns(df):
        materialized_columns.update(df.columns)
        return materialize(df)

    materialized_columns = set()
    materialize = trees.materialize
    monkeypatch.setattr(trees, "materialize", record_columns)
    model_config = replace(training.RANDOM_FOREST, learner=Forest(trees=1, max_depth=1))
    training.train_and_report(
        make_panel_df(spark, make_synthetic_panel()), model_config, out
    )
    assert materialized_columns == {
        "station",
        "datetime_hour",
        "net_demand",
        "y_pred",
        *model_config.features,
    }
