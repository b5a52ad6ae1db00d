"""Check that gradient boosting on binned rows grows the same trees as MLlib, regardless of partitioning."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from docktide.models import binned, boosting, tree_nodes, trees
from docktide.models.inputs import ModelInputs
from docktide.models.trees import Boosting
from tests.builders import make_panel_df, make_synthetic_panel

FEATURES = ("hour", "lag_1h", "lag_24h", "temp_2m")
SMALL_BOOSTING_PARAMS = Boosting(
    trees=2, max_depth=4, learning_rate=0.3, feature_sampling=0.5
)


@pytest.fixture(autouse=True)
def every_panel_is_large(monkeypatch):
    monkeypatch.setattr(trees, "MAX_MLLIB_ROWS", 0)


@pytest.fixture(scope="module")
def rows(spark):
    return make_panel_df(spark, make_synthetic_panel())


@pytest.fixture(scope="module")
def inputs(rows):
    return ModelInputs.fit(rows, FEATURES)


def test_predictions_match_mllib_without_sampling(rows, inputs, out):
    """Add fractional jitter to the target, since integer targets produce ties in gain that either split may win."""
    rows = rows.withColumn(
        "net_demand",
        F.col("net_demand") + F.xxhash64("station", "datetime_hour") / 2.0**64,
    )
    learner = replace(
        SMALL_BOOSTING_PARAMS,
        trees=3,
        row_sampling=1,
        feature_sampling=1,
        min_leaf_rows=3,
    )
    model = learner.fit(rows, inputs, out)
    scored_df = model.predict(rows)
    features_df = scored_df.withColumn(
        "features", array_to_vector(binned.feature_values(inputs))
    ).localCheckpoint()
    mllib_gbt = GBTRegressor(
        labelCol="net_demand",
        maxIter=3,
        maxDepth=4,
        stepSize=0.15,
        minInstancesPerNode=3,
    )
    comparison = (
        mllib_gbt.fit(features_df)
        .transform(features_df)
        .select("y_pred", "prediction", "net_demand")
        .toPandas()
    )
    np.testing.assert_allclose(comparison.y_pred, comparison.prediction, atol=1e-5)
    assert isinstance(model, trees.BoostedTrees)
    assert model.learning_curve(rows)[-1] == pytest.approx(
        np.sqrt(np.mean((comparison.y_pred - comparison.net_demand) ** 2))
    )


def test_trees_are_independent_of_partitioning_and_block_size(
    rows, inputs, monkeypatch
):
    def fit_and_get_nodes(df):
        blocks = binned.training_blocks(df, inputs, binned.fit_bin_edges(df, inputs))
        model = boosting.fit_boosted_trees(
            blocks, tree_params, n_trees=2, learning_rate=0.3, row_sampling=0.8
        )
        return [
            sorted(zip(tree.path, tree.feature, tree.cut, tree.rows, tree.value))
            for tree in model
        ]

    tree_params = tree_nodes.TreeParams(
        len(FEATURES), tried_features=2, max_depth=4, min_leaf_rows=1, seed=42
    )
    two_task_nodes = fit_and_get_nodes(rows)
    for name, value in {
        "MIN_TASK_ROWS": 200,
        "BLOCK_ROWS": 100,
        "MAX_FAN_IN": 2,
    }.items():
        monkeypatch.setattr(binned, name, value)
    assert fit_and_get_nodes(rows.repartition(7)) == two_task_nodes


def test_recomputes_evicted_residuals_and_unpersists_cached_rdds(
    spark, rows, inputs, tmp_path, monkeypatch
):
    def evict_cache_then_grow(*args):
        started_tree_ids.append(args[-1])
        if started_tree_ids == [0, 1, 2]:
            for rdd_id, rdd in dict(get_cached_rdds()).items():
                if rdd_id not in initial_rdd_ids:
                    rdd.unpersist(True)
        return original_grow(*args)

    learner = replace(SMALL_BOOSTING_PARAMS, trees=3, max_depth=2)
    get_cached_rdds = spark.sparkContext._jsc.getPersistentRDDs
    started_tree_ids = []
    original_grow = boosting._grow
    initial_rdd_ids = set(get_cached_rdds())
    baseline_model = learner.fit(rows, inputs, str(tmp_path / "undisturbed"))
    monkeypatch.setattr(boosting, "TREES_PER_LINEAGE", 1)
    monkeypatch.setattr(boosting, "_grow", evict_cache_then_grow)
    np.testing.assert_equal(
        learner.fit(rows, inputs, str(tmp_path / "disturbed")).members,
        baseline_model.members,
    )
    assert (
        started_tree_ids == [0, 1, 2, 2] and set(get_cached_rdds()) <= initial_rdd_ids
    )


def test_fit_together_shares_passes_and_matches_individual_fits(
    rows, inputs, tmp_path, monkeypatch
):
    def record_pass(*args):
        passes.append(args)
        return sum_over_tasks(*args)

    passes = []
    sum_over_tasks = boosting.sum_over_tasks
    monkeypatch.setattr(boosting, "sum_over_tasks", record_pass)
    learners = [
        replace(
            SMALL_BOOSTING_PARAMS,
            max_depth=2,
            learning_rate=0.1,
            row_sampling=0.6,
            min_leaf_rows=50,
            seed=7,
        ),
        SMALL_BOOSTING_PARAMS,
    ]
    models = Boosting.fit_together(
        learners, rows, inputs, [str(tmp_path / name) for name in "ab"]
    )
    assert len(passes) == SMALL_BOOSTING_PARAMS.trees * SMALL_BOOSTING_PARAMS.max_depth
    for learner, model in zip(learners, models, strict=True):
        np.testing.assert_equal(
            model.members, learner.fit(rows, inputs, str(tmp_path / "alone")).members
        )


def test_small_panel_uses_binned_training_above_mllib_row_visit_limit(
    rows, inputs, tmp_path, monkeypatch
):
    monkeypatch.setattr(trees, "MAX_MLLIB_ROWS", inputs.scaling.n_rows)
    monkeypatch.setattr(
        trees,
        "MAX_MLLIB_ROW_VISITS",
        inputs.scaling.n_rows * SMALL_BOOSTING_PARAMS.max_depth,
    )
    assert isinstance(
        replace(SMALL_BOOSTING_PARAMS, trees=1).fit(
            rows, inputs, str(tmp_path / "short")
        ),
        trees.MllibTrees,
    )
    assert isinstance(
        SMALL_BOOSTING_PARAMS.fit(rows, inputs, str(tmp_path / "long")),
        trees.BoostedTrees,
    )


def test_each_row_is_binned_once_with_one_byte_per_feature(rows, inputs):
    blocks = binned.training_blocks(
        rows, inputs, binned.fit_bin_edges(rows, inputs)
    ).collect()
    assert sum(block.bins.nbytes for block in blocks) == rows.count() * len(FEATURES)
    labels = np.concatenate([block.labels for block in blocks]) * binned.label_unit(
        inputs
    )
    assert sorted(labels) == sorted(rows.toPandas().net_demand)


def test_rejects_null_target(rows, inputs, out):
    with pytest.raises(Exception, match="finite target"):
        SMALL_BOOSTING_PARAMS.fit(
            rows.withColumn("net_demand", F.when(F.col("hour") > 0, 1.0)), inputs, out
        )


@pytest.mark.parametrize("n_rows", [0, 50, 10_000])
def test_histograms_contain_sum_and_count_per_bin(n_rows):
    rng = np.random.default_rng(0)
    slots = rng.integers(3, size=n_rows)
    labels = rng.integers(-9, 9, n_rows).astype(float)
    bins = rng.integers(32, size=(5, n_rows), dtype=np.uint8)
    expected = np.zeros((3, 5, 32), complex)
    for feature, column in enumerate(bins):
        np.add.at(expected, (slots, feature, column), labels + 1j)
    np.testing.assert_array_equal(
        tree_nodes.build_histograms(slots, 3, bins, labels), expected
    )


def test_samples_rows_per_tree_and_features_per_node_independently():
    block = binned.Block(
        None,
        np.random.default_rng(0).integers(2**32, size=100_000, dtype=np.uint32),
        None,
    )
    row_masks = np.array(
        [block.draws(42, tree_id) < 0.8 * 2**32 for tree_id in range(20)], float
    )
    np.testing.assert_allclose(
        row_masks @ row_masks.T / 100_000, 0.64 + 0.16 * np.eye(20), atol=0.01
    )
    features = tree_nodes.TreeParams(13, 4, 18, 1, 42).draw_features(
        0, np.arange(1, 100_001, dtype=np.uint64)
    )
    feature_masks = np.eye(13)[features].sum(axis=1)
    np.testing.assert_allclose(
        feature_masks.T @ feature_masks / 100_000, (1 + 3 * np.eye(13)) / 13, atol=0.01
    )
