from dataclasses import replace

import numpy as np
import pytest

from docktide import schemas
from docktide.models import inputs, network, perceptron
from docktide.models.network import Network, fit_networks
from docktide.operators.features import BASE_FEATURES
from tests.builders import make_df, make_panel_df, make_synthetic_panel

SMALL_NETWORK_PARAMS = Network((8,), learning_rate=0.01, batch_size=128, max_epochs=3)
SETTINGS = {
    "hidden_layer_sizes": "(16, 8)",
    "alpha": "1e-05",
    "learning_rate_init": "0.01",
    "batch_size": "128",
    "max_iter": "4",
}


@pytest.fixture(scope="module")
def rows(spark):
    return make_panel_df(spark, make_synthetic_panel())


@pytest.fixture(scope="module")
def model_inputs(rows):
    return inputs.ModelInputs.fit(rows, BASE_FEATURES)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    layer_sizes = (3, 5, 4, 1)
    parameters = perceptron.initial_parameters(layer_sizes, seed=1).astype(float)
    loss_args = (layer_sizes, rng.normal(size=(20, 3)), rng.normal(size=20), 0.3)

    def compute_loss(weights):
        return perceptron.loss_and_gradient(weights, *loss_args)[0]

    numerical_gradient = [
        (compute_loss(parameters + step) - compute_loss(parameters - step)) / 2e-6
        for step in 1e-6 * np.eye(len(parameters))
    ]
    np.testing.assert_allclose(
        perceptron.loss_and_gradient(parameters, *loss_args)[1],
        numerical_gradient,
        atol=1e-7,
    )


@pytest.mark.parametrize("n_rows", [1, 7, 8, 15, 16, 37])
def test_chunking_with_reused_buffers_matches_single_pass(monkeypatch, n_rows):
    rng = np.random.default_rng(0)
    layer_sizes = (3, 5, 4, 1)
    parameters = perceptron.initial_parameters(layer_sizes, seed=1).astype(float)
    loss_args = (
        parameters,
        layer_sizes,
        rng.normal(size=(n_rows, 3)),
        rng.normal(size=n_rows),
        0.3,
    )
    expected_predictions = perceptron.predict(*loss_args[:3])
    expected_loss_and_gradient = np.hstack(perceptron.loss_and_gradient(*loss_args))
    monkeypatch.setattr(perceptron, "RUN_ROWS", 8)
    buffers = perceptron.Buffers(layer_sizes, 40, parameters.dtype)
    perceptron.loss_and_gradient(
        parameters,
        layer_sizes,
        rng.normal(size=(40, 3)),
        rng.normal(size=40),
        0.3,
        buffers,
    )
    np.testing.assert_allclose(
        np.hstack(perceptron.loss_and_gradient(*loss_args, buffers)),
        expected_loss_and_gradient,
        rtol=1e-10,
    )
    np.testing.assert_allclose(
        perceptron.predict(*loss_args[:3]), expected_predictions, rtol=1e-10
    )


def test_networks_trained_together_are_independent(rows, model_inputs):
    (standalone_model,) = fit_networks(rows, model_inputs, [SMALL_NETWORK_PARAMS])
    other_model, grouped_model = fit_networks(
        rows,
        model_inputs,
        [
            replace(SMALL_NETWORK_PARAMS, hidden_layers=(4, 4), max_epochs=5),
            SMALL_NETWORK_PARAMS,
        ],
    )
    np.testing.assert_array_equal(grouped_model.parameters, standalone_model.parameters)
    assert (len(grouped_model.epochs), len(other_model.epochs)) == (3, 5)


def test_networks_on_single_shard_train_in_parallel(spark, rows, model_inputs):
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    sc.setLocalProperty("spark.jobGroup.id", "five networks")
    try:
        fit_networks(
            rows,
            model_inputs,
            [
                replace(SMALL_NETWORK_PARAMS, max_epochs=1, seed=seed)
                for seed in range(5)
            ],
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    last_stage_id = max(
        tracker.getJobInfo(max(tracker.getJobIdsForGroup("five networks"))).stageIds
    )
    assert tracker.getStageInfo(last_stage_id).numTasks == min(5, sc.defaultParallelism)


def test_job_after_last_epoch_scores_validation_rows_without_training(model_inputs):
    optimizer, state, _ = network._TrainingState(
        SMALL_NETWORK_PARAMS, model_inputs
    ).next_epoch()
    block = (
        np.random.default_rng(0)
        .normal(size=(40, len(BASE_FEATURES) + 2))
        .astype(np.float32)
    )
    epoch_inputs = {
        epoch: (optimizer, state, epoch)
        for epoch in (
            SMALL_NETWORK_PARAMS.max_epochs - 1,
            SMALL_NETWORK_PARAMS.max_epochs,
        )
    }
    (last_epoch_stats, trained_state), (eval_stats, eval_state) = dict(
        network._run_epoch(epoch_inputs, 0, [block.tobytes()])
    ).values()
    assert eval_stats[2:] == last_epoch_stats[2:] and min(eval_stats[2:]) > 0
    np.testing.assert_array_equal(eval_state, state * eval_stats[0])
    assert not np.array_equal(trained_state, eval_state)


def test_cache_eviction_between_epochs_does_not_change_parameters(
    spark, rows, model_inputs, monkeypatch
):
    def evict_then_advance(*args):
        for cached_rdd in list(spark.sparkContext._jsc.getPersistentRDDs().values()):
            cached_rdd.unpersist(True)
        original_advance(*args)

    original_advance = network._TrainingState.advance
    (baseline_model,) = fit_networks(rows, model_inputs, [SMALL_NETWORK_PARAMS])
    monkeypatch.setattr(network._TrainingState, "advance", evict_then_advance)
    np.testing.assert_array_equal(
        fit_networks(rows, model_inputs, [SMALL_NETWORK_PARAMS])[0].parameters,
        baseline_model.parameters,
    )


def test_early_stopping_after_patience_epochs_without_improvement(rows, model_inputs):
    (model,) = fit_networks(
        rows,
        model_inputs,
        [replace(SMALL_NETWORK_PARAMS, learning_rate=1e-9, max_epochs=50, patience=2)],
    )
    assert [epoch for epoch, _, _ in model.epochs] == [1, 2, 3]


def test_tree_aggregation_of_shards_matches_direct_averaging(
    rows, model_inputs, monkeypatch
):
    monkeypatch.setattr(inputs, "MAX_SHARD_ROWS", 300)
    (direct_model,) = fit_networks(rows, model_inputs, [SMALL_NETWORK_PARAMS])
    monkeypatch.setattr(network, "MAX_FAN_IN", 2)
    (tree_aggregated_model,) = fit_networks(rows, model_inputs, [SMALL_NETWORK_PARAMS])
    np.testing.assert_allclose(
        tree_aggregated_model.parameters, direct_model.parameters, atol=1e-5
    )
    assert direct_model.epochs[-1][1] < direct_model.epochs[0][1]


@pytest.mark.parametrize("shards", [1, 8, 64])
def test_model_uses_configured_batch_size_and_beats_baselines_for_any_shard_count(
    spark, monkeypatch, shards
):
    def next_epoch_spy(training_state):
        epoch_inputs.append(original_next_epoch(training_state))
        return epoch_inputs[-1]

    panel = make_synthetic_panel(stations=24)
    train_df = make_panel_df(spark, panel)
    epoch_inputs = []
    original_next_epoch = network._TrainingState.next_epoch
    monkeypatch.setattr(inputs, "MAX_SHARD_ROWS", len(panel) // shards)
    monkeypatch.setattr(network._TrainingState, "next_epoch", next_epoch_spy)
    network_params = Network((16,), learning_rate=0.02, batch_size=16, max_epochs=3)
    (model,) = fit_networks(
        train_df, inputs.ModelInputs.fit(train_df, BASE_FEATURES), [network_params]
    )
    assert inputs.shard_count(len(panel), network.SHARD_ROWS) == shards
    assert {optimizer.batch_rows for optimizer, _, _ in epoch_inputs} == {16}
    predictions_pdf = (
        model.predict(make_panel_df(spark, make_synthetic_panel(seed=9)))
        .toPandas()
        .assign(zero=0)
    )
    mse = (
        predictions_pdf[["y_pred", "zero", "lag_1h", "lag_24h"]]
        .sub(predictions_pdf.net_demand, axis=0)
        .pow(2)
        .mean()
    )
    assert mse.idxmin() == "y_pred"


def stored_trials(spark, scores):
    rows = [
        SETTINGS | {"run_id": run_id, "trial": trial, "val_mae": mae}
        for run_id, trial, mae in scores
    ]
    return make_df(spark, rows, schemas.TUNING_TRIALS_SCHEMA)
