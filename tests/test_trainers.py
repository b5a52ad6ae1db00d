"""Tests for the built-in trainers: settings, result schemas, and accuracy at full training settings."""

import inspect
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from docktide.models import network, trees
from docktide.operators import features
from docktide.queries import trainers
from docktide.queries.scorecards_sql import NAIVE_BASELINES
from tests.helpers import run_sql

STATIONS, DAYS = 2, 54
N_TEST_ROWS = STATIONS * 7 * 24
PREDICTIONS_SCHEMA = (
    "station string, datetime_hour timestamp_ntz, y_true double, y_pred double"
)
TRIAL_METRICS_SCHEMA = "val_rows bigint, val_mae double, val_rmse double"
ORDER_TRIALS_SCHEMA = (
    "trial int, p int, d int, q int, seasonal_p int, seasonal_d int, seasonal_q int, stations_tried bigint, "
    "stations_ok bigint, val_mae_mean double, val_rmse_mean double, is_best boolean"
)
# Trainer name -> (expected row count, number of leading key columns, schema).
EXPECTED_RESULTS = {
    "boosted_trees_train": (N_TEST_ROWS, 2, PREDICTIONS_SCHEMA),
    "boosted_trees_weather_train": (N_TEST_ROWS, 2, PREDICTIONS_SCHEMA),
    "boosted_trees_resumable": (N_TEST_ROWS, 2, f"{PREDICTIONS_SCHEMA}, trees int"),
    "boosted_trees_search": (
        12,
        1,
        "trial int, learning_rate double, max_depth int, subsample double, min_leaf_rows int, train_rows bigint, "
        f"{TRIAL_METRICS_SCHEMA}, zero_rmse double, is_best boolean",
    ),
    "tree_feature_importance": (
        13,
        1,
        "feature string, splits bigint, gain double, rank int",
    ),
    "feature_set_comparison": (
        4,
        1,
        "feature_set string, n_features int, train_rows bigint, test_rows bigint, mae double, rmse double, "
        "zero_rmse double, rmse_gain double",
    ),
    "boosting_learning_curve": (
        2,
        1,
        "trees int, test_rows bigint, test_rmse double, zero_rmse double",
    ),
    "weather_outage_forecast": (
        N_TEST_ROWS,
        2,
        "station string, datetime_hour timestamp_ntz, missing_measures int, y_true double, y_pred double, "
        "y_pred_unknown double, y_pred_average double",
    ),
    "random_forest_train": (N_TEST_ROWS, 2, PREDICTIONS_SCHEMA),
    "forest_feature_importance": (
        13,
        1,
        "feature string, splits bigint, impurity_share double",
    ),
    "mlp_train": (N_TEST_ROWS, 2, PREDICTIONS_SCHEMA),
    "mlp_loss_curve": (2, 1, "epoch bigint, train_loss double, held_back_mse double"),
    "mlp_weekday_train": (
        24,
        1,
        "hour int, n_rows bigint, mae double, rmse double, zero_rmse double",
    ),
    "mlp_random_search": (
        12,
        1,
        "trial int, hidden_layer_sizes string, alpha double, learning_rate_init double, batch_size int, max_iter int, "
        f"{TRIAL_METRICS_SCHEMA}, is_best boolean",
    ),
    "mlp_refit_stored_best": (
        N_TEST_ROWS,
        2,
        f"{PREDICTIONS_SCHEMA}, run_id bigint, trial bigint, hidden_layer_sizes string",
    ),
    "mlp_search_then_refit": (
        N_TEST_ROWS,
        2,
        f"{PREDICTIONS_SCHEMA}, run_id bigint, trial bigint, hidden_layer_sizes string, alpha string, learning_rate_init string, "
        "batch_size string, max_iter string, val_mae double, stored_trials bigint",
    ),
    "train_then_rebuild_report": (
        2,
        2,
        "run_id bigint, split string, n_rows bigint, mae double, rmse double, r2 double, mape double, smape double, "
        "zero_rmse double, reported_mae double, reported_rmse double",
    ),
    "ridge_baseline": (2, 1, "split string, n_rows bigint, mae double, rmse double"),
    "model_family_comparison": (
        8,
        1,
        "model string, n_rows bigint, mae double, rmse double, rank int",
    ),
    "saved_model_scoring": (
        STATIONS * DAYS * 24,
        2,
        "station string, datetime_hour timestamp_ntz, split string, y_true double, y_pred double",
    ),
    "next_hours_forecast": (
        STATIONS * 3,
        2,
        "station string, horizon int, datetime_hour timestamp_ntz, lag_1h double, lag_24h double, y_pred double, "
        "cumulative double",
    ),
    "dispatch_week_replay": (
        N_TEST_ROWS,
        2,
        "station string, from_hour timestamp_ntz, pred_1 double, pred_2 double, pred_3 double, "
        "predicted_change double, actual_change double, priority int, needed boolean",
    ),
    "trips_to_forecast": (4 * 7 * 24, 2, PREDICTIONS_SCHEMA),
    "arimax_station_forecast": (N_TEST_ROWS, 2, PREDICTIONS_SCHEMA),
    "seasonal_arimax_forecast": (N_TEST_ROWS, 2, PREDICTIONS_SCHEMA),
    "calendar_arimax_week_ahead": (N_TEST_ROWS, 2, PREDICTIONS_SCHEMA),
    "arimax_grid_search": (64, 1, ORDER_TRIALS_SCHEMA),
    "calendar_arimax_grid_search": (32, 1, ORDER_TRIALS_SCHEMA),
    "saved_arimax_scoring": (
        STATIONS,
        1,
        "station string, train_rows bigint, test_rows bigint, mae double, rmse double, zero_rmse double",
    ),
}
# Report query -> trainer whose saved model it loads.
TRAINER_BY_QUERY = {
    "tree_feature_importance": "boosted_trees_train",
    "forest_feature_importance": "random_forest_train",
    "mlp_loss_curve": "mlp_train",
    "boosting_learning_curve": "weather_outage_forecast",
}


def test_expected_results_cover_all_trainers():
    functions = inspect.getmembers(
        trainers,
        lambda member: getattr(member, "__module__", None) == trainers.__name__,
    )
    assert {name for name, _ in functions if not name.startswith("_")} == set(
        EXPECTED_RESULTS
    )


@pytest.mark.parametrize(
    "query",
    [trainers.boosted_trees_train, trainers.random_forest_train, trainers.mlp_train],
)
def test_model_beats_naive_baselines_at_full_settings(spark, data_dir, query):
    smallest_data_dir = str(Path(data_dir).with_name("sf0.001"))
    predictions_pdf = query(spark, smallest_data_dir).toPandas()
    best_baseline_rmse = min(
        run_sql(smallest_data_dir, NAIVE_BASELINES)["rmse"].to_pylist()
    )
    assert (
        np.sqrt(np.mean((predictions_pdf.y_true - predictions_pdf.y_pred) ** 2))
        < best_baseline_rmse
    )
