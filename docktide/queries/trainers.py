"""Queries that train, tune and score models on the stored panel.

Each query writes its run artifacts to its output directory. With ``use_saved_model``, the model saved there by a
previous run is loaded instead of retrained.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docktide.models.arima import Orders
from docktide.models.inputs import Regressor
from docktide.models.ridge import fit_ridge
from docktide.models.trees import Forest
from docktide.operators.evaluation import error_by_hour, error_report
from docktide.operators.features import BASE_FEATURES
from docktide.operators.splits import BY_HOUR, TimeSplit
from docktide.plans import network_search, station_forecasts, studies, training
from docktide.plans.comparison import compare_families
from docktide.plans.end_to_end import forecast_from_trips
from docktide.plans.holdout import MODEL_FOLDER, PREDICTION_COLUMNS, add_y_true
from docktide.plans.run_reports import rebuild_from_runs
from docktide.plans.station_forecasts import CALENDAR_SEARCH, LAG_SEARCH
from docktide.plans.tree_search import tune_tree_hyperparameters
from docktide.schemas import TUNING_TRIALS_SCHEMA
from docktide.session import run_concurrently
from docktide.sources.panels import read_panel
from docktide.sources.tables import read_table, table_path
from docktide.storage import new_scratch_path


def boosted_trees_train(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    use_saved_model: bool = False,
) -> DataFrame:
    """Train 100 boosted trees on station, calendar and lag features and predict the holdout week."""
    run = _train(spark, data_dir, training.BOOSTED_TREES, output_dir, use_saved_model)
    return run.predictions.select(*PREDICTION_COLUMNS)


def boosted_trees_weather_train(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str = "weather-trees",
) -> DataFrame:
    """Train the primary model (500 boosted trees with added weather features) and predict the holdout week."""
    output_path = output_dir or new_scratch_path(spark)
    run = training.train_from_path(
        spark,
        table_path(data_dir, "station_hours"),
        run_id,
        output_path,
        training.WEATHER_TREES,
    )
    return run.predictions.select(*PREDICTION_COLUMNS)


def boosted_trees_resumable(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train four checkpointed stages of 25 trees and predict the holdout week. Reuse ``output_dir`` to resume."""
    run = _train(spark, data_dir, training.RESUMABLE_TREES, output_dir)
    return run.predictions.select(
        *PREDICTION_COLUMNS, F.lit(run.model.regressor.trees).alias("trees")
    )


def boosted_trees_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return validation errors for 12 hyperparameter sets of the 100-tree model; refit and test the best."""
    return tune_tree_hyperparameters(
        _load_panel(spark, data_dir), output_dir or new_scratch_path(spark)
    )


def tree_feature_importance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    use_saved_model: bool = False,
) -> DataFrame:
    """Rank the features of the 100-tree model by mean split gain."""
    regressor = _fit(
        spark, data_dir, training.BOOSTED_TREES, output_dir, use_saved_model
    )
    return regressor.feature_importance().select("feature", "splits", "gain", "rank")


def feature_set_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Measure the effect of adding station regions, current weather or previous-hour weather to the 100-tree model."""
    return studies.compare_feature_sets(
        _load_panel(spark, data_dir), output_dir or new_scratch_path(spark)
    )


def boosting_learning_curve(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    use_saved_model: bool = False,
) -> DataFrame:
    """Return the primary model's holdout error after each boosting iteration, to help choose the number of trees."""
    panel = _load_panel(spark, data_dir)
    output_path = output_dir or new_scratch_path(spark)
    model, split = training.fit_model(
        panel, training.WEATHER_TREES, output_path, use_saved_model
    )
    return training.report_learning_curve(model, split.test(panel), output_path)


def weather_outage_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the holdout week with the primary model using observed, missing and mean-imputed weather."""
    return studies.forecast_through_outage(
        _load_panel(spark, data_dir), output_dir or new_scratch_path(spark)
    )


def random_forest_train(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    use_saved_model: bool = False,
    max_depth: int = Forest.max_depth,
) -> DataFrame:
    """Train a random forest of 300 trees and predict the holdout week."""
    run = _train(
        spark, data_dir, _build_forest_config(max_depth), output_dir, use_saved_model
    )
    return run.predictions.select(*PREDICTION_COLUMNS)


def forest_feature_importance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    use_saved_model: bool = False,
    max_depth: int = Forest.max_depth,
) -> DataFrame:
    """Return each feature's split count and share of the random forest's total impurity decrease."""
    forest = _fit(
        spark, data_dir, _build_forest_config(max_depth), output_dir, use_saved_model
    )
    return forest.feature_importance().select("feature", "splits", "impurity_share")


def mlp_train(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    use_saved_model: bool = False,
) -> DataFrame:
    """Train an MLP with hidden layers of 128 and 64 units and predict the holdout week."""
    run = _train(spark, data_dir, training.NEURAL_NETWORK, output_dir, use_saved_model)
    return run.predictions.select(*PREDICTION_COLUMNS)


def mlp_loss_curve(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    use_saved_model: bool = False,
) -> DataFrame:
    """Return the MLP's training loss and validation error per epoch, on the standardized target."""
    return _fit(
        spark, data_dir, training.NEURAL_NETWORK, output_dir, use_saved_model
    ).loss_curve()


def mlp_weekday_train(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train an MLP with added day-of-week features and fewer epochs, and return its holdout errors by hour of day."""
    run = _train(spark, data_dir, training.WEEKDAY_NEURAL_NETWORK, output_dir)
    return error_by_hour(run.predictions, names=["n_rows", "mae", "rmse", "zero_rmse"])


def mlp_random_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return validation errors for 12 randomly sampled MLP hyperparameter sets; refit and test the best."""
    return network_search.search_networks(
        _load_panel(spark, data_dir), output_dir or new_scratch_path(spark)
    )


def mlp_refit_stored_best(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refit an MLP with the best hyperparameters from the latest stored search and predict the holdout week."""
    trials = read_table(spark, data_dir, "tuning_trials")
    run = network_search.refit_stored_best(
        trials, _load_panel(spark, data_dir), output_dir or new_scratch_path(spark)
    )
    return _get_predictions_with_best_trial(
        run, ["run_id", "trial", "hidden_layer_sizes"]
    )


def mlp_search_then_refit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, run_id: int = 1
) -> DataFrame:
    """Log an MLP search's trials, refit the best using only the trial log, and predict the holdout week."""
    panel = _load_panel(spark, data_dir)
    output_path = output_dir or new_scratch_path(spark)
    network_search.try_networks(panel, f"{output_path}/search", run_id=run_id)
    run = network_search.refit_from_search(
        f"{output_path}/search", panel, f"{output_path}/refit"
    )
    trial_log = network_search.read_trial_log(spark, f"{output_path}/search")
    n_trials = trial_log.filter(
        F.col("run_id") == run.metrics["best_trial"]["run_id"]
    ).count()
    predictions = _get_predictions_with_best_trial(
        run, ["run_id", "trial", *network_search.SEARCH_SPACE, "val_mae"]
    )
    return predictions.withColumn("stored_trials", F.lit(n_trials).cast("long"))


def train_then_rebuild_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the 100-tree model as run 1 and the MLP as run 2, then rebuild their reports from the saved artifacts."""
    panel = _load_panel(spark, data_dir)
    output_path = output_dir or new_scratch_path(spark)
    configs = {
        f"{output_path}/runs/1": training.BOOSTED_TREES,
        f"{output_path}/runs/2": training.NEURAL_NETWORK,
    }
    run_concurrently(
        spark,
        [
            partial(training.train_and_report, panel, config, path)
            for path, config in configs.items()
        ],
    )
    return rebuild_from_runs(spark, list(configs), f"{output_path}/rebuilt")


def ridge_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ridge regression on the calendar and lag features and return its training and test errors."""
    panel = _load_panel(spark, data_dir)
    split = TimeSplit.of(panel, BY_HOUR)
    predictions = split.label(panel).withColumn(
        "y_pred", fit_ridge(split.train(panel), BASE_FEATURES)
    )
    return error_report(add_y_true(predictions), ["split"], ["n_rows", "mae", "rmse"])


def model_family_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    forest_depth: int = Forest.max_depth,
) -> DataFrame:
    """Rank the four model families and the four naive baselines on the same test rows."""
    configs = (
        training.BOOSTED_TREES,
        _build_forest_config(forest_depth),
        training.NEURAL_NETWORK,
    )
    return compare_families(
        _load_panel(spark, data_dir), output_dir or new_scratch_path(spark), configs
    )


def saved_model_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the 100-tree model, then reload it and score every panel row."""
    panel = _load_panel(spark, data_dir)
    output_path = output_dir or new_scratch_path(spark)
    training.fit_model(panel, training.BOOSTED_TREES, output_path)
    return training.score_panel(f"{output_path}/{MODEL_FOLDER}", panel, output_path)


def next_hours_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast each active station's net demand for the three hours after the panel ends."""
    output_path = output_dir or new_scratch_path(spark)
    return training.train_and_forecast_ahead(
        _load_panel(spark, data_dir), training.BOOSTED_TREES, output_path
    )


def dispatch_week_replay(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_loss: float = 5.0,
) -> DataFrame:
    """Backtest three-hour-ahead forecasts from each hour of the holdout week, with flagged stations and actuals."""
    output_path = output_dir or new_scratch_path(spark)
    return studies.replay_dispatch_week(
        _load_panel(spark, data_dir), output_path, max_loss=max_loss
    )


def trips_to_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the holdout week from raw trips and weather with the primary model. Reuse ``output_dir`` to resume."""
    trips = read_table(spark, data_dir, "trips")
    weather = read_table(spark, data_dir, "weather_hours")
    run = forecast_from_trips(trips, weather, output_dir or new_scratch_path(spark))
    return run.predictions.select(*PREDICTION_COLUMNS)


def arimax_station_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast the holdout week using one regression with ARMA(1, 1) errors per station."""
    return _forecast(spark, data_dir, station_forecasts.EVERY_STATION, output_dir)


def seasonal_arimax_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    station_limit: int | None = 30,
) -> DataFrame:
    """Forecast the holdout week with daily seasonal ARIMAX for the ``station_limit`` longest series (all if None)."""
    return _forecast(
        spark,
        data_dir,
        replace(station_forecasts.SEASONAL, station_limit=station_limit),
        output_dir,
    )


def calendar_arimax_week_ahead(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    orders: Orders = station_forecasts.DAILY_SEASON,
) -> DataFrame:
    """Forecast a full week ahead per station using only calendar features and daily seasonality."""
    return _forecast(
        spark, data_dir, station_forecasts.WEEK_AHEAD.with_orders(orders), output_dir
    )


def arimax_grid_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tuning_stations: int = LAG_SEARCH.tuning_stations,
    tested_stations: int | None = LAG_SEARCH.final.station_limit,
) -> DataFrame:
    """Grid search 64 seasonal orders on the 12 most active stations; refit and test the best on 30 (all if None)."""
    search = LAG_SEARCH.on_stations(tuning_stations, tested_stations)
    return station_forecasts.search_orders(
        _load_panel(spark, data_dir), search, output_dir or new_scratch_path(spark)
    )


def calendar_arimax_grid_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tuning_stations: int = CALENDAR_SEARCH.tuning_stations,
    tested_stations: int | None = CALENDAR_SEARCH.final.station_limit,
) -> DataFrame:
    """Grid search 32 calendar-only ARIMAX orders on 8 stations; refit and test the best on 20 (all if None)."""
    search = CALENDAR_SEARCH.on_stations(tuning_stations, tested_stations)
    return station_forecasts.search_orders(
        _load_panel(spark, data_dir), search, output_dir or new_scratch_path(spark)
    )


def saved_arimax_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the per-station models, then reload them and return each station's holdout errors."""
    panel = _load_panel(spark, data_dir)
    output_path = output_dir or new_scratch_path(spark)
    config = station_forecasts.EVERY_STATION
    station_forecasts.fit_station_models(panel, config, output_path)
    return station_forecasts.forecast_from_saved(
        panel, config.split_basis, output_path
    ).station_metrics


def _load_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_panel(spark, table_path(data_dir, "station_hours"))


def _train(
    spark: SparkSession,
    data_dir: str,
    recipe: training.TrainingConfig,
    output_dir: str | None,
    use_saved_model: bool = False,
) -> training.TrainingRun:
    output_path = output_dir or new_scratch_path(spark)
    return training.train_and_report(
        _load_panel(spark, data_dir), recipe, output_path, use_saved_model
    )


def _fit(
    spark: SparkSession,
    data_dir: str,
    recipe: training.TrainingConfig,
    output_dir: str | None,
    use_saved_model: bool,
) -> Regressor:
    output_path = output_dir or new_scratch_path(spark)
    model, _ = training.fit_model(
        _load_panel(spark, data_dir), recipe, output_path, use_saved_model
    )
    return model.regressor


def _build_forest_config(max_depth: int) -> training.TrainingConfig:
    return replace(
        training.RANDOM_FOREST,
        learner=replace(training.RANDOM_FOREST.learner, max_depth=max_depth),
    )


def _get_predictions_with_best_trial(
    run: training.TrainingRun, names: Sequence[str]
) -> DataFrame:
    trial_columns = (
        F.lit(run.metrics["best_trial"][name])
        .cast(TUNING_TRIALS_SCHEMA[name].dataType)
        .alias(name)
        for name in names
    )
    return run.predictions.select(*PREDICTION_COLUMNS, *trial_columns)


def _forecast(
    spark: SparkSession,
    data_dir: str,
    recipe: station_forecasts.StationRecipe,
    output_dir: str | None,
) -> DataFrame:
    run = station_forecasts.forecast_stations(
        _load_panel(spark, data_dir), recipe, output_dir or new_scratch_path(spark)
    )
    return run.predictions.select(*PREDICTION_COLUMNS)
