"""Training, evaluation and batch scoring for a single model pooled across all stations.

A run directory contains ``input_profile.json``, the ``model``, its ``test_predictions``, ``metrics.json``, errors by
hour and by station, and the model's ``feature_importance`` or ``loss_curve``.
"""

from dataclasses import asdict, dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docktide.functions.numbers import fraction_of_rows
from docktide.models.inputs import Learner
from docktide.models.network import Network
from docktide.models.outlook import forecast_next_hours
from docktide.models.pooled import PooledModel, with_station_ids
from docktide.models.trees import Boosting, Forest, StagedBoosting
from docktide.operators import features
from docktide.operators.dispatch import dispatch_list
from docktide.operators.evaluation import BASELINE_COLUMNS, error_report
from docktide.operators.splits import BY_DATE, BY_HOUR, TimeSplit, summarize_split
from docktide.operators.stations import build_station_index
from docktide.plans.holdout import (
    MODEL_FOLDER,
    write_holdout_report,
    write_test_predictions,
    add_y_true,
)
from docktide.schemas import STATION_HOUR_KEY, TARGET
from docktide.session import run_concurrently
from docktide.sources.csv_tables import write_csv
from docktide.sources.panels import read_panel
from docktide.sources.reports import METRICS_FILE
from docktide.storage import write_json, write_table


@dataclass(frozen=True)
class TrainingConfig:
    """The learner, its feature columns, and the time column used to hold out the last week."""

    learner: Learner
    features: tuple[str, ...]
    split_basis: str


BOOSTED_TREES = TrainingConfig(Boosting(), features.STATION_FEATURES, BY_HOUR)
WEATHER_TREES = TrainingConfig(
    Boosting(trees=500, max_depth=8), features.WEATHER_FEATURES, BY_DATE
)
RESUMABLE_TREES = TrainingConfig(
    StagedBoosting(learning_rate=0.1, row_sampling=1.0, feature_sampling=1.0),
    features.BASE_FEATURES,
    BY_DATE,
)
RANDOM_FOREST = TrainingConfig(Forest(), features.STATION_FEATURES, BY_HOUR)
NEURAL_NETWORK = TrainingConfig(Network(), features.STATION_FEATURES, BY_HOUR)
WEEKDAY_NEURAL_NETWORK = TrainingConfig(
    Network(max_epochs=50, patience=5), features.WEEKDAY_FEATURES, BY_DATE
)
TRAINING_CONFIGS = {
    "boosted-trees": BOOSTED_TREES,
    "weather-trees": WEATHER_TREES,
    "resumable-trees": RESUMABLE_TREES,
    "random-forest": RANDOM_FOREST,
    "network": NEURAL_NETWORK,
    "weekday-network": WEEKDAY_NEURAL_NETWORK,
}


@dataclass(frozen=True)
class TrainingRun:
    """A completed run: its model, split, stored test predictions and the contents of ``metrics.json``."""

    model: PooledModel
    split: TimeSplit
    predictions: DataFrame
    metrics: dict[str, Any]


def fit_model(
    panel: DataFrame,
    recipe: TrainingConfig,
    run_dir: str,
    use_saved_model: bool = False,
) -> tuple[PooledModel, TimeSplit]:
    """Train and save a model with the last week held out, or load the saved one. Skips scoring and reporting."""
    features.require_training_columns(panel, recipe.features)
    split = TimeSplit.of(panel, recipe.split_basis)
    return _load_or_train_model(panel, split, recipe, run_dir, use_saved_model), split


def train_and_report(
    panel: DataFrame,
    recipe: TrainingConfig,
    run_dir: str,
    use_saved_model: bool = False,
    notes: dict[str, Any] | None = None,
) -> TrainingRun:
    """Train with the panel's last week held out, score that week, and write the artifacts to ``run_dir``.

    With ``use_saved_model``, the run's saved model is loaded instead of trained. ``notes`` are added to the metrics.
    """
    spark = panel.sparkSession
    features.require_training_columns(panel, recipe.features)
    split = TimeSplit.of(panel, recipe.split_basis)
    profile = _profile_inputs(panel, split, recipe)
    write_json(spark, f"{run_dir}/input_profile.json", profile)

    model = _load_or_train_model(panel, split, recipe, run_dir, use_saved_model)
    # Prune columns explicitly: a forest materializes rows between scoring passes, which blocks Spark's column pruning.
    required_cols = {
        *STATION_HOUR_KEY,
        split.basis,
        TARGET,
        *BASELINE_COLUMNS,
        *model.inputs.features,
    }
    scored = model.predict(
        panel.select(*(name for name in panel.columns if name in required_cols))
    )
    predictions = write_test_predictions(split.test(scored), run_dir)
    report_jobs = [
        lambda: write_holdout_report(
            predictions, run_dir, model.regressor.diagnostics()
        ),
        error_report(add_y_true(split.train(scored))).first,
    ]
    holdout_metrics, train_metrics = run_concurrently(spark, report_jobs)
    metrics = {
        "family": model.learner.family,
        "settings": asdict(model.learner),
        "features": model.inputs.features,
        "fit": model.regressor.summary(),
        "splits": profile["splits"],
        "train": train_metrics.asDict(),
        **holdout_metrics,
        **(notes or {}),
    }
    write_json(spark, f"{run_dir}/{METRICS_FILE}", metrics)
    return TrainingRun(model, split, predictions, metrics)


def train_from_path(
    spark: SparkSession,
    panel_path: str,
    run_id: str,
    output_dir: str,
    recipe: TrainingConfig = WEATHER_TREES,
    panel_format: str = "parquet",
    use_saved_model: bool = False,
) -> TrainingRun:
    """Train on a stored panel and write all artifacts to ``<output_dir>/<run_id>``."""
    panel = read_panel(spark, panel_path, panel_format=panel_format)
    notes = {"run_id": run_id, "panel_path": panel_path}
    return train_and_report(
        panel, recipe, f"{output_dir}/{run_id}", use_saved_model, notes
    )


def report_learning_curve(
    model: PooledModel, test_df: DataFrame, run_dir: str
) -> DataFrame:
    """Write and return the test RMSE after each boosting iteration, along with the zero-prediction baseline."""
    rmse_curve = model.regressor.learning_curve(
        with_station_ids(test_df, model.station_numbers)
    )
    zero_baseline = error_report(
        add_y_true(test_df), names=["n_rows", "zero_rmse"]
    ).first()
    arrow_table = pa.table(
        {
            "trees": pa.array(range(1, len(rmse_curve) + 1), pa.int32()),
            "test_rmse": rmse_curve,
        }
    )
    curve_df = test_df.sparkSession.createDataFrame(arrow_table).select(
        "trees",
        F.lit(zero_baseline.n_rows).cast("long").alias("test_rows"),
        "test_rmse",
        F.lit(zero_baseline.zero_rmse).alias("zero_rmse"),
    )
    return write_csv(curve_df.orderBy("trees"), f"{run_dir}/learning_curve")


def score_panel(
    model_dir: str, panel: DataFrame, output_dir: str, split_basis: str = BY_HOUR
) -> DataFrame:
    """Score every row with a saved boosting, forest or neural network model; write and return ``scored_rows``."""
    model = PooledModel.load(panel.sparkSession, model_dir)
    scored = add_y_true(model.predict(TimeSplit.of(panel, split_basis).label(panel)))
    return write_table(
        scored.select(*STATION_HOUR_KEY, "split", "y_true", "y_pred"),
        f"{output_dir}/scored_rows",
    )


def train_and_forecast_ahead(
    panel: DataFrame, recipe: TrainingConfig, run_dir: str, horizon_hours: int = 3
) -> DataFrame:
    """Train on the full panel, then write and return the ``forecast`` for the next ``horizon_hours`` hours.

    Also writes a ``dispatch_list`` of the stations with a large predicted net outflow over the horizon.
    """
    features.require_training_columns(panel, recipe.features)
    model_dir = f"{run_dir}/{MODEL_FOLDER}"
    model = PooledModel.train(
        recipe.learner, panel, recipe.features, build_station_index(panel), model_dir
    )
    forecast = write_table(
        forecast_next_hours(model, panel, horizon_hours), f"{run_dir}/forecast"
    )
    write_csv(
        dispatch_list(forecast, hours=horizon_hours).orderBy("priority"),
        f"{run_dir}/dispatch_list",
    )
    return forecast


def _load_or_train_model(
    panel: DataFrame,
    split: TimeSplit,
    recipe: TrainingConfig,
    run_dir: str,
    use_saved_model: bool,
) -> PooledModel:
    model_dir = f"{run_dir}/{MODEL_FOLDER}"
    if use_saved_model:
        return PooledModel.load(panel.sparkSession, model_dir)
    return PooledModel.train(
        recipe.learner,
        split.train(panel),
        recipe.features,
        build_station_index(panel),
        model_dir,
    )


def _profile_inputs(
    panel: DataFrame, split: TimeSplit, recipe: TrainingConfig
) -> dict[str, Any]:
    """Return each split's row count, cutoff and dates, and each feature's null rate."""
    null_rate_exprs = (
        fraction_of_rows(F.col(name).isNull()).alias(name)
        for name in recipe.features
        if name in panel.columns
    )
    split_stats, null_rates = run_concurrently(
        panel.sparkSession,
        [summarize_split(panel, split).collect, panel.agg(*null_rate_exprs).first],
    )
    return {
        "splits": {row.split: row.asDict() for row in split_stats},
        "null_shares": null_rates.asDict(),
    }
