"""Boosted-tree hyperparameter tuning on a two-week validation set: initial trials, then local search near the best."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from itertools import islice, product
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docktide.models.inputs import ModelInputs, Regressor
from docktide.models.pooled import with_station_ids
from docktide.models.trees import Boosting
from docktide.operators.evaluation import error_report
from docktide.operators.features import require_training_columns
from docktide.operators.splits import BY_DATE, VALIDATION_DAYS, TimeSplit
from docktide.operators.stations import build_station_index
from docktide.plans.holdout import add_y_true
from docktide.plans.training import BOOSTED_TREES, TrainingConfig, train_and_report
from docktide.session import run_concurrently
from docktide.sources.csv_tables import write_csv
from docktide.storage import materialize_lookup_table, new_scratch_path, write_json


class TreeHyperparameters(NamedTuple):
    """Hyperparameters for one trial. Field names match the columns of the trials table."""

    learning_rate: float
    max_depth: int
    subsample: float
    min_leaf_rows: int

    def applied_to(self, recipe: TrainingConfig) -> TrainingConfig:
        learning_rate, max_depth, subsample, min_leaf_rows = self
        learner = replace(
            recipe.learner,
            learning_rate=learning_rate,
            max_depth=max_depth,
            row_sampling=subsample,
            min_leaf_rows=min_leaf_rows,
        )
        return TrainingConfig(learner, recipe.features, BY_DATE)


# Candidate values per hyperparameter, ascending. The initial trials cover every value; the first is the default model.
SEARCH_SPACE = ((0.02, 0.05, 0.1, 0.2), (3, 4, 5, 6), (0.6, 0.8, 1.0), (1, 10, 50, 200))
INITIAL_TRIALS = (
    TreeHyperparameters(0.05, 6, 0.8, 1),
    TreeHyperparameters(0.02, 5, 0.6, 10),
    TreeHyperparameters(0.1, 4, 1.0, 10),
    TreeHyperparameters(0.2, 3, 0.8, 50),
    TreeHyperparameters(0.1, 6, 0.6, 200),
    TreeHyperparameters(0.05, 5, 1.0, 50),
    TreeHyperparameters(0.1, 3, 0.6, 1),
    TreeHyperparameters(0.2, 4, 1.0, 200),
)


def tune_tree_hyperparameters(
    panel: DataFrame,
    run_dir: str,
    recipe: TrainingConfig = BOOSTED_TREES,
    num_refinement_trials: int = 4,
) -> DataFrame:
    """Evaluate the initial trials and the best one's nearest untried neighbours, then refit and test the overall best.

    Trials within a round run concurrently. Writes and returns the ``trials`` table; ``best_settings.json`` and the
    training artifacts go to the same directory. The best trial is the first with the lowest validation RMSE.
    """
    spark = panel.sparkSession
    require_training_columns(panel, recipe.features)
    split = TimeSplit.of(panel, BY_DATE, VALIDATION_DAYS)
    indexed_panel = with_station_ids(
        panel, materialize_lookup_table(build_station_index(panel))
    )
    inputs = ModelInputs.fit(split.train(indexed_panel), recipe.features)

    def evaluate_trial(params: TreeHyperparameters, model: Regressor) -> dict[str, Any]:
        scored = add_y_true(model.predict(split.validation(indexed_panel)))
        metrics = error_report(
            scored, names=["n_rows", "mae", "rmse", "zero_rmse"]
        ).first()
        metric_names = ("train_rows", "val_rows", "val_mae", "val_rmse", "zero_rmse")
        return params._asdict() | dict(
            zip(metric_names, (inputs.scaling.n_rows, *metrics))
        )

    def run_round(trials: Sequence[TreeHyperparameters]) -> TreeHyperparameters:
        learners = [params.applied_to(recipe).learner for params in trials]
        models = Boosting.fit_together(
            learners,
            split.train(indexed_panel),
            inputs,
            [new_scratch_path(spark) for _ in trials],
        )
        scores = run_concurrently(
            spark, [partial(evaluate_trial, *trial) for trial in zip(trials, models)]
        )
        for params, result in zip(trials, scores):
            results[params] = {"trial": len(results) + 1, **result}
        return min(results, key=lambda params: results[params]["val_rmse"])

    results: dict[TreeHyperparameters, dict[str, Any]] = {}
    candidates = (
        params
        for params in sort_grid_by_distance(run_round(INITIAL_TRIALS))
        if params not in results
    )
    best_params = run_round(list(islice(candidates, num_refinement_trials)))

    trial_records = [
        result | {"is_best": params == best_params}
        for params, result in results.items()
    ]
    trials_df = spark.createDataFrame(pa.Table.from_pylist(trial_records))
    trials_df = trials_df.withColumns(
        {
            name: F.col(name).cast("int")
            for name in ("trial", "max_depth", "min_leaf_rows")
        }
    )
    stored_trials = write_csv(trials_df.orderBy("trial"), f"{run_dir}/trials")
    write_json(spark, f"{run_dir}/best_settings.json", results[best_params])
    train_and_report(
        panel,
        best_params.applied_to(recipe),
        run_dir,
        notes={"best_trial": results[best_params]},
    )
    return stored_trials


def sort_grid_by_distance(center: TreeHyperparameters) -> list[TreeHyperparameters]:
    """Return all hyperparameter combinations, sorted by Manhattan distance from ``center`` in grid steps."""

    def compute_distance(params: TreeHyperparameters) -> int:
        return sum(
            abs(values.index(a) - values.index(b))
            for values, a, b in zip(SEARCH_SPACE, params, center)
        )

    return sorted(
        map(TreeHyperparameters._make, product(*SEARCH_SPACE)), key=compute_distance
    )
