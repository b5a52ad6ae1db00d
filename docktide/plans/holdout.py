"""Holdout evaluation report shared by all trainers."""

import re
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docktide.operators import evaluation
from docktide.operators.splits import TEST
from docktide.schemas import PREDICTIONS_SCHEMA, STATION_HOUR_KEY, TARGET
from docktide.session import run_concurrently
from docktide.sources.csv_tables import write_csv_tables
from docktide.storage import write_table

MODEL_FOLDER = "model"
PREDICTIONS_FOLDER = "test_predictions"
PREDICTION_COLUMNS = (*STATION_HOUR_KEY, "y_true", "y_pred")


def add_y_true(scored: DataFrame) -> DataFrame:
    """Add the panel's target column as ``y_true``, cast to double."""
    return scored.withColumn("y_true", F.col(TARGET).cast("double"))


def parse_run_id(run_dir: str) -> int | str:
    """Return the directory name as the run ID, parsed as an integer if it is one."""
    dir_name = run_dir.rstrip("/").rpartition("/")[2]
    return int(dir_name) if re.fullmatch("0|[1-9][0-9]{0,17}", dir_name) else dir_name


def write_test_predictions(scored: DataFrame, run_dir: str) -> DataFrame:
    """Write scored panel rows with the run ID, split and baseline columns needed to rebuild any report."""
    run_id = parse_run_id(run_dir)
    metadata_cols = {
        "run_id": F.lit(run_id).cast("long" if isinstance(run_id, int) else "string"),
        "split": F.lit(TEST),
    }
    predictions = (
        add_y_true(scored)
        .withColumns(metadata_cols)
        .select(*PREDICTIONS_SCHEMA.names, *evaluation.BASELINE_COLUMNS)
    )
    return write_table(predictions, f"{run_dir}/{PREDICTIONS_FOLDER}")


def write_holdout_report(
    predictions: DataFrame, run_dir: str, model_tables: dict[str, DataFrame]
) -> dict[str, Any]:
    """Write errors by hour and by station along with the model-specific tables, and return the overall metrics.

    The model and the naive baselines are evaluated on the same rows: those with a finite prediction.
    """
    spark = predictions.sparkSession
    valid_predictions = evaluation.finite_predictions(predictions)
    tables = {
        "error_by_hour": evaluation.error_by_hour(
            valid_predictions, names=["n_rows", "mae", "rmse"]
        ).orderBy("hour"),
        "error_by_station": evaluation.error_by_station(valid_predictions).orderBy(
            "mae", "station"
        ),
        **model_tables,
    }
    predictors = {"model": F.col("y_pred")} | evaluation.naive_predictors()
    comparison_rows, nonzero_metrics, _ = run_concurrently(
        spark,
        [
            evaluation.compare_predictors(
                valid_predictions, predictors, evaluation.FULL_REPORT_METRICS
            ).collect,
            evaluation.nonzero_report(valid_predictions).first,
            lambda: write_csv_tables(spark, tables, run_dir),
        ],
    )
    metrics = {
        row.model: {name: row[name] for name in evaluation.FULL_REPORT_METRICS}
        for row in comparison_rows
    }
    return {
        "test": metrics.pop("model", None),
        "test_nonzero": nonzero_metrics and nonzero_metrics.asDict(),
        "baselines": metrics,
    }
