"""Reports on past runs, built from stored predictions or metrics files."""

from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docktide.operators import evaluation
from docktide.plans.holdout import PREDICTIONS_FOLDER, parse_run_id
from docktide.session import run_concurrently
from docktide.sources.csv_tables import write_csv_tables
from docktide.sources.predictions import read_predictions
from docktide.sources.reports import METRICS_FILE, parse_test_metrics, write_reports
from docktide.storage import exists, read_json

BY_RUN = ("run_id",)


def rebuild_reports(
    spark: SparkSession,
    predictions_path: str,
    output_dir: str,
    run_ids: Collection[int] | None = None,
) -> DataFrame:
    """Write each run's ``metrics`` as JSON and its test errors by hour and by station; return the metrics.

    No model is needed. Raises ``FileNotFoundError`` if a requested run has no stored predictions.
    """
    return _write_reports(
        read_predictions(spark, predictions_path, run_ids),
        output_dir,
        evaluation.FULL_REPORT_METRICS,
    )


def rebuild_from_runs(
    spark: SparkSession, run_dirs: Sequence[str], output_dir: str
) -> DataFrame:
    """Rebuild metrics and error reports from run directories of any model family, without the models or the panel.

    The metrics also include ``reported_mae`` and ``reported_rmse``, the values recorded at training time.
    Raises ``FileNotFoundError`` if a directory has no stored predictions.
    """
    missing_dirs = [
        run_dir
        for run_dir in run_dirs
        if not exists(spark, f"{run_dir}/{PREDICTIONS_FOLDER}")
    ]
    if missing_dirs or not run_dirs:
        raise FileNotFoundError(
            f"No stored predictions in the run folders {missing_dirs}"
        )
    id_type = (
        "long"
        if all(isinstance(parse_run_id(run_dir), int) for run_dir in run_dirs)
        else "string"
    )

    def read_run_predictions(run_dir: str) -> DataFrame:
        reported_metrics = (read_json(spark, f"{run_dir}/{METRICS_FILE}") or {}).get(
            "test"
        ) or {}
        reported_cols = {
            f"reported_{name}": F.lit(reported_metrics.get(name)).cast("double")
            for name in ("mae", "rmse")
        }
        run_predictions = spark.read.parquet(f"{run_dir}/{PREDICTIONS_FOLDER}")
        return run_predictions.withColumns(
            reported_cols | {"run_id": F.col("run_id").cast(id_type)}
        )

    predictions = reduce(DataFrame.unionByName, map(read_run_predictions, run_dirs))
    return _write_reports(
        predictions,
        output_dir,
        [*evaluation.FULL_REPORT_METRICS, "zero_rmse"],
        ["reported_mae", "reported_rmse"],
    )


def compare_runs(reports: DataFrame, output_dir: str) -> DataFrame:
    """Write test metrics from ``(run_id, family, report)`` rows as one JSON object per run; rank the stored runs."""
    return evaluation.rank_runs(
        write_reports(parse_test_metrics(reports), f"{output_dir}/run_metrics")
    )


def _write_reports(
    predictions: DataFrame,
    output_dir: str,
    metric_names: Sequence[str],
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Write metrics and error tables. ``passthrough_cols`` must be constant per run and are copied to its metrics."""
    spark = predictions.sparkSession
    group_cols = [*BY_RUN, "split"]
    metrics = evaluation.error_report(
        evaluation.finite_predictions(predictions),
        [*group_cols, *passthrough_cols],
        metric_names,
    )
    test_predictions = evaluation.holdout_predictions(predictions)
    tables = {
        "error_by_hour": evaluation.error_by_hour(test_predictions, BY_RUN).orderBy(
            *BY_RUN, "hour"
        ),
        "error_by_station": evaluation.error_by_station(
            test_predictions, BY_RUN
        ).orderBy(*BY_RUN, "mae", "station"),
    }
    write_jobs = [
        lambda: write_reports(
            metrics.select(*group_cols, *metric_names, *passthrough_cols),
            f"{output_dir}/metrics",
            key="run_id",
        ),
        lambda: write_csv_tables(spark, tables, output_dir),
    ]
    return run_concurrently(spark, write_jobs)[0]
