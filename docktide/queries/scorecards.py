"""Evaluation queries for stored runs. Unless noted otherwise, they use each run's test rows with finite predictions."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from docktide.operators import evaluation
from docktide.operators.dispatch import dispatch_list
from docktide.operators.splits import BY_HOUR, TimeSplit
from docktide.plans.holdout import add_y_true
from docktide.plans.run_reports import BY_RUN, compare_runs, rebuild_reports
from docktide.sources.predictions import write_predictions
from docktide.sources.tables import read_table
from docktide.storage import new_scratch_path


def naive_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate four naive baselines on the panel's last week. Any model should outperform them."""
    panel = read_table(spark, data_dir, "station_hours")
    test_df = add_y_true(TimeSplit.of(panel, BY_HOUR).test(panel))
    return evaluation.compare_predictors(
        test_df, evaluation.naive_predictors(), ["n_rows", "mae", "rmse", "r2"]
    )


def model_versus_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run with the naive baselines on exactly the rows that the run scored."""
    return evaluation.compare_to_baselines(
        _read_holdout_predictions(spark, data_dir),
        read_table(spark, data_dir, "station_hours"),
        BY_RUN,
    )


def nonzero_demand_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's error metrics on nonzero net demand, since the many zero-demand hours would mask them."""
    return evaluation.nonzero_report(_read_holdout_predictions(spark, data_dir), BY_RUN)


def error_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's MAE by hour of day."""
    return evaluation.error_by_hour(_read_holdout_predictions(spark, data_dir), BY_RUN)


def error_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-station error metrics for each run, ranked by ascending MAE."""
    return evaluation.rank_stations(_compute_station_errors(spark, data_dir), BY_RUN)


def best_and_worst_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten stations with the lowest MAE and the ten with the highest for each run."""
    return evaluation.extreme_stations(_compute_station_errors(spark, data_dir), BY_RUN)


def station_mean_versus_pooled_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare macro-averaged (per-station) and micro-averaged (pooled) errors to show if a few stations dominate."""
    return evaluation.compare_macro_micro_errors(
        _compute_station_errors(spark, data_dir), BY_RUN
    )


def generalization_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's training and test errors and the gap between them."""
    predictions = read_table(spark, data_dir, "predictions")
    return evaluation.generalization_gap(
        evaluation.finite_predictions(predictions), BY_RUN
    )


def residual_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 60-bin histogram and a density estimate of each run's residuals."""
    return evaluation.residual_distribution(
        _read_holdout_predictions(spark, data_dir), "run_id"
    )


def prediction_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deterministic samples of 8000 actual and predicted values per run for plotting."""
    return evaluation.plot_samples(_read_holdout_predictions(spark, data_dir), BY_RUN)


def forecast_line_plot(
    spark: SparkSession, data_dir: str, stations: Collection[str] | None = None
) -> DataFrame:
    """Return each run's actual and predicted holdout series for line plots of the given stations (default: all)."""
    return evaluation.line_plot_rows(
        _read_holdout_predictions(spark, data_dir), BY_RUN, stations
    )


def scaled_forecast_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale each station's actual and predicted holdout series to [0, 1] to compare their shapes."""
    return evaluation.min_max_scaled_series(
        _read_holdout_predictions(spark, data_dir), BY_RUN
    )


def dispatch_priority_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stations predicted to lose more than five bikes within three hours, per run and hour."""
    return dispatch_list(_read_holdout_predictions(spark, data_dir), BY_RUN)


def forecast_report_rebuild(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the predictions by run, then rebuild the error report for each run and split from that output."""
    output_path = output_dir or new_scratch_path(spark)
    write_predictions(
        read_table(spark, data_dir, "predictions"), f"{output_path}/predictions"
    )
    return rebuild_reports(spark, f"{output_path}/predictions", output_path)


def run_report_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank past runs within each model family by the test MAE in their metric files, whose schemas may differ."""
    return compare_runs(
        read_table(spark, data_dir, "run_reports"),
        output_dir or new_scratch_path(spark),
    )


def _read_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.holdout_predictions(read_table(spark, data_dir, "predictions"))


def _compute_station_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.error_by_station(
        _read_holdout_predictions(spark, data_dir), BY_RUN
    )
