"""Forecast evaluation. Operators take rows with ``y_true`` and ``y_pred`` and group them by the ``by`` columns."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docktide.functions import errors
from docktide.functions.clock import time_literal
from docktide.functions.errors import metric_columns
from docktide.functions.numbers import is_finite, min_max_scale
from docktide.operators.density import kernel_density, bandwidth_stats
from docktide.operators.ordering import top_n_per_group, add_row_number
from docktide.operators.sampling import sample_rows
from docktide.operators.splits import TEST, TRAIN
from docktide.schemas import STATION_HOUR_KEY
from docktide.storage import materialize

BASELINE_COLUMNS = ("lag_1h", "lag_24h", "rolling_mean_3h")
FULL_REPORT_METRICS = ("n_rows", "mae", "rmse", "r2", "mape", "smape")
# Round errors before ranking so that floating-point summation order cannot break ties.
RANKING_DECIMALS = 9
# The operational goal: an average error of less than one bike per station and hour.
TARGET_MAE = 1.0


def finite_predictions(predictions: DataFrame) -> DataFrame:
    """Drop rows whose prediction is null, NaN or infinite."""
    return predictions.filter(is_finite(F.col("y_pred")))


def holdout_predictions(predictions: DataFrame) -> DataFrame:
    """Return the test rows with a finite prediction."""
    return finite_predictions(predictions).filter(F.col("split") == TEST)


def error_report(
    scored: DataFrame,
    by: Sequence[str] = (),
    names: Sequence[str] = FULL_REPORT_METRICS,
) -> DataFrame:
    """Compute the named error metrics per group."""
    return scored.groupBy(*by).agg(*metric_columns(*names))


def error_by_hour(
    scored: DataFrame, by: Sequence[str] = (), names: Sequence[str] = ("n_rows", "mae")
) -> DataFrame:
    """Compute the named error metrics per ``hour`` of day."""
    return error_report(
        scored.withColumn("hour", F.hour("datetime_hour")), [*by, "hour"], names
    )


def error_by_station(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the row count, MAE and RMSE per station."""
    return error_report(scored, [*by, "station"], ["n_rows", "mae", "rmse"])


def rank_stations(station_errors: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add each station's ``rank`` by ascending MAE."""
    ranked = add_row_number(
        materialize(station_errors),
        "rank",
        [F.round("mae", RANKING_DECIMALS), "station"],
        by,
    )
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def extreme_stations(
    station_errors: DataFrame, by: Sequence[str] = (), n: int = 10
) -> DataFrame:
    """Return the ``n`` ``best`` and ``n`` ``worst`` stations by MAE; rank 1 is the most extreme on each ``side``."""
    exploded = station_errors.withColumn("side", F.explode(F.lit(["best", "worst"])))
    sort_key = F.round("mae", RANKING_DECIMALS) * F.when(
        F.col("side") == "best", 1
    ).otherwise(-1)
    top_stations = top_n_per_group(
        exploded, n, "rank", [sort_key, "station"], [*by, "side"]
    )
    return top_stations.select(*by, "side", F.col("rank").cast("int"), "station", "mae")


def compare_macro_micro_errors(
    station_errors: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compare errors pooled over all rows (micro) with the unweighted mean of per-station errors (macro)."""
    weight = F.col("n_rows")
    return station_errors.groupBy(*by).agg(
        F.sum(weight).alias("n_rows"),
        F.count("*").alias("stations"),
        (F.sum(weight * F.col("mae")) / F.sum(weight)).alias("pooled_mae"),
        F.sqrt(F.sum(weight * F.col("rmse") * F.col("rmse")) / F.sum(weight)).alias(
            "pooled_rmse"
        ),
        F.avg("mae").alias("station_mean_mae"),
        F.avg("rmse").alias("station_mean_rmse"),
    )


def naive_predictors() -> dict[str, Column]:
    """Return the baselines a model must beat: zero, the previous hour, the same hour yesterday and the rolling mean."""
    return {"zero": F.lit(0.0)} | {name: F.col(name) for name in BASELINE_COLUMNS}


def compare_predictors(
    df: DataFrame,
    predictors: Mapping[str, Column],
    names: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the named metrics for several predictors on the same rows, returning one row per group and ``model``."""
    structs = (
        F.struct(F.lit(model).alias("model"), expr.alias("y_pred"))
        for model, expr in predictors.items()
    )
    return error_report(
        df.select(*by, "y_true", F.inline(F.array(*structs))), [*by, "model"], names
    )


def compare_to_baselines(
    scored: DataFrame, panel: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compare stored predictions (model ``stored``) with the naive baselines on rows that match the panel."""
    start, end = scored.agg(F.min("datetime_hour"), F.max("datetime_hour")).first()
    panel_in_range = panel.filter(
        F.col("datetime_hour").between(time_literal(start), time_literal(end))
    )
    baselines = panel_in_range.select(
        *STATION_HOUR_KEY, *BASELINE_COLUMNS, F.lit(True).alias("matched")
    )
    joined = scored.join(baselines, list(STATION_HOUR_KEY), "left")
    predictors = {"stored": F.col("y_pred")} | naive_predictors()
    report = compare_predictors(
        joined, predictors, ["n_rows", "mae", "rmse"], [*by, "matched"]
    )
    unmatched_count = F.sum("n_rows").over(Window.partitionBy(*by, "model")) - F.col(
        "n_rows"
    )
    matched = report.withColumn("unmatched_rows", unmatched_count).filter("matched")
    return matched.select(*by, "model", "n_rows", "unmatched_rows", "mae", "rmse")


def nonzero_report(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute error metrics for rows with a nonzero target, along with their share of all rows."""
    flagged = scored.withColumn("nonzero", F.col("y_true") != 0)
    report = error_report(flagged, [*by, "nonzero"], ["n_rows", "mae", "rmse", "r2"])
    share = F.col("n_rows") / F.sum("n_rows").over(Window.partitionBy(*by))
    nonzero = report.withColumn("nonzero_share", share).filter("nonzero")
    return nonzero.select(*by, "n_rows", "nonzero_share", "mae", "rmse", "r2")


def generalization_gap(
    scored: DataFrame, by: Sequence[str] = (), train_sample_size: int | None = None
) -> DataFrame:
    """Compare training and test errors, optionally sampling the training rows. A large gap indicates overfitting."""
    if train_sample_size is not None:
        sample = sample_rows(
            scored.filter(F.col("split") == TRAIN),
            train_sample_size,
            STATION_HOUR_KEY,
            by,
        )
        scored = scored.filter(F.col("split") != TRAIN).unionByName(sample)

    def get_metric(split: str, name: str) -> Column:
        return F.max(F.when(F.col("split") == split, F.col(name)))

    return (
        error_report(scored, [*by, "split"], ["n_rows", "mae", "rmse"])
        .groupBy(*by)
        .agg(
            *(
                F.coalesce(get_metric(split, "n_rows"), F.lit(0)).alias(f"{split}_rows")
                for split in (TRAIN, TEST)
            ),
            *(
                get_metric(split, name).alias(f"{split}_{name}")
                for name in ("mae", "rmse")
                for split in (TRAIN, TEST)
            ),
            *(
                (get_metric(TEST, name) - get_metric(TRAIN, name)).alias(f"{name}_gap")
                for name in ("mae", "rmse")
            ),
        )
    )


def residual_distribution(scored: DataFrame, by: str, bins: int = 60) -> DataFrame:
    """Build an equal-width histogram over each group's residual range, with the kernel density at the bin centers."""
    residuals = scored.select(by, errors.residual().alias("value"))
    stats = bandwidth_stats(residuals, by)
    low = F.col("low")
    value_range = F.col("high") - F.col("low")
    densities = kernel_density(
        residuals, stats, by, low + value_range / bins / 2, value_range / bins, bins
    )

    bin_index = F.least(
        F.floor(bins * (F.col("value") - low) / value_range), F.lit(bins - 1)
    ).cast("int")
    counts = stats.attach(residuals, [by]).groupBy(by, bin_index.alias("point")).count()
    return densities.join(counts, [by, "point"], "left").select(
        by,
        F.col("point").alias("bin"),
        (low + (F.col("point") + 0.5) * value_range / bins).alias("bin_center"),
        F.coalesce("count", F.lit(0)).alias("n_rows"),
        "density",
    )


def plot_samples(
    scored: DataFrame, by: Sequence[str] = (), size: int = 8000, seed: int = 42
) -> DataFrame:
    """Sample ``all`` rows and ``nonzero`` targets separately, adding axis limits that cover each sample."""
    subsets = F.when(F.col("y_true") != 0, F.lit(["all", "nonzero"])).otherwise(
        F.lit(["all"])
    )
    exploded = scored.select(
        *by, F.explode(subsets).alias("subset"), *STATION_HOUR_KEY, "y_true", "y_pred"
    )
    subset_window = Window.partitionBy(*by, "subset")
    return sample_rows(
        exploded, size, STATION_HOUR_KEY, [*by, "subset"], seed
    ).withColumns(
        {
            "axis_min": F.min(F.least("y_true", "y_pred")).over(subset_window),
            "axis_max": F.max(F.greatest("y_true", "y_pred")).over(subset_window),
        }
    )


def line_plot_rows(
    scored: DataFrame, by: Sequence[str] = (), stations: Collection[str] | None = None
) -> DataFrame:
    """Return the full series of the given stations (all if None), with each row's ``position`` in its series."""
    filtered = (
        scored if stations is None else scored.filter(F.col("station").isin(*stations))
    )
    numbered = add_row_number(filtered, "position", ["datetime_hour"], [*by, "station"])
    return numbered.select(*by, "position", *STATION_HOUR_KEY, "y_true", "y_pred")


def min_max_scaled_series(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Min-max scale each station's actual and forecast series independently, indexed by a zero-based ``step``."""
    keys = [*by, "station"]
    columns = {"y_true": "actual_scaled", "y_pred": "forecast_scaled"}
    ranges = scored.groupBy(*keys).agg(
        *(F.min(name).alias(f"min_{name}") for name in columns),
        *(F.max(name).alias(f"max_{name}") for name in columns),
    )
    scaled_cols = (
        min_max_scale(F.col(name), F.col(f"min_{name}"), F.col(f"max_{name}")).alias(
            output_col
        )
        for name, output_col in columns.items()
    )
    indexed = add_row_number(scored, "step", ["datetime_hour"], keys).withColumn(
        "step", (F.col("step") - 1).cast("int")
    )
    return indexed.join(ranges, keys).select(
        *keys, "datetime_hour", "step", *scaled_cols
    )


def rank_runs(runs: DataFrame, target_mae: float = TARGET_MAE) -> DataFrame:
    """Rank each family's runs by ``test_mae`` and flag those that meet the target; both are null without a test MAE."""
    ranked = add_row_number(
        runs, "family_rank", [F.asc_nulls_last("test_mae"), "run_id"], by=["family"]
    )
    family_rank = F.when(
        F.col("test_mae").isNotNull(), F.col("family_rank").cast("int")
    )
    return ranked.withColumns(
        {"family_rank": family_rank, "meets_target": F.col("test_mae") < target_mae}
    )
