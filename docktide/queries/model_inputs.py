"""Queries that prepare the stored panel for training: splits, features and station selection."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docktide.models.pooled import with_station_ids
from docktide.operators import features, series
from docktide.operators.splits import (
    BY_DATE,
    BY_HOUR,
    TEST,
    TRAIN,
    VALIDATION_DAYS,
    TimeSplit,
    limit_rows_per_split,
    summarize_split,
)
from docktide.operators.stations import build_station_index
from docktide.schemas import STATION_HOUR_KEY, TARGET
from docktide.sources.panels import scan_panel
from docktide.sources.tables import read_table, table_path
from docktide.storage import (
    broadcast_if_small,
    new_scratch_path,
    write_json,
    write_table,
)

# Minimum training rows for the non-seasonal, seasonal and tuned per-station models, respectively.
HISTORY_THRESHOLDS = (200, 504, 720)


def holdout_split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the train and test sets of the last-week holdout, for both hour-based and date-based cutoffs."""
    panel = read_table(spark, data_dir, "station_hours")
    by_hour, by_date = (
        summarize_split(panel, TimeSplit.of(panel, basis))
        for basis in (BY_HOUR, BY_DATE)
    )
    return by_hour.unionByName(by_date)


def weather_feature_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the 27 ordered features, the label and the train/validation/test split.

    Also writes the station index and feature list.
    """
    base_dir = output_dir or new_scratch_path(spark)
    # A fixed schema would fill missing columns with nulls and hide them from the required-column check.
    panel = scan_panel(spark, table_path(data_dir, "station_hours"))
    features.require_training_columns(panel, features.WEATHER_FEATURES)
    write_json(spark, f"{base_dir}/features.json", features.WEATHER_FEATURES)
    return (
        TimeSplit.of(panel, BY_DATE, VALIDATION_DAYS)
        .label(_add_station_ids(panel, base_dir))
        .select(
            *STATION_HOUR_KEY,
            features.STATION_ID,
            "split",
            features.feature_array(features.WEATHER_FEATURES).alias("features"),
            F.col(TARGET).alias("label"),
        )
    )


def standardized_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the neural network's features and target as z-scores.

    Scaling statistics are fitted on the training set and written to JSON.
    """
    base_dir = output_dir or new_scratch_path(spark)
    panel = read_table(spark, data_dir, "station_hours")
    split = TimeSplit.of(panel, BY_HOUR)
    indexed_panel = _add_station_ids(panel, base_dir)
    columns = [*features.STATION_FEATURES, TARGET]
    scaler = features.Scaling.fit(split.train(indexed_panel), columns)
    write_json(spark, f"{base_dir}/scaling.json", asdict(scaler))
    z_scores = (scaler.standardized(name).alias(f"z_{name}") for name in columns)
    return split.label(indexed_panel).select(*STATION_HOUR_KEY, "split", *z_scores)


def eligible_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag which stations have enough history for each type of per-station model."""
    panel = read_table(spark, data_dir, "station_hours")
    return series.longest_series(
        series.series_sizes(panel, TimeSplit.of(panel, BY_DATE))
    ).select(
        "station",
        "train_rows",
        "test_rows",
        *(
            series.is_eligible(min_rows).alias(f"ok_{min_rows}")
            for min_rows in HISTORY_THRESHOLDS
        ),
        F.col("rank").cast("int").alias("length_rank"),
    )


def most_active_series(
    spark: SparkSession, data_dir: str, n_stations: int = 20, n_tuning_stations: int = 8
) -> DataFrame:
    """Return the series of the stations with the highest total absolute net demand.

    The top ``n_tuning_stations`` are flagged for tuning.
    """
    panel = read_table(spark, data_dir, "station_hours")
    top_stations = series.most_active_nonzero(
        series.station_activity(panel), n_stations
    )
    rank = F.col("rank").cast("int")
    return series.restrict_stations(panel, top_stations).select(
        *STATION_HOUR_KEY,
        TARGET,
        "activity",
        rank,
        (rank <= n_tuning_stations).alias("for_tuning"),
    )


def capped_split_rows(
    spark: SparkSession,
    data_dir: str,
    max_train: int | None = 10_000,
    max_test: int | None = 2_000,
) -> DataFrame:
    """Return a deterministic, size-limited subset of each split for a trial training run."""
    panel = read_table(spark, data_dir, "station_hours")
    limited_panel = limit_rows_per_split(
        panel, TimeSplit.of(panel, BY_DATE), {TRAIN: max_train, TEST: max_test}
    )
    return limited_panel.select("split", "position", *STATION_HOUR_KEY, TARGET)


def _add_station_ids(panel: DataFrame, base_dir: str) -> DataFrame:
    return with_station_ids(
        panel,
        broadcast_if_small(
            write_table(build_station_index(panel), f"{base_dir}/station_numbers")
        ),
    )
