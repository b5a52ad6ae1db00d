"""Model feature sets and feature scaling based on training statistics."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docktide.schemas import (
    CYCLICAL_COLUMNS,
    HISTORY_COLUMNS,
    STATION_HOUR_KEY,
    TARGET,
    WEATHER_FLAGS,
    WEATHER_MEASURES,
    require_columns,
)
from docktide.session import run_concurrently

STATION_ID = "station_id"
# Whole-stage codegen only applies to aggregates with few enough buffer fields, and each column needs eight.
COLUMNS_PER_PASS = 8

# Feature sets, each in model input order.
CALENDAR_FEATURES = CYCLICAL_COLUMNS
SERIES_FEATURES = (*CYCLICAL_COLUMNS, *HISTORY_COLUMNS)
BASE_FEATURES = ("hour", "lat", "lng", *SERIES_FEATURES)
STATION_FEATURES = (STATION_ID, *BASE_FEATURES)
WEEKDAY_FEATURES = (*STATION_FEATURES, "day_of_week")
WEATHER_FEATURES = (
    *(STATION_ID, "hour", "is_weekend", "lat", "lng", "day_of_week"),
    *SERIES_FEATURES,
    *WEATHER_MEASURES,
    *WEATHER_FLAGS,
)


def require_training_columns(panel: DataFrame, features: Sequence[str]) -> None:
    """Raise ``ValueError`` if the panel is missing a key column, the target or a non-derived feature."""
    require_columns(
        panel,
        [
            *STATION_HOUR_KEY,
            "date",
            TARGET,
            *(name for name in features if name != STATION_ID),
        ],
    )


def feature_array(features: Sequence[str]) -> Column:
    """Assemble the unscaled features into an array of doubles, preserving nulls."""
    return F.array(*(F.col(name).cast("double") for name in features))


@dataclass(frozen=True)
class Scaling:
    """Means and population standard deviations of the training data. Constant columns have a deviation of 0.

    ``incomplete`` lists the columns that contain nulls in the training data.
    """

    n_rows: int
    means: dict[str, float]
    deviations: dict[str, float]
    incomplete: list[str]

    @classmethod
    def fit(cls, train: DataFrame, columns: Sequence[str]) -> "Scaling":
        def mean_and_stddev(name: str) -> Column:
            # Rounding error can give a constant column a tiny nonzero stddev, so compare min and max instead.
            nonconstant_stats = F.when(
                F.max(name) > F.min(name), F.array(F.avg(name), F.stddev_pop(name))
            )
            return nonconstant_stats.otherwise(
                F.array(F.coalesce(F.min(name), F.lit(0.0)), F.lit(0.0))
            )

        def aggregate(names: Sequence[str]) -> DataFrame:
            return train.agg(
                F.count("*"),
                F.array(*map(F.count, names)),
                F.array(*map(mean_and_stddev, names)),
            )

        batches = (
            columns[start : start + COLUMNS_PER_PASS]
            for start in range(0, len(columns), COLUMNS_PER_PASS)
        )
        (n_rows, *_), counts, stats = zip(
            *run_concurrently(
                train.sparkSession, [aggregate(names).first for names in batches]
            )
        )
        if not n_rows:
            raise ValueError("The panel has no training rows")
        non_null_counts, (means, stddevs) = chain(*counts), zip(*chain(*stats))
        incomplete = [
            name for name, count in zip(columns, non_null_counts) if count < n_rows
        ]
        return cls(
            n_rows, dict(zip(columns, means)), dict(zip(columns, stddevs)), incomplete
        )

    def filled(self, name: str) -> Column:
        """Impute the column's nulls with its training mean."""
        return F.coalesce(F.col(name).cast("double"), F.lit(self.means[name]))

    def standardized(self, name: str) -> Column:
        """Return the column's z-score. Constant columns are only centered, and nulls become 0."""
        return (self.filled(name) - self.means[name]) / (self.deviations[name] or 1.0)

    def restored(self, name: str, z_score: Column) -> Column:
        """Convert a z-score back to the column's original scale."""
        return z_score * (self.deviations[name] or 1.0) + self.means[name]
