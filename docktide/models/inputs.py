"""Common interfaces and sharding helpers for pooled models, which are trained across all stations."""

import math
from dataclasses import dataclass
from typing import Any, ClassVar, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docktide.operators.features import Scaling
from docktide.schemas import STATION_HOUR_KEY, TARGET

SEED = 42
MAX_SHARD_ROWS = 250_000


@dataclass(frozen=True)
class ModelInputs:
    """A model's ordered feature names, with training-set scaling statistics for the features and the target."""

    features: tuple[str, ...]
    scaling: Scaling

    @classmethod
    def fit(cls, train: DataFrame, features: tuple[str, ...]) -> "ModelInputs":
        return cls(features, Scaling.fit(train, [*features, TARGET]))


class Regressor(Protocol):
    """A fitted model."""

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add a ``y_pred`` column, measured in bikes."""

    def diagnostics(self) -> dict[str, DataFrame]:
        """Return small diagnostic tables for the fit, keyed by name."""

    def summary(self) -> dict[str, Any]:
        """Return a training summary for the run's metrics."""


class Learner(Protocol):
    """An estimator for one model family, implemented as a dataclass of hyperparameters."""

    family: ClassVar[str]

    def fit(self, train: DataFrame, inputs: ModelInputs, folder: str) -> Regressor:
        """Train a model and save its parameters to ``folder``."""

    def load(self, spark: SparkSession, inputs: ModelInputs, folder: str) -> Regressor:
        """Load the model that ``fit`` saved to ``folder``."""


def shard_count(n_rows: int, min_rows: int = 4_000, enough: int = 8) -> int:
    """Return the number of partitions for an iterative fit.

    Uses up to ``enough`` partitions of about ``min_rows`` rows, and more once they would exceed ``MAX_SHARD_ROWS``.
    Every partition adds synchronization overhead, so small datasets get few. The count is independent of cluster
    size, so cluster size has no effect on the model.
    """
    return max(
        min(math.ceil(n_rows / min_rows), enough), math.ceil(n_rows / MAX_SHARD_ROWS)
    )


def shuffle_into_shards(rows: DataFrame, n_shards: int) -> DataFrame:
    """Hash-partition rows by station-hour, in a pseudorandom order that is stable across reruns and task retries."""
    return rows.repartition(n_shards, *STATION_HOUR_KEY).sortWithinPartitions(
        F.xxhash64(*STATION_HOUR_KEY), *STATION_HOUR_KEY
    )
