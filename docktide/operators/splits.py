"""Time-based panel splits. All stations share the same cutoffs to prevent leakage of future data into training."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docktide.functions.clock import month_start, time_literal
from docktide.functions.numbers import fraction_of_rows
from docktide.operators.ordering import top_n_per_group
from docktide.schemas import STATION_HOUR_KEY, TARGET

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"
TEST_DAYS, VALIDATION_DAYS = 7, 14
# The column that is compared with the cutoffs. The two give different splits when the panel's last day is incomplete.
BY_HOUR, BY_DATE = "datetime_hour", "date"


@dataclass(frozen=True)
class TimeSplit:
    """Assigns rows after ``test_cutoff`` to test, others after ``train_cutoff`` to validation, and the rest to train.

    The cutoffs are literals in the query plan, so each split's filter is pushed down to the file scan.
    """

    basis: str
    train_cutoff: datetime | None
    test_cutoff: datetime | None

    @classmethod
    def of(
        cls,
        panel: DataFrame,
        time_col: str,
        validation_days: int = 0,
        test_days: int = TEST_DAYS,
    ) -> "TimeSplit":
        """Derive the cutoffs by counting days back from the panel's latest hour or date."""
        latest = panel.agg(F.max(time_col).cast("timestamp_ntz")).first()[0]
        if latest is None:
            return cls(time_col, None, None)
        test_cutoff = latest - timedelta(days=test_days)
        return cls(time_col, test_cutoff - timedelta(days=validation_days), test_cutoff)

    def label(self, panel: DataFrame) -> DataFrame:
        """Add each row's ``split``."""
        split = F.when(self._after(self.test_cutoff), TEST).when(
            self._after(self.train_cutoff), VALIDATION
        )
        return panel.withColumn("split", split.otherwise(TRAIN))

    def train(self, panel: DataFrame) -> DataFrame:
        return panel.filter(~self._after(self.train_cutoff))

    def validation(self, panel: DataFrame) -> DataFrame:
        return panel.filter(
            self._after(self.train_cutoff) & ~self._after(self.test_cutoff)
        )

    def test(self, panel: DataFrame) -> DataFrame:
        return panel.filter(self._after(self.test_cutoff))

    def _after(self, cutoff: datetime | None) -> Column:
        cutoff_literal = time_literal(cutoff)
        return F.col(self.basis) > (
            cutoff_literal.cast("date") if self.basis == BY_DATE else cutoff_literal
        )


def summarize_split(panel: DataFrame, split: TimeSplit) -> DataFrame:
    """Report the row count, station count, date range and share of zero targets for each split."""
    stats = (
        split.label(panel)
        .groupBy("split")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("station").alias("stations"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            fraction_of_rows(F.col(TARGET) == 0).alias("zero_share"),
        )
    )
    cutoff = time_literal(split.test_cutoff).alias("cutoff")
    return stats.select(
        F.lit(split.basis).alias("basis"), "split", cutoff, *stats.drop("split").columns
    )


def limit_rows_per_split(
    panel: DataFrame, split: TimeSplit, limits: Mapping[str, int | None]
) -> DataFrame:
    """Take each named split's first rows by month, station and hour, with their ``position``, for repeatable trials."""
    labeled = split.label(panel)
    order = [month_start(F.col("datetime_hour")), *STATION_HOUR_KEY]
    subsets = [
        top_n_per_group(labeled.filter(F.col("split") == name), n, "position", order)
        for name, n in limits.items()
    ]
    return reduce(DataFrame.unionByName, subsets)
