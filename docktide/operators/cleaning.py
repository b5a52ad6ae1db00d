"""Filter out trips with invalid timestamps, out-of-range durations or missing station data."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docktide.functions.clock import minutes_between, parse_time

TRIP_TIME_COLUMNS = ("started_at", "ended_at")
KEPT = "kept"


@dataclass(frozen=True)
class CleaningRules:
    """Inclusive trip duration bounds, and whether start station data is required in addition to end station data.

    The bounds exclude false starts and lost bikes; requiring an end station excludes undocked returns.
    """

    min_minutes: int = 1
    max_minutes: int = 1440
    require_start: bool = False

    def faults(self) -> dict[str, Column]:
        """Map each drop reason to its condition, in evaluation order. Timestamps must already be parsed."""
        start = F.col("started_at")
        end = F.col("ended_at")
        drop_conditions = {
            "drop_invalid_timestamp": start.isNull() | end.isNull(),
            f"drop_duration_lt_{self.min_minutes}m": end - start
            < timedelta(minutes=self.min_minutes),
            f"drop_duration_gt_{self.max_minutes}m": end - start
            > timedelta(minutes=self.max_minutes),
        }
        for side in ("end", "start") if self.require_start else ("end",):
            name, lat, lng = (
                F.col(f"{side}_{field}") for field in ("station_name", "lat", "lng")
            )
            drop_conditions[f"drop_missing_{side}_station_or_coords"] = (
                name.isNull() | lat.isNull() | lng.isNull()
            )
        return drop_conditions


KNOWN_END = CleaningRules()
KNOWN_START_AND_END = CleaningRules(require_start=True)


def parse_trip_times(trips: DataFrame) -> DataFrame:
    """Parse the start and end timestamps (null if invalid) and add ``duration_mins``."""
    # A generator blocks predicate pushdown, so each timestamp is parsed once instead of once per rule.
    times = F.inline(
        F.array(
            F.struct(
                *(parse_time(F.col(name)).alias(name) for name in TRIP_TIME_COLUMNS)
            )
        )
    )
    parsed_df = trips.select(
        *(name for name in trips.columns if name not in TRIP_TIME_COLUMNS), times
    ).select(*trips.columns)
    return parsed_df.withColumn(
        "duration_mins", minutes_between(F.col("started_at"), F.col("ended_at"))
    )


def validate_trip_times(trips: DataFrame) -> None:
    """Raise ``ValueError`` if a non-null timestamp cannot be parsed. Used in strict mode."""
    invalid_time = F.coalesce(
        *(
            F.when(parse_time(F.col(name)).isNull(), F.col(name))
            for name in TRIP_TIME_COLUMNS
        )
    )
    invalid_row = trips.select(invalid_time.alias("text")).dropna().first()
    if invalid_row:
        raise ValueError(f"Unreadable trip time: {invalid_row.text!r}")


def clean_trips(trips: DataFrame, rules: CleaningRules = KNOWN_END) -> DataFrame:
    """Parse timestamps and return the trips that pass every rule. Does not deduplicate."""
    valid_df = parse_trip_times(trips)
    for drop_condition in rules.faults().values():
        valid_df = valid_df.filter(~drop_condition)
    return valid_df


def label_outcomes(trips: DataFrame, rules: CleaningRules = KNOWN_END) -> DataFrame:
    """Parse timestamps and add an ``outcome`` column with each trip's first drop reason, or ``kept``."""
    drop_reasons = (
        F.when(condition, reason) for reason, condition in rules.faults().items()
    )
    return parse_trip_times(trips).withColumn(
        "outcome", F.coalesce(*drop_reasons, F.lit(KEPT))
    )


def cleaning_funnel(
    outcomes: DataFrame, trips_per_row: Column, rules: CleaningRules = KNOWN_END
) -> DataFrame:
    """Return ``(metric, value)`` rows with the total trip count and the count per drop reason, including zeros."""
    conditions = {"raw_rows": F.lit(True)} | {
        name: F.col("outcome") == name for name in rules.faults()
    }
    totals = (
        F.coalesce(F.sum(F.when(cond, trips_per_row)), F.lit(0)).alias(name)
        for name, cond in conditions.items()
    )
    return outcomes.agg(*totals).unpivot([], list(conditions), "metric", "value")


def cleaning_summary(trips: DataFrame, rules: CleaningRules = KNOWN_END) -> DataFrame:
    """Count dropped trips by the first rule they fail."""
    return cleaning_funnel(label_outcomes(trips, rules), F.lit(1), rules)
