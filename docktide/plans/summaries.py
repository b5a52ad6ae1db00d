"""Aggregation of raw trips into the materialized tables used to build panels and exploratory summaries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docktide.operators import ridership
from docktide.operators.cleaning import (
    KEPT,
    KNOWN_END,
    CleaningRules,
    clean_trips,
    cleaning_funnel,
    label_outcomes,
)
from docktide.operators.flows import (
    hourly_activity,
    monthly_flow_summary,
    trip_endpoints,
)
from docktide.operators.stations import (
    DEFAULT_SCREENING_RULES,
    ScreeningRules,
    exclude_stations,
    get_stations_with_coordinates,
    get_stations_to_remove,
    usage_count_exprs,
)
from docktide.schemas import STATION_HOUR_KEY
from docktide.session import run_concurrently
from docktide.sources.csv_tables import write_csv, write_csv_tables
from docktide.sources.monthly import MONTH_KEY, add_month_key, write_monthly_flows
from docktide.storage import materialize


@dataclass(frozen=True)
class TripDigest:
    """Trip aggregates after cleaning and station screening. Contains no trip-level rows."""

    cleaning: DataFrame
    removed: DataFrame
    activity: DataFrame
    station_totals: DataFrame
    riders: DataFrame

    @classmethod
    def of(
        cls,
        trips: DataFrame,
        cleaning_rules: CleaningRules = KNOWN_END,
        screening_rules: ScreeningRules = DEFAULT_SCREENING_RULES,
    ) -> "TripDigest":
        """Count dropped trips and screen stations in one scan, then aggregate valid trips in two concurrent scans."""
        endpoints = trip_endpoints(label_outcomes(trips, cleaning_rules))
        station_if_kept = F.when(F.col("outcome") == KEPT, F.col("station")).alias(
            "station"
        )
        usage_counts = materialize(
            endpoints.groupBy("outcome", station_if_kept).agg(*usage_count_exprs())
        )
        excluded_stations = get_stations_to_remove(
            usage_counts.filter(F.col("station").isNotNull()), screening_rules
        )

        valid_trips = exclude_stations(
            clean_trips(trips, cleaning_rules), excluded_stations
        )
        activity, rider_counts = run_concurrently(
            trips.sparkSession,
            [
                lambda: materialize(hourly_activity(valid_trips)),
                lambda: materialize(ridership.count_trips_by_rider_type(valid_trips)),
            ],
        )
        sum_exprs = (
            F.sum(name).alias(name) for name in activity.drop(*STATION_HOUR_KEY).columns
        )
        station_totals = materialize(activity.groupBy("station").agg(*sum_exprs))
        return cls(
            cleaning_funnel(usage_counts, F.col("departures"), cleaning_rules),
            excluded_stations,
            activity,
            station_totals,
            rider_counts,
        )

    @property
    def coordinates(self) -> DataFrame:
        return get_stations_with_coordinates(self.station_totals)

    def summaries(self) -> dict[str, DataFrame]:
        """Return the summary tables keyed by name, each sorted for output."""
        monthly_counts = monthly_flow_summary(add_month_key(self.activity)).select(
            MONTH_KEY, "n_rows"
        )
        return {
            "cleaning_summary": self.cleaning,
            "hourly_member_casual": ridership.aggregate_by_hour_and_rider_type(
                self.riders
            ).orderBy("hour", "member_casual"),
            "hourly_weekday_weekend": ridership.aggregate_by_hour_and_day_type(
                self.riders
            ).orderBy("hour", "day_type"),
            "top_start_stations": self._ranking("outflow"),
            "top_end_stations": self._ranking("inflow"),
            "monthly_processing_summary": monthly_counts.orderBy(MONTH_KEY),
            "stations_removed": self.removed.orderBy("station"),
            "station_coordinates": self.coordinates.orderBy("station"),
        }

    def _ranking(self, flow_col: str) -> DataFrame:
        totals = self.station_totals.select(
            "station", F.col(flow_col).alias("trip_count")
        )
        return totals.filter(F.col("trip_count") > 0).orderBy(
            F.desc("trip_count"), "station"
        )


def publish_summaries(digest: TripDigest, output_dir: str) -> dict[str, DataFrame]:
    """Write each summary table as CSV under ``summaries``, overwriting existing output; return the written tables."""
    return write_csv_tables(
        digest.activity.sparkSession, digest.summaries(), f"{output_dir}/summaries"
    )


def export_monthly_flows(flows: DataFrame, output_dir: str) -> DataFrame:
    """Write ``flows`` partitioned by month, then write and return their ``monthly_summary``. Reruns overwrite both."""
    stored_flows = write_monthly_flows(flows, f"{output_dir}/flows")
    return write_csv(
        monthly_flow_summary(stored_flows).orderBy(MONTH_KEY),
        f"{output_dir}/monthly_summary",
    )
