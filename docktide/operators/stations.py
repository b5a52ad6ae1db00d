"""Station screening, coordinate aggregation and station ID indexing."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docktide.functions.text import contains_keyword
from docktide.operators.flows import position_sums, station_endpoints
from docktide.operators.lookups import Lookup
from docktide.operators.ordering import add_row_number
from docktide.schemas import COORDINATE_COLUMNS
from docktide.storage import materialize

# Station name keywords that identify depots, workshops and other non-public docks.
SERVICE_KEYWORDS = (
    "test",
    "workshop",
    "maintenance",
    "dot",
    "charging",
    "check",
    "hub",
    "warehouse",
)


@dataclass(frozen=True)
class ScreeningRules:
    """Rules for flagging service and low-activity stations. ``whole_words`` avoids false matches like "Hubert St"."""

    keywords: tuple[str, ...] = SERVICE_KEYWORDS
    whole_words: bool = False
    min_departures: int = 5


DEFAULT_SCREENING_RULES = ScreeningRules()


def usage_count_exprs() -> list[Column]:
    """Return aggregate expressions that count ``departures`` and ``arrivals`` over trip endpoints."""
    return [
        F.count_if("is_start").alias("departures"),
        F.count_if(~F.col("is_start")).alias("arrivals"),
    ]


def compute_station_usage(trips: DataFrame) -> DataFrame:
    """Count departures and arrivals for every start or end station."""
    return station_endpoints(trips).groupBy("station").agg(*usage_count_exprs())


def screen_stations(
    usage: DataFrame, rules: ScreeningRules = DEFAULT_SCREENING_RULES
) -> DataFrame:
    """Add the two removal flags and a ``status`` column. Arrival-only stations are not flagged as low activity."""
    is_keyword = contains_keyword(F.col("station"), rules.keywords, rules.whole_words)
    is_low_activity = F.col("departures").between(1, rules.min_departures - 1)
    status = (
        F.when(is_keyword, "keyword")
        .when(is_low_activity, "low_activity")
        .otherwise("kept")
    )
    return usage.withColumns(
        {"is_keyword": is_keyword, "is_low_activity": is_low_activity, "status": status}
    )


def get_stations_to_remove(
    usage: DataFrame, rules: ScreeningRules = DEFAULT_SCREENING_RULES
) -> DataFrame:
    """Return service and low-activity stations with their removal flags."""
    flagged = screen_stations(usage, rules).filter(
        F.col("is_keyword") | F.col("is_low_activity")
    )
    return flagged.select("station", "departures", "is_keyword", "is_low_activity")


def exclude_stations(trips: DataFrame, excluded_stations: DataFrame) -> DataFrame:
    """Drop trips that start or end at an excluded station. Null station names never match."""
    station_lookup = Lookup.of(excluded_stations.select("station"))
    for station_col in ("start_station_name", "end_station_name"):
        trips = station_lookup.attach(
            trips, F.col(station_col) == F.col("station"), "left_anti"
        )
    return trips


def filter_trips_by_station_screening(
    trips: DataFrame, rules: ScreeningRules = DEFAULT_SCREENING_RULES
) -> DataFrame:
    """Keep cleaned trips whose stations both pass screening. Screening runs once, before any trips are dropped."""
    return exclude_stations(
        trips, get_stations_to_remove(compute_station_usage(trips), rules)
    )


def compute_mean_coordinates(coordinate_sums: DataFrame) -> DataFrame:
    """Aggregate partial sums into per-station ``observations`` and mean ``lat`` and ``lng`` (null if unobserved)."""
    observations = F.sum("observations")
    mean_exprs = (
        F.try_divide(F.sum(f"{axis}_sum"), observations).alias(axis)
        for axis in COORDINATE_COLUMNS
    )
    return coordinate_sums.groupBy("station").agg(
        observations.alias("observations"), *mean_exprs
    )


def get_stations_with_coordinates(coordinate_sums: DataFrame) -> DataFrame:
    """Compute ``(station, lat, lng)`` from partial sums, dropping stations without coordinates."""
    return (
        compute_mean_coordinates(coordinate_sums)
        .filter(F.col("observations") > 0)
        .drop("observations")
    )


def station_coordinates(trips: DataFrame) -> DataFrame:
    """Compute each station's mean coordinates over the trip endpoints that have both latitude and longitude."""
    coordinate_sums = station_endpoints(trips).groupBy("station").agg(*position_sums())
    return compute_mean_coordinates(coordinate_sums).filter(F.col("observations") > 0)


def attach_coordinates(df: DataFrame, coordinates: DataFrame) -> DataFrame:
    """Left-join station coordinates, leaving nulls for unmatched stations."""
    return Lookup.of(coordinates.select("station", *COORDINATE_COLUMNS)).attach(
        df, ["station"], "left"
    )


def compute_per_axis_mean_coordinates(activity: DataFrame) -> DataFrame:
    """Average each coordinate per station from hour-of-day activity, including observations with only one axis."""
    mean_exprs = (
        F.try_divide(F.sum(f"{axis}_sum"), F.sum(f"{axis}_count")).alias(axis)
        for axis in COORDINATE_COLUMNS
    )
    return activity.groupBy("station").agg(*mean_exprs)


def build_station_index(panel: DataFrame) -> DataFrame:
    """Assign a zero-based ``station_id`` to each distinct station name, in code-point order."""
    ranked = add_row_number(
        materialize(panel.select("station").distinct()), "rank", ["station"]
    )
    return ranked.select("station", (F.col("rank") - 1).cast("int").alias("station_id"))
