import pytest

from docktide.operators import cleaning, flows, stations
from docktide.operators.stations import ScreeningRules
from tests.builders import make_trip, make_trips_df
from tests.helpers import collect_sorted_rows

MIN_TWO_DEPARTURES_RULES = ScreeningRules(min_departures=2)


@pytest.fixture
def trips(spark):
    trips_by_id = {
        "plain": make_trip("08:05:00", "08:20:00"),
        "next hour": make_trip("08:50:00", "09:10:00"),
        "one minute": make_trip("09:00:00", "09:01:00", "B", "A"),
        "59.2 seconds": make_trip("09:00:00.900", "09:01:00.100", "B", "A"),
        "one day": make_trip("10:00:00", "2025-02-01 10:00:00", "B", "A"),
        "over a day": make_trip("10:00:00", "2025-02-01 10:00:01", "B", "A"),
        "no time": make_trip("garbage", "10:00:00", "A", None),
        "backwards": make_trip("11:00:00", "10:00:00"),
        "no end": make_trip("11:00:00", "11:10:00", "A", None),
        "no start": make_trip("11:00:00", "11:10:00", None, "B"),
        "to a keyword": make_trip("12:00:00", "12:10:00", "A", "Hubert St"),
        "from a rare one": make_trip("12:00:00", "12:10:00", "Rare", "A"),
        "next month": make_trip("23:50:00", "2025-02-01 00:10:00", "A", "Sink"),
        "there and back": make_trip("13:00:00", "13:30:00", "A", "A"),
    }
    return make_trips_df(
        spark, [trip | {"ride_id": ride_id} for ride_id, trip in trips_by_id.items()]
    )


def test_dropped_trips_are_labeled_with_first_failed_rule(trips):
    assert collect_sorted_rows(
        cleaning.label_outcomes(trips).filter("outcome != 'kept'"), "ride_id", "outcome"
    ) == [
        ("59.2 seconds", "drop_duration_lt_1m"),
        ("backwards", "drop_duration_lt_1m"),
        ("no end", "drop_missing_end_station_or_coords"),
        ("no time", "drop_invalid_timestamp"),
        ("over a day", "drop_duration_gt_1440m"),
    ]


@pytest.mark.parametrize(
    "rules",
    [cleaning.KNOWN_END, cleaning.KNOWN_START_AND_END, cleaning.CleaningRules(15, 20)],
)
def test_dropped_and_clean_counts_sum_to_raw_count(trips, rules):
    counts = dict(cleaning.cleaning_summary(trips, rules).collect())
    assert (
        counts.pop("raw_rows")
        == 14
        == sum(counts.values()) + cleaning.clean_trips(trips, rules).count()
    )


def test_cleaning_summary_reports_all_metrics_for_empty_input(spark):
    assert [
        row.value
        for row in cleaning.cleaning_summary(make_trips_df(spark, [])).collect()
    ] == [0] * 5


def test_clean_trips_is_idempotent(trips):
    clean_df = cleaning.clean_trips(trips)
    assert collect_sorted_rows(cleaning.clean_trips(clean_df)) == collect_sorted_rows(
        clean_df
    )


def test_strict_mode_rejects_malformed_timestamps_but_allows_nulls(spark, trips):
    with pytest.raises(ValueError, match="garbage"):
        cleaning.validate_trip_times(trips)
    cleaning.validate_trip_times(make_trips_df(spark, [make_trip(None, "10:00:00")]))


def test_min_departures_rule_skips_stations_without_departures(trips):
    removed_df = stations.get_stations_to_remove(
        stations.compute_station_usage(cleaning.clean_trips(trips)),
        MIN_TWO_DEPARTURES_RULES,
    )
    assert collect_sorted_rows(removed_df) == [
        ("Hubert St", 0, True, False),
        ("Rare", 1, False, True),
    ]


def test_whole_word_screening_ignores_substring_matches(spark):
    names = ["Hubert St", "Ferry HUB", "e-Charging Bay", "Hubé"]
    usage_df = spark.createDataFrame(
        [(name, 9) for name in names], "station string, departures long"
    )
    removed_df = stations.get_stations_to_remove(
        usage_df, ScreeningRules(whole_words=True)
    )
    assert collect_sorted_rows(removed_df, "station") == [
        ("Ferry HUB",),
        ("e-Charging Bay",),
    ]
    assert stations.get_stations_to_remove(
        usage_df, ScreeningRules(keywords=())
    ).isEmpty()


def test_flows_count_arrivals_in_end_hour(trips):
    screened_df = stations.filter_trips_by_station_screening(
        cleaning.clean_trips(trips), MIN_TWO_DEPARTURES_RULES
    )
    counts = {
        (r.station, r.datetime_hour.day, r.datetime_hour.hour): r[2:4]
        for r in flows.net_flow(screened_df).collect()
    }
    assert counts == {
        ("A", 31, 8): (2, 0),
        ("A", 31, 9): (0, 1),
        ("A", 31, 13): (1, 1),
        ("A", 31, 23): (1, 0),
        ("A", 1, 10): (0, 1),
        ("B", 31, 8): (0, 1),
        ("B", 31, 9): (1, 1),
        ("B", 31, 10): (1, 0),
        ("B", 31, 11): (0, 1),
        ("Sink", 1, 0): (0, 1),
    }


def test_start_hour_flows_sum_to_zero_per_hour(trips):
    flows_df = flows.net_flow(
        cleaning.clean_trips(trips, cleaning.KNOWN_START_AND_END), flows.START_HOUR
    )
    assert {
        row[1] for row in flows_df.groupBy("datetime_hour").sum("net_demand").collect()
    } == {0}
