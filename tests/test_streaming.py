import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from docktide import schemas
from docktide.operators.cleaning import clean_trips
from docktide.operators.flows import flow_totals, net_flow
from docktide.plans.flow_store import merge_delivery, read_flow_store
from docktide.queries.incremental import stream_net_flow
from docktide.streaming import flows, intake, screening
from docktide.streaming.sources import read_trip_stream
from tests.builders import (
    TRIP_HEADER,
    make_arrow_table,
    generate_random_trips,
    make_trip,
    make_trip_csv,
    make_trips_df,
)
from tests.helpers import assert_same_rows, collect_sorted_rows


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def write_trip_file(input_dir, name, trips):
    pq.write_table(
        make_arrow_table(trips, schemas.TRIPS_SCHEMA), input_dir / f"{name}.parquet"
    )


def run_stream_to_completion(
    spark, start_query, input_dir, output_dir, file_format="parquet"
):
    start_query(
        read_trip_stream(spark, str(input_dir), file_format, files_per_batch=1),
        output_dir,
    ).awaitTermination()


def test_flow_store_is_correct_after_late_trips_crash_and_restart(
    spark, inbox, out, monkeypatch
):
    def merge_then_crash(*args):
        merge_delivery(*args)
        raise InterruptedError

    march_trips = generate_random_trips(80, "2025-03-08", 2)
    january_trips = generate_random_trips(80, "2025-01-31", 2)
    write_trip_file(inbox, "march", march_trips)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(flows, "merge_delivery", merge_then_crash)
        run_stream_to_completion(spark, flows.start_flow_upkeep, inbox, out)
    write_trip_file(inbox, "january", january_trips)
    write_trip_file(inbox, "march-again", march_trips[:30])
    run_stream_to_completion(spark, flows.start_flow_upkeep, inbox, out)
    expected_df = net_flow(
        clean_trips(
            make_trips_df(spark, march_trips + january_trips + march_trips[:30])
        )
    )
    assert_same_rows(
        read_flow_store(spark, out).select(*expected_df.columns), expected_df
    )


def test_settled_hours_are_immutable_and_late_trips_become_corrections(
    spark, inbox, out, monkeypatch
):
    def crash(*_, **__):
        raise InterruptedError

    def collect_flows_by_status(status):
        filtered_df = flows.read_settled_flows(spark, out).filter(
            f"status = '{status}'"
        )
        return collect_sorted_rows(
            filtered_df.selectExpr(
                "station", "string(datetime_hour) AS at", "net_demand"
            )
        )

    early_trip = make_trip("2025-03-09 02:10:00", "2025-03-09 02:20:00")
    batches = [
        [early_trip],
        [make_trip("2025-03-09 02:30:00", "2025-03-10 02:30:00")],
        [make_trip("2025-03-10 03:50:00", "2025-03-10 04:00:00"), early_trip],
        [make_trip("2025-03-10 03:50:00", "2025-03-10 04:00:00"), early_trip],
    ]
    settled_rows = [("A", "2025-03-09 02:00:00", -3), ("B", "2025-03-09 02:00:00", 2)]
    for batch_index, (batch, expected) in enumerate(
        zip(batches, [[], [], settled_rows, settled_rows])
    ):
        write_trip_file(inbox, str(batch_index), batch)
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(flows, "commit_state", crash)
            run_stream_to_completion(spark, flows.start_settled_flows, inbox, out)
        run_stream_to_completion(spark, flows.start_settled_flows, inbox, out)
        assert collect_flows_by_status("settled") == expected
    assert collect_flows_by_status("late") == [
        ("A", "2025-03-09 02:00:00", -1),
        ("B", "2025-03-09 02:00:00", 1),
    ]
    totals_df = (
        flows.read_settled_flows(spark, out)
        .groupBy(*schemas.STATION_HOUR_KEY)
        .agg(*flow_totals())
    )
    assert_same_rows(
        totals_df, net_flow(clean_trips(make_trips_df(spark, sum(batches, []))))
    )


def test_csv_ingestion_is_exactly_once_across_restarts(spark, inbox, out):
    valid_trip = make_trip("08:00:00", "08:10:00", 'Mill, "Old"')
    (inbox / "202501-a.csv").write_text(
        make_trip_csv(
            [valid_trip, valid_trip, make_trip("08:00:00", "08:10:00", "A", "NA")]
        )
    )
    run_stream_to_completion(spark, intake.start_trip_intake, inbox, out, "csv")
    (inbox / "202501-b.csv").write_text(
        make_trip_csv([valid_trip, make_trip("soon", "08:10:00")])
    )
    for _ in range(2):
        run_stream_to_completion(spark, intake.start_trip_intake, inbox, out, "csv")
    assert collect_sorted_rows(intake.read_ingestion_counts(spark, out)) == [
        ("202501-a.csv", "drop_missing_end_station_or_coords", 1),
        ("202501-a.csv", "kept", 2),
        ("202501-b.csv", "drop_invalid_timestamp", 1),
        ("202501-b.csv", "kept", 1),
    ]
    committed_df = intake.read_committed_trips(spark, out)
    assert (
        collect_sorted_rows(committed_df, "start_station_name", "duration_mins")
        == [('Mill, "Old"', 10)] * 3
    )


def test_stream_fails_on_reordered_csv_columns(spark, inbox, out):
    (inbox / "202501-a.csv").write_text(
        make_trip_csv([make_trip("08:00:00", "08:10:00")], TRIP_HEADER[::-1])
    )
    with pytest.raises(StreamingQueryException):
        run_stream_to_completion(spark, intake.start_trip_intake, inbox, out, "csv")


def test_station_passes_screening_on_reaching_min_departures_after_restart(
    spark, inbox, out
):
    for name, trip_count, expected_status in (
        ("first", 4, "low_activity"),
        ("second", 1, "kept"),
    ):
        write_trip_file(
            inbox,
            name,
            [make_trip("08:00:00", "08:10:00", "A", "Test Dock")] * trip_count,
        )
        run_stream_to_completion(spark, screening.start_station_screening, inbox, out)
        statuses = collect_sorted_rows(
            screening.read_station_list(spark, out), "station", "status"
        )
        assert statuses == [("A", expected_status), ("Test Dock", "keyword")]


def test_previous_station_list_stays_readable_after_partial_write(
    spark, inbox, out, monkeypatch
):
    def write_empty_then_crash(df, path):
        original_write_table(df.limit(0), path)
        raise InterruptedError

    assert screening.read_station_list(spark, out).isEmpty()
    original_write_table = screening.write_table
    write_trip_file(inbox, "first", [make_trip("08:00:00", "08:10:00")])
    run_stream_to_completion(spark, screening.start_station_screening, inbox, out)
    write_trip_file(inbox, "second", [make_trip("08:00:00", "08:10:00")])
    monkeypatch.setattr(screening, "write_table", write_empty_then_crash)
    with pytest.raises(StreamingQueryException):
        run_stream_to_completion(spark, screening.start_station_screening, inbox, out)
    assert collect_sorted_rows(
        screening.read_station_list(spark, out), "station", "departures"
    ) == [("A", 1), ("B", 0)]


def test_stream_net_flow_reads_multi_file_parquet_table(spark, tmp_path):
    trips_df = make_trips_df(spark, generate_random_trips(50, "2025-01-31", 2))
    trips_df.repartition(3).write.parquet(str(tmp_path / "trips.parquet"))
    assert_same_rows(
        stream_net_flow(spark, str(tmp_path)), net_flow(clean_trips(trips_df))
    )
