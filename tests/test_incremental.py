from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from docktide import schemas
from docktide.operators.cleaning import clean_trips
from docktide.operators.flows import net_flow
from docktide.plans import flow_store, panel_upkeep
from docktide.sources.monthly import read_monthly_table
from tests import odd_tables
from tests.builders import make_df, generate_random_trips, make_trip, make_trips_df
from tests.helpers import assert_same_rows, get_file_mtimes


def compute_flows(spark, trips):
    return net_flow(clean_trips(make_trips_df(spark, trips)))


def read_stored_flows(spark, store_path):
    return flow_store.read_flow_store(spark, store_path).select(
        *schemas.FLOWS_SCHEMA.names
    )


def test_merge_rewrites_only_affected_partitions_and_is_idempotent(spark, out):
    initial_trips = generate_random_trips(200, "2025-01-30", 4)
    late_trips = generate_random_trips(50, "2025-02-01", 1, seed=2)
    assert flow_store.merge_delivery(make_trips_df(spark, initial_trips), "first", out)
    january_mtimes = get_file_mtimes(f"{out}/flows/month_key=202501")
    assert flow_store.merge_delivery(
        make_trips_df(spark, late_trips), "late/again", out
    )
    assert not flow_store.merge_delivery(
        make_trips_df(spark, late_trips), "late/again", out
    )
    assert_same_rows(
        read_stored_flows(spark, out), compute_flows(spark, initial_trips + late_trips)
    )
    assert (
        january_mtimes
        and get_file_mtimes(f"{out}/flows/month_key=202501") == january_mtimes
    )


@pytest.mark.parametrize("step", ["write_json", "replacing_writer", "commit_state"])
def test_interrupted_merge_resumes(spark, out, monkeypatch, step):
    def raise_interrupted(*_, **__):
        raise InterruptedError

    trips = generate_random_trips(200, "2025-01-30", 4)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(flow_store, step, raise_interrupted)
        flow_store.merge_monthly_batches(make_trips_df(spark, trips), out)
    flow_store.merge_monthly_batches(make_trips_df(spark, trips), out)
    assert_same_rows(read_stored_flows(spark, out), compute_flows(spark, trips))


def test_uncommitted_batch_is_not_visible_and_can_be_retried_out_of_order(
    spark, out, monkeypatch
):
    first_batch, second_batch, third_batch = (
        generate_random_trips(40, "2025-01-31", 2, seed=seed) for seed in range(3)
    )
    flow_store.merge_delivery(make_trips_df(spark, first_batch), "first", out)
    with monkeypatch.context() as patch:
        patch.setattr(flow_store, "commit_state", lambda *_, **__: None)
        flow_store.merge_delivery(make_trips_df(spark, second_batch), "second", out)
    assert_same_rows(read_stored_flows(spark, out), compute_flows(spark, first_batch))
    for batch_id, trips in {
        "third": third_batch,
        "second": second_batch,
        "first": first_batch,
    }.items():
        flow_store.merge_delivery(make_trips_df(spark, trips), batch_id, out)
    assert_same_rows(
        read_stored_flows(spark, out),
        compute_flows(spark, first_batch + second_batch + third_batch),
    )


def test_rows_read_per_merge_do_not_grow_with_batch_count(spark, out, monkeypatch):
    def read_days_spy(*args):
        stored_df = original_read_days(*args)
        rows_read.append(
            sum(pq.read_metadata(file).num_rows for file in stored_df.inputFiles())
        )
        return stored_df

    rows_read = []
    original_read_days = flow_store._read_days
    monkeypatch.setattr(flow_store, "_read_days", read_days_spy)
    for batch in range(30):
        row = dict(
            zip(
                schemas.FLOWS_SCHEMA.names,
                ["A", datetime(2025, 1, 1 + batch // 10), 1, 0, -1],
            )
        )
        flow_store.merge_flows(
            make_df(spark, [row], schemas.FLOWS_SCHEMA), f"batch-{batch}", out
        )
    assert rows_read == [0, *[1] * 9] * 3
    assert [row.outflow for row in read_stored_flows(spark, out).collect()] == [10] * 3


def test_merge_handles_batch_without_valid_trips(spark, out):
    assert read_stored_flows(spark, out).isEmpty()
    flow_store.merge_delivery(
        make_trips_df(spark, [make_trip("garbage", None)]), "bad", out
    )
    assert read_stored_flows(spark, out).isEmpty()
    flow_store.merge_delivery(
        make_trips_df(spark, [make_trip("08:00:00", "08:10:00")]), "good", out
    )
    assert read_stored_flows(spark, out).count() == 2


def test_backfill_matches_full_rebuild_and_is_idempotent(spark, tmp_path):
    late_trip = make_trip(
        "2024-11-30 23:00:00", "2024-11-30 23:10:00", source_file="202501-late.csv"
    )
    trips_df = clean_trips(
        make_trips_df(spark, [*odd_tables.make_edge_case_trips(), late_trip])
    )
    backfill_path = str(tmp_path / "repaired")
    rebuild_path = str(tmp_path / "rebuilt")
    panel_upkeep.write_demand_series(net_flow(trips_df), rebuild_path)
    panel_upkeep.write_demand_series(
        net_flow(trips_df.filter(~panel_upkeep.is_late())), backfill_path
    )
    for _ in range(2):
        panel_upkeep.backfill_demand_series(
            backfill_path,
            net_flow(trips_df),
            net_flow(trips_df.filter(panel_upkeep.is_late())),
        )
        assert_same_rows(
            *(
                read_monthly_table(spark, path, schemas.DEMAND_SERIES_SCHEMA)
                for path in (backfill_path, rebuild_path)
            )
        )


def test_backfill_updates_next_month_lags_without_rewriting_later_partitions(
    spark, out
):
    on_time_trips = [
        make_trip(f"2025-{month}-01 00:00:00", f"2025-{month}-01 00:10:00")
        for month in ("01", "03")
    ]
    late_trips = [make_trip("23:00:00", "23:30:00")]
    panel_upkeep.write_demand_series(compute_flows(spark, on_time_trips), out)
    march_mtimes = get_file_mtimes(Path(out, "month_key=202503"))
    changed_df = panel_upkeep.backfill_demand_series(
        out,
        compute_flows(spark, on_time_trips + late_trips),
        compute_flows(spark, late_trips),
    )
    rows = changed_df.filter(F.col("station") == "B").orderBy("datetime_hour").collect()
    assert [f"{row.datetime_hour:%d %H}" for row in rows] == [
        "31 23",
        "01 00",
        "01 01",
        "01 02",
        "01 23",
    ]
    assert (rows[0].old_net_demand, rows[0].net_demand, rows[-1].lag_24h) == (0, 1, 1)
    assert (
        march_mtimes and get_file_mtimes(Path(out, "month_key=202503")) == march_mtimes
    )
