import csv
import io
import zipfile
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from docktide import schemas
from docktide.sources import panels, trip_files
from docktide.sources.predictions import read_predictions, write_predictions
from docktide.sources.reports import parse_test_metrics
from docktide.sources.tables import read_table
from docktide.sources.trip_archives import (
    CHUNK_BYTES,
    read_archive_folder,
    unpack_archives,
)
from docktide.sources.weather_exports import read_weather_files, parse_weather_lines
from tests import builders, odd_tables
from tests.builders import (
    make_df,
    generate_random_trips,
    scored_rows,
    make_trip,
    make_trip_csv,
    write_files,
    make_zip_bytes,
)
from tests.helpers import assert_same_rows, collect_sorted_rows, settings


def with_relative_paths(df, folder):
    return df.withColumn("path", F.substring_index("path", f"{folder}/", -1))


@pytest.mark.parametrize("years", [None, [2023, 2024], [2022]])
def test_trips_from_folder_match_trips_from_lines_table(
    spark, tmp_path, odd_dir, years
):
    folder = write_files(tmp_path, odd_tables.make_edge_case_trip_files())
    expected_df = trip_files.trips_from_lines(
        read_table(spark, odd_dir, "trip_lines"), years
    )
    assert_same_rows(
        with_relative_paths(trip_files.read_trip_folder(spark, folder, years), folder),
        expected_df,
    )


def test_folder_inventory_matches_lines_table_inventory(spark, tmp_path, odd_dir):
    folder = write_files(tmp_path, odd_tables.make_edge_case_trip_files())
    expected_df = trip_files.inventory_of_lines(
        read_table(spark, odd_dir, "trip_lines")
    )
    assert_same_rows(
        with_relative_paths(trip_files.inventory_of_folder(spark, folder), folder),
        expected_df,
    )


def test_header_applies_to_all_partitions_of_large_file(spark, tmp_path):
    trips = generate_random_trips(2000, "2023-01-01", 5)
    folder = write_files(
        tmp_path, {"202301.csv": make_trip_csv(trips, builders.TRIP_HEADER[::-1])}
    )
    small_partition_session = spark.newSession()
    small_partition_session.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    trips_df = trip_files.read_trip_folder(small_partition_session, folder)
    assert trips_df.select(F.spark_partition_id()).distinct().count() > 5
    assert set(collect_sorted_rows(trips_df, "ride_id", "start_lat")) == {
        (trip["ride_id"], trip["start_lat"]) for trip in trips
    }


def test_read_trip_folder_supports_custom_columns(spark, tmp_path):
    folder = write_files(
        tmp_path, {"a.csv": "end_lat,bike_no\n1.5,7\n", "b.csv": "other\nbike_no\n"}
    )
    trips_df = trip_files.read_trip_folder(
        spark, folder, columns=["bike_no", "end_lat"]
    )
    assert collect_sorted_rows(trips_df.drop("path")) == [
        ("a.csv", "7", 1.5),
        ("b.csv", None, None),
    ]


def test_readers_raise_when_no_trip_files_match(spark, tmp_path, odd_dir):
    folder = write_files(tmp_path, odd_tables.make_edge_case_trip_files())
    lines_df = read_table(spark, odd_dir, "trip_lines")
    for reader in (trip_files.read_trip_folder, trip_files.inventory_of_folder):
        with pytest.raises(FileNotFoundError, match="1999"):
            reader(spark, folder, [1999])
    for reader in (trip_files.trips_from_lines, trip_files.inventory_of_lines):
        with pytest.raises(FileNotFoundError, match="1999"):
            reader(lines_df, [1999])


def test_weather_from_files_matches_weather_from_lines_table(spark, tmp_path, odd_dir):
    weather_df = read_weather_files(
        spark, write_files(tmp_path, odd_tables.make_edge_case_weather_files())
    )
    assert_same_rows(
        weather_df, parse_weather_lines(read_table(spark, odd_dir, "weather_lines"))
    )


def test_weather_file_split_across_partitions_keeps_all_hours(spark, tmp_path):
    folder = write_files(
        tmp_path, {"year.csv": builders.make_weather_csv("2023-01-01", 8760)}
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 20_000}):
        assert (
            read_weather_files(spark, folder)
            .where("temp_2m = hour(datetime_hour)")
            .distinct()
            .count()
            == 8760
        )


def member(*ride_ids, **csv_options):
    return make_trip_csv(
        [make_trip("08:00:00", "08:10:00", ride_id=ride_id) for ride_id in ride_ids],
        **csv_options,
    )


def test_unpack_archives_keeps_latest_valid_version_of_each_member(spark, tmp_path):
    # The corrupt archives are synthetic: one is truncated and one fails its checksum.
    uncompressed_zip = make_zip_bytes(
        {"good.csv": member("lost"), "jan.csv": member("lost too")}, zipfile.ZIP_STORED
    )
    archives = {
        "1.zip": make_zip_bytes(
            {
                "jan.csv": member("old"),
                "feb.csv": "\ufeff" + member("b", "b", line_end="\r\n"),
            }
        ),
        "1_v2.zip": make_zip_bytes(
            {"jan.csv": member("new"), "sub/x.csv": b"\xff\x00", "about.txt": "hello"}
        ),
        "2.zip": make_zip_bytes({"jan.csv": member("cut")})[:-30],
        "3.zip": uncompressed_zip.replace(b"lost too", b"lost two"),
        "4.zip": make_zip_bytes({"mar.csv": member("withdrawn")}),
        "5.zip": make_zip_bytes({"mar.csv": ""}),
        "notes.txt": "not an archive",
    }
    contents = unpack_archives(
        read_archive_folder(spark, write_files(tmp_path, archives))
    )
    assert collect_sorted_rows(
        contents.trips, "archive_name", "source_file", "ride_id", "member_casual"
    ) == [
        ("1.zip", "feb.csv", "b", "member"),
        ("1.zip", "feb.csv", "b", "member"),
        ("1_v2.zip", "jan.csv", "new", "member"),
    ]
    assert collect_sorted_rows(contents.unreadable, "archive_name") == [
        ("2.zip",),
        ("3.zip",),
    ]


def test_large_archive_member_is_fully_parsed_across_partitions(spark):
    n_rows = 4 * CHUNK_BYTES // 100
    csv_text = "ride_id,end_station_name\n" + "".join(
        f"{number},{'港' * 31}\n" for number in range(n_rows)
    )
    archives_df = make_df(
        spark,
        [{"archive_name": "big.zip", "content": make_zip_bytes({"big.csv": csv_text})}],
        schemas.ARCHIVES_SCHEMA,
    )
    trips_df = unpack_archives(archives_df).trips.withColumn(
        "task", F.spark_partition_id()
    )
    ride_count, station_count, partition_count = trips_df.agg(
        *map(F.count_distinct, ["ride_id", "end_station_name", "task"])
    ).first()
    assert (ride_count, station_count) == (n_rows, 1)
    assert partition_count > 1


def test_unpack_archives_raises_without_csv_members(spark):
    archives_df = make_df(
        spark,
        [{"archive_name": "a.zip", "content": make_zip_bytes({"a.txt": "x"})}],
        schemas.ARCHIVES_SCHEMA,
    )
    with pytest.raises(FileNotFoundError):
        unpack_archives(archives_df)


def test_unpacked_sample_archives_match_stdlib_zip_and_csv_readers(spark, data_dir):
    archives_df, members = read_table(spark, data_dir, "trip_archives"), {}
    for _, content in sorted(archives_df.collect()):
        if zipfile.is_zipfile(io.BytesIO(content)):
            archive = zipfile.ZipFile(io.BytesIO(content))
            members |= {
                n: archive.read(n)
                for n in archive.namelist()
                if n.endswith(".csv") and "/" not in n
            }
    columns = [
        "ride_id",
        "started_at",
        "start_station_name",
        "end_station_name",
        "member_casual",
    ]
    expected = [
        (
            name,
            *(
                None if row.get(c) in ("", "NA", "N/A", "NULL", "NaN") else row.get(c)
                for c in columns
            ),
        )
        for name, content in members.items()
        for row in csv.DictReader(io.StringIO(content.decode("utf-8-sig")))
    ]
    assert collect_sorted_rows(
        unpack_archives(archives_df).trips, "source_file", *columns
    ) == sorted(expected, key=repr)


@pytest.mark.parametrize("panel_format", panels.PANEL_FORMATS)
def test_panel_round_trip_preserves_all_values(spark, odd_dir, out, panel_format):
    panel_df = read_table(spark, odd_dir, "station_hours")
    panels.write_panel(
        panel_df.limit(7).withColumn("station", F.lit("stale")),
        out,
        schemas.DEMAND_PANEL_SCHEMA,
        panel_format,
    )
    panels.write_panel(panel_df, out, schemas.WEATHER_PANEL_SCHEMA, panel_format)
    assert_same_rows(
        panels.read_panel(spark, out, panel_format=panel_format), panel_df, tolerance=0
    )


def test_panel_csv_reader_preserves_newline_in_station_name(spark, out):
    panel_df = builders.make_panel_df(
        spark, builders.make_station_series("Pier\n40", [1, 2])
    )
    panels.write_panel(panel_df, out, schemas.WEATHER_PANEL_SCHEMA, "csv")
    assert_same_rows(panels.read_panel(spark, out, panel_format="csv"), panel_df)


def test_report_allows_duplicate_keys_but_must_be_single_json_object(spark):
    # The malformed reports are synthetic.
    expected = {
        '{"test_mae":0.5,"test_rmse":1,"note":"a","note":"b"}': ("ok", 0.5, 1.0),
        '{"test": [7], "end": {"mae": 9}, "test_mae": "0.1", "MAE": 3, "mae": 2, "rmse": "NaN"} ': (
            "ok",
            2.0,
            None,
        ),
        '{"mae":0.5}, 1]': ("unreadable", None, None),
        '{"mae":0.5}, {"end": ""}]': ("unreadable", None, None),
        '{"mae":0.5}, {}': ("unreadable", None, None),
        "{'mae':0.5}": ("unreadable", None, None),
    }
    parsed_df = parse_test_metrics(
        spark.createDataFrame([(text, text) for text in expected], ["text", "report"])
    )
    assert {text: tuple(result) for text, *result in parsed_df.collect()} == expected


def test_archive_is_read_only_once(spark, tmp_path):
    folder = write_files(tmp_path, {"1.zip": make_zip_bytes({"jan.csv": member("a")})})
    contents = unpack_archives(read_archive_folder(spark, folder))
    write_files(tmp_path, {"1.zip": "spoiled after the one reading"})
    assert (
        collect_sorted_rows(contents.trips, "ride_id") == [("a",)]
        and contents.unreadable.isEmpty()
    )


def test_header_detection_reads_only_start_of_file(monkeypatch):
    class OffsetTrackingStream(io.BytesIO):
        def close(self):
            offsets.append(self.tell())

    offsets = []
    monkeypatch.setattr(
        trip_files,
        "open_file",
        lambda _: OffsetTrackingStream(b" \r\nride_id\r\n" + b"ride\r\n" * 200_000),
    )
    (header_batch,) = trip_files._read_header_lines(
        [pa.record_batch({"path": ["a.csv"], "address": ["a.csv"]})]
    )
    assert header_batch["header"].to_pylist() == ["ride_id"] and offsets[0] < 200_000


def test_reading_profile_panel_restores_datetime_hour_and_drops_invalid_rows(
    spark, out
):
    series_pdf = builders.make_station_series("A", [1, 2, None, 4], "2025-03-09")
    series_pdf.loc[0, "station"] = None
    panels.write_panel(
        builders.make_panel_df(spark, series_pdf),
        out,
        schemas.PROFILE_PANEL_SCHEMA,
        "csv",
    )
    assert (
        list(pd.read_csv(next(Path(out).glob("*.csv"))).columns)
        == schemas.PROFILE_PANEL_SCHEMA.names
    )
    panel_df = panels.read_panel(spark, out, ["datetime_hour", "net_demand"], "csv")
    assert collect_sorted_rows(panel_df) == [
        (pd.Timestamp("2025-03-09 01:00"), 2.0),
        (pd.Timestamp("2025-03-09 03:00"), 4.0),
    ]
    with pytest.raises(ValueError, match="temp_2m"):
        panels.read_panel(spark, out, ["temp_2m"], "csv")


def test_write_predictions_overwrites_only_matching_run(spark, out):
    write_predictions(
        make_df(
            spark,
            scored_rows([1.0], [1.0]) + scored_rows([2.0], [2.0], 2),
            schemas.PREDICTIONS_SCHEMA,
        ),
        out,
    )
    write_predictions(
        make_df(spark, scored_rows([3.0], [3.0], 2), schemas.PREDICTIONS_SCHEMA), out
    )
    assert collect_sorted_rows(read_predictions(spark, out), "run_id", "y_true") == [
        (1, 1.0),
        (2, 3.0),
    ]
    assert collect_sorted_rows(read_predictions(spark, out, [2]), "run_id") == [(2,)]
    with pytest.raises(FileNotFoundError, match="7"):
        read_predictions(spark, out, [1, 7])
