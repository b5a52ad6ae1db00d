"""Tests for WARC reading and writing. The pages and archives are synthetic, and some are corrupted on purpose."""

import gzip
import hashlib
import zlib
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from docktide.llm import queries
from docktide.llm.captures import (
    assemble_captures,
    build_page_records,
    resolve_revisits,
)
from docktide.llm.warc import read_records, write_records
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import sort_rows

PAGE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "html": pa.string(),
        "capture": pa.int8(),
    }
)
LARGE, SMALL = "é" * 500, "x" * 999
EDGE_CASE_PAGES = [
    *(
        (page_id, f"https://ann@a.test/{page_id}?q#top", LARGE)
        for page_id in (3, 9, -1, None)
    ),
    *((page_id, "http://b.test", SMALL) for page_id in (10, 11)),
    *[(20, "http://c.test", "y" * 2000), (19, None, "y" * 2000)] * 2,
    (20, "http://other.test", "same id, other page"),
    (30, None, None),
    (31, "", ""),
    (
        32,
        "http://d.test/\r\nContent-Length: 0\r\n\r\n é",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\x00🙂",
    ),
    (33, "http://long.test", "<p>long</p>" * 300_000),
]


def write_pages(output_dir, rows):
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(PAGE_SCHEMA.names, row)) for row in rows], PAGE_SCHEMA
        ),
        output_dir / "pages.parquet",
    )
    return str(output_dir)


def build_expected_report(rows):
    report = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        canonical_id = max(
            other_id
            for other_id, _, other_html in rows
            if other_html == html and other_id is not None
        )
        type_and_reference = (
            ("revisit", canonical_id)
            if len(payload) >= 1000 and page_id != canonical_id
            else ("response", None)
        )
        report.append(
            (
                page_id,
                len(payload),
                hashlib.sha1(payload).hexdigest(),
                *type_and_reference,
            )
        )
    return sort_rows(report)


def record(record_type, record_id, *extra_headers, block=""):
    headers = "".join(
        f"{line}\r\n"
        for line in (
            f"warc-type: {record_type}",
            f"WARC-Record-ID: <{record_id}>",
            *extra_headers,
        )
    )
    return f"WARC/1.0\r\n{headers}Content-Length: {len(block)}\r\n\r\n{block}\r\n\r\n".encode()


@pytest.mark.parametrize("rows", [EDGE_CASE_PAGES, []])
def test_edge_case_pages_and_empty_input_round_trip(
    spark, tight_limits, tmp_path, rows
):
    assert collect_sorted_rows(
        queries.warc_round_trip(spark, write_pages(tmp_path, rows))
    ) == build_expected_report(rows)


def test_sample_pages_round_trip(spark, data_dir):
    rows = [
        tuple(page.values())
        for page in pq.read_table(f"{data_dir}/pages.parquet").to_pylist()
    ]
    result = queries.warc_round_trip(spark, data_dir)
    assert result.columns == [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ]
    assert collect_sorted_rows(result) == build_expected_report(rows)


def test_writes_size_bounded_files_with_one_gzip_member_per_record(
    spark, tmp_path, out
):
    records_df = build_page_records(
        spark.read.parquet(
            f"{write_pages(tmp_path, EDGE_CASE_PAGES[:6])}/pages.parquet"
        )
    )
    manifest = write_records(records_df, out, file_bytes=1000).collect()
    assert len(manifest) > 3 and sum(entry.n_records for entry in manifest) == 18
    members = []
    for entry in manifest:
        remaining = Path(out, entry.file).read_bytes()
        assert len(remaining) == entry.n_bytes < 1500
        while remaining:
            decompressor = zlib.decompressobj(31)
            members.append(decompressor.decompress(remaining))
            remaining = decompressor.unused_data
    assert len(members) == 18
    assert all(
        member.startswith(b"WARC/1.1\r\n") and member.endswith(b"\r\n\r\n")
        for member in members
    )
    assert sum(LARGE.encode() in member for member in members) == 1
    assert any(
        b"\r\n\r\nGET /3?q HTTP/1.1\r\nHost: a.test\r\n" in member for member in members
    )
    assert collect_sorted_rows(
        read_records(spark, out).drop("file", "headers")
    ) == collect_sorted_rows(records_df.drop("headers"))
    with pytest.raises(FileExistsError):
        write_records(records_df, out)


def test_assembles_captures_across_files_regardless_of_reference_direction(
    spark, tmp_path
):
    content_type_header = "Content-Type: application/http;\r\n\tmsgtype=response"
    uncompressed_records = [
        record("warcinfo", "info"),
        record("request", "q1"),
        record("metadata", "m1b", "WARC-Concurrent-To: <q1>"),
        record(
            "request", "q2", "WARC-Concurrent-To: <r2>", "WARC-Concurrent-To: <absent>"
        ),
        record("metadata", "m2", "WARC-Concurrent-To: <q2>"),
        record("request", "unanswered", "WARC-Concurrent-To: <absent>"),
    ]
    gzip_records = [
        record(
            "response",
            "r1",
            "WARC-Concurrent-To: <q1>",
            content_type_header,
            block="HTTP/1.1 200 OK\r\n\r\nhello\r\n\r\nagain",
        ),
        *[record("metadata", "m1a", "WARC-Concurrent-To: <r1>")] * 2,
        record("revisit", "r2", "WARC-Refers-To: <r1>"),
        record("revisit", "r3", "WARC-Refers-To: <absent>"),
    ]
    (tmp_path / "one.warc").write_bytes(b"".join(uncompressed_records))
    (tmp_path / "two.warc.gz").write_bytes(gzip.compress(b"".join(gzip_records)))
    captures_df = resolve_revisits(
        assemble_captures(read_records(spark, str(tmp_path)))
    )
    columns = [
        "response.record_id",
        "requests.record_id",
        "metadata.record_id",
        "original.response.payload",
    ]
    assert collect_sorted_rows(captures_df, *columns) == [
        ("<r1>", ["<q1>"], ["<m1a>", "<m1b>"], None),
        ("<r2>", ["<q2>"], ["<m2>"], b"hello\r\n\r\nagain"),
        ("<r3>", [], [], None),
        (None, ["<unanswered>"], [], None),
    ]


def test_corruption_raises_in_strict_mode_or_is_reported_with_intact_records(
    spark, tmp_path
):
    first = record("resource", "a", block="whole")
    second = record("resource", "b", block="cut short")
    (tmp_path / "cut.warc").write_bytes(first + second[:-8])
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(first) + gzip.compress(second)[:30]
    )
    (tmp_path / "noise.warc").write_bytes(first + b"noise")
    recovered_df = read_records(spark, str(tmp_path), strict=False)
    assert (
        collect_sorted_rows(recovered_df, "record_type")
        == [("damaged",)] * 3 + [("resource",)] * 3
    )
    with pytest.raises(PythonException, match="is damaged"):
        read_records(spark, str(tmp_path)).collect()
