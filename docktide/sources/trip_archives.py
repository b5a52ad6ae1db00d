"""Read trips from the CSV members of ZIP archives.

Python only decompresses the members, once, into a materialized table of line-aligned chunks. Checksums are verified
only after a full read, so the version of a member to use is known only afterwards. The JVM then parses the selected
chunks. If they are skewed, as with a single large archive, they are repartitioned first.
"""

import io
import lzma
import zipfile
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from typing import IO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from docktide.functions.text import file_name, source_file_path
from docktide.schemas import LONG, STRING, build_schema
from docktide.session import estimate_num_tasks
from docktide.sources.headers import FileHeaders
from docktide.sources.trip_files import map_trip_columns
from docktide.storage import materialize

CHUNK_BYTES = 1024 * 1024
# Approximate uncompressed size of one input partition of the materialized chunks.
TEXT_BYTES_PER_TASK = 512 * CHUNK_BYTES
MEMBER_KEY = ("archive_name", "source_file")
# Each row holds a member's header, one of its text chunks, or an archive error.
DECOMPRESSED_CHUNKS_SCHEMA = build_schema(
    archive_name=STRING,
    source_file=STRING,
    header=STRING,
    text=STRING,
    size=LONG,
    error=STRING,
)
# Exceptions that zipfile raises for truncated, corrupt, encrypted or unsupported archives.
ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
)


@dataclass(frozen=True)
class ArchiveContents:
    """Trips from the readable archives, and ``(archive_name, error)`` for the unreadable ones."""

    trips: DataFrame
    unreadable: DataFrame


def read_archive_folder(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read a directory's ZIP files as ``(archive_name, content)``. Spark limits binary files to 2 GB each."""
    files = spark.read.format("binaryFile").load(archive_dir, pathGlobFilter="*.zip")
    return files.select(file_name(source_file_path()).alias("archive_name"), "content")


def unpack_archives(archives: DataFrame) -> ArchiveContents:
    """Read the top-level CSV members of every intact archive.

    Members are deduplicated by name, keeping the version from the archive whose name sorts last.
    """
    decompressed = materialize(
        archives.select("archive_name", "content").mapInArrow(
            _decompress_archives, DECOMPRESSED_CHUNKS_SCHEMA
        )
    )
    unreadable = decompressed.dropna(subset="error").select("archive_name", "error")
    versions = (
        decompressed.dropna(subset="header")
        .join(unreadable, "archive_name", "left_anti")
        .groupBy("source_file")
    )
    latest = versions.agg(
        F.max(F.struct("archive_name", "header")).alias("edition")
    ).select("source_file", "edition.*")
    headers = FileHeaders.measure(materialize(latest))
    if not headers.files:
        raise FileNotFoundError("No CSV member found in any readable archive")

    chunks = _repartition_if_skewed(
        headers.attach(decompressed.dropna(subset="size"), MEMBER_KEY, "left_semi")
    )
    lines = chunks.select(
        *MEMBER_KEY, F.explode(F.split("text", "\n")).alias("line")
    ).where(F.col("line") != "")
    return ArchiveContents(
        map_trip_columns(headers.split(lines), headers, MEMBER_KEY), unreadable
    )


def _repartition_if_skewed(chunks: DataFrame) -> DataFrame:
    """Repartition only if the largest partition exceeds both twice the balanced partition size and one chunk."""
    partition_sizes = (
        chunks.select("size", F.spark_partition_id().alias("task"))
        .groupBy("task")
        .agg(F.sum("size").alias("size"))
    )
    max_bytes, total_bytes = (
        partition_sizes.agg(
            F.max("size").alias("heaviest"), F.sum("size").alias("total")
        )
        .fillna(0)
        .first()
    )
    num_tasks = estimate_num_tasks(
        chunks.sparkSession, total_bytes, TEXT_BYTES_PER_TASK
    )
    return (
        chunks.repartition(num_tasks)
        if max_bytes > max(2 * total_bytes / num_tasks, CHUNK_BYTES)
        else chunks
    )


def _decompress_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = to_arrow_schema(DECOMPRESSED_CHUNKS_SCHEMA)
    for name, content in _iter_archives(batches):
        try:
            for member, header, chunks in _iter_csv_members(content):
                chunk_rows = (
                    {"text": _decode_chunk(chunk), "size": len(chunk)}
                    for chunk in chunks
                )
                for row in chain([{"header": header}], chunk_rows):
                    yield pa.RecordBatch.from_pylist(
                        [{"archive_name": name, "source_file": member, **row}], schema
                    )
        except ARCHIVE_ERRORS as error:
            yield pa.RecordBatch.from_pylist(
                [{"archive_name": name, "error": repr(error)}], schema
            )


def _iter_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    for batch in batches:
        for name, content in zip(batch["archive_name"], batch["content"]):
            yield name.as_py(), content.as_py()


def _iter_csv_members(content: bytes) -> Iterator[tuple[str, str, Iterator[bytes]]]:
    """Yield the name, header line and data chunks of each top-level CSV member."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        for member in dict.fromkeys(archive.namelist()):
            if member.endswith(".csv") and "/" not in member:
                with archive.open(member) as stream:
                    yield member, _decode_chunk(stream.readline()).removesuffix(
                        "\n"
                    ), _iter_line_aligned_chunks(stream)


def _iter_line_aligned_chunks(stream: IO[bytes]) -> Iterator[bytes]:
    while chunk := stream.read(CHUNK_BYTES):
        yield chunk + stream.readline()


def _decode_chunk(chunk: bytes) -> str:
    return chunk.replace(b"\r\n", b"\n").decode("utf-8", errors="replace")
