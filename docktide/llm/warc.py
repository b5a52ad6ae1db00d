"""Read and write WARC 1.1 archives (ISO 28500) as DataFrames of records.

The schema has ``record_type``, ``record_id``, ``refers_to``, ``target_uri``, a ``concurrent_to`` list, a map of all
other ``headers``, the ``http_head`` of an HTTP message including its trailing blank line, and the raw ``payload``.
"""

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from docktide.llm.frames import SLICE_BYTES, map_batches, slice_batches
from docktide.sources.task_files import create_file, require_empty_output_dir, open_file
from docktide.storage import write_table

NAMED_HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "refers_to": "WARC-Refers-To",
    "target_uri": "WARC-Target-URI",
}
COLUMN_OF_HEADER = {header.lower(): column for column, header in NAMED_HEADERS.items()}
RECORD_SCHEMA = pa.schema(
    {
        **dict.fromkeys(NAMED_HEADERS, pa.string()),
        "concurrent_to": pa.list_(pa.string()),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.binary(),
        "payload": pa.binary(),
    }
)
DAMAGED = "damaged"
GZIP_MAGIC = b"\x1f\x8b"
GZIP_WINDOW = 16 + zlib.MAX_WBITS
GZIP_LEVEL = 4
MAX_LINE_BYTES = 1 << 24
RECORD_OVERHEAD_BYTES = 512
CONTROL_CHARACTER = re.compile(r"[\x00-\x1f\x7f]")
EMPTY_LINE = re.compile(rb"\r?\n\r?\n")


def write_records(
    records: DataFrame, output_dir: str, file_bytes: int = 1 << 30
) -> DataFrame:
    """Write records to a new directory, one gzip member per record, and return the ``manifest`` of output files.

    Each task preserves row order and rolls over to a new file after ``file_bytes``. Null headers are omitted, a null
    payload is written as empty, and control characters in header values are percent-encoded.
    """
    output_dir = require_empty_output_dir(records.sparkSession, output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in slice_batches(batches, "payload")
            for row in batch.to_pylist()
        )
        members = (
            zlib.compress(_serialize_record(row), GZIP_LEVEL, GZIP_WINDOW)
            for row in rows
        )
        for file_index, first_member in enumerate(members):
            filename = (
                f"part-{TaskContext.get().partitionId():08}-{file_index:05}.warc.gz"
            )
            n_records = 0
            n_bytes = 0
            with create_file(f"{output_dir}/{filename}") as stream:
                for member in chain([first_member], members):
                    n_records, n_bytes = n_records + 1, n_bytes + stream.write(member)
                    if n_bytes >= file_bytes:
                        break
            yield pa.RecordBatch.from_pylist(
                [{"file": filename, "n_records": n_records, "n_bytes": n_bytes}]
            )

    manifest_df = map_batches(
        records.select(*RECORD_SCHEMA.names),
        write_partition,
        "file string, n_records long, n_bytes long",
    )
    return write_table(manifest_df, f"{output_dir}/manifest")


def read_records(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Read records from all ``.warc`` and ``.warc.gz`` files under ``path``, adding the source ``file`` column.

    Tasks stream their files, so only a single record must fit in memory. A corrupt file fails the job. If ``strict`` is
    false, it instead yields the records read so far, followed by a "damaged" record with the error as its payload.
    """
    schema = RECORD_SCHEMA.append(pa.field("file", pa.string()))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for file_path in (
            file_path for batch in batches for file_path in batch["path"].to_pylist()
        ):
            for record in _read_file_records(file_path, strict):
                buffer.append(record | {"file": file_path})
                buffer_bytes += len(record["payload"]) + RECORD_OVERHEAD_BYTES
                if buffer_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, buffer_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return (
        reader.load(path)
        .select("path")
        .mapInArrow(read_partition, from_arrow_schema(schema))
    )


def _serialize_record(record: dict) -> bytes:
    block = (record["http_head"] or b"") + (record["payload"] or b"")
    fields = [
        *((header, record[column]) for column, header in NAMED_HEADERS.items()),
        *(
            ("WARC-Concurrent-To", record_id)
            for record_id in record["concurrent_to"] or ()
        ),
        *(record["headers"] or ()),
        ("Content-Length", str(len(block))),
    ]
    escaped = (
        (name, CONTROL_CHARACTER.sub(lambda match: quote(match[0]), value))
        for name, value in fields
        if value
    )
    header_text = "".join(f"{name}: {value}\r\n" for name, value in escaped)
    return f"WARC/1.1\r\n{header_text}\r\n".encode() + block + b"\r\n\r\n"


def _read_file_records(file_path: str, strict: bool) -> Iterator[dict]:
    with io.BufferedReader(open_file(file_path), SLICE_BYTES) as raw:
        stream = (
            gzip.GzipFile(fileobj=raw, mode="rb")
            if raw.peek().startswith(GZIP_MAGIC)
            else raw
        )
        try:
            while line := stream.readline(MAX_LINE_BYTES):
                if line.startswith(b"WARC/"):
                    yield _parse_record(stream)
                elif line.strip():
                    raise ValueError("a record does not start with a version line")
        except (ValueError, EOFError, zlib.error, gzip.BadGzipFile) as error:
            if strict:
                raise ValueError(
                    f"The archive {file_path} is damaged: {error}"
                ) from error
            yield {"record_type": DAMAGED, "payload": str(error).encode()}


def _parse_record(stream: io.BufferedIOBase) -> dict:
    """Parse the record after a version line. Header names are case-insensitive, and folded header lines are joined."""
    fields = []
    while (
        line := stream.readline(MAX_LINE_BYTES).rstrip(b"\r\n").decode(errors="replace")
    ):
        if line[0] in " \t" and fields:
            fields[-1][1] += " " + line.strip()
        else:
            name, _, value = line.partition(":")
            fields.append([name, value.strip()])

    record = {"concurrent_to": [], "headers": {}}
    content_length = -1
    is_http = False
    for name, value in fields:
        match name.lower():
            case "content-length":
                content_length = int(value)
            case "warc-concurrent-to":
                record["concurrent_to"].append(value)
            case known if known in COLUMN_OF_HEADER:
                record[COLUMN_OF_HEADER[known]] = value
            case other:
                record["headers"][name] = value
                is_http |= other == "content-type" and value.lower().startswith(
                    "application/http"
                )
    if content_length < 0 or len(block := stream.read(content_length)) < content_length:
        raise ValueError("a record has no length or is cut short")
    head_size = (
        0
        if not is_http
        else (
            separator.end()
            if (separator := EMPTY_LINE.search(block))
            else content_length
        )
    )
    return record | {
        "http_head": block[:head_size] if is_http else None,
        "payload": block[head_size:],
    }
