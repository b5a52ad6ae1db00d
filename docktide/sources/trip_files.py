"""Read trip CSV files from a directory tree or from a ``(path, line_no, line)`` table."""

import io
from collections.abc import Collection, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from docktide.functions.numbers import parse_number
from docktide.functions.text import (
    decode_path,
    extract_file_month,
    file_name,
    source_file_path,
)
from docktide.schemas import TRIP_COORDINATES
from docktide.sources.headers import CSV_DIALECT, FileHeaders
from docktide.sources.task_files import open_file
from docktide.storage import materialize

DEFAULT_YEARS = (2023, 2024, 2025)
TRIP_COLUMNS = (
    "ride_id",
    "rideable_type",
    "started_at",
    "ended_at",
    "start_station_name",
    "end_station_name",
    *TRIP_COORDINATES,
    "member_casual",
)


def is_trip_file(path: Column, years: Collection[int] | None = None) -> Column:
    """Check whether a file is a CSV and, if ``years`` is given, has a ``yyyyMM`` name prefix in one of those years."""
    is_csv = path.endswith(".csv")
    if years is None:
        return is_csv
    file_year = F.regexp_extract(file_name(path), r"^(\d{4})\d\d", 1)
    return is_csv & file_year.isin(*(f"{year:04d}" for year in years))


def map_trip_columns(
    rows: DataFrame,
    headers: FileHeaders,
    file_key: Sequence[str],
    columns: Sequence[str] = TRIP_COLUMNS,
) -> DataFrame:
    """Map positional fields to trip columns and parse coordinates. Other columns, including times, remain strings."""
    trips = headers.bind(rows, file_key, {name: name for name in columns})
    return trips.withColumns(
        {
            name: parse_number(F.col(name))
            for name in TRIP_COORDINATES
            if name in columns
        }
    )


def trips_from_lines(
    lines: DataFrame,
    years: Collection[int] | None = None,
    columns: Sequence[str] = TRIP_COLUMNS,
) -> DataFrame:
    """Parse the trip files in a table of lines into one trip per non-empty data line, with its source file."""
    lines = lines.filter(is_trip_file(F.col("path"), years))
    headers = _parse_trip_headers(
        lines.filter(F.col("line_no") == 1).select(
            "path", F.col("line").alias("header")
        ),
        years,
    )
    rows = headers.split(lines.filter(_is_data_line()).select("path", "line"))
    return _add_source_file(map_trip_columns(rows, headers, ["path"], columns))


def read_trip_folder(
    spark: SparkSession,
    folder: str,
    years: Collection[int] | None = None,
    columns: Sequence[str] = TRIP_COLUMNS,
) -> DataFrame:
    """Recursively read the trip files under ``folder``, one trip per data line. Large files are split across tasks."""
    listing = _build_trip_reader(spark, years).format("binaryFile").load(folder)
    files = listing.select(
        F.col("_metadata.file_path").alias("path"), F.col("path").alias("address")
    )
    headers = _parse_trip_headers(
        files.mapInArrow(_read_header_lines, "path string, header string"), years
    )
    rows = (
        _build_trip_reader(spark, years)
        .schema(headers.field_schema)
        .csv(folder, header=True, **CSV_DIALECT)
    )
    trips = map_trip_columns(
        rows.withColumn("path", F.col("_metadata.file_path")),
        headers,
        ["path"],
        columns,
    )
    return _add_source_file(trips.withColumn("path", decode_path(F.col("path"))))


def inventory_of_lines(
    lines: DataFrame, years: Collection[int] = DEFAULT_YEARS
) -> DataFrame:
    """List each file in a table of lines, whether it matches ``years`` and, if so, its month and data row count."""
    return _build_file_inventory(
        lines.groupBy("path").agg(F.count_if(_is_data_line()).alias("data_rows")), years
    )


def inventory_of_folder(
    spark: SparkSession, folder: str, years: Collection[int] = DEFAULT_YEARS
) -> DataFrame:
    """Like ``inventory_of_lines``, but for a directory tree. Skipped files are listed but never opened."""
    all_files = (
        spark.read.format("binaryFile")
        .load(folder, recursiveFileLookup=True)
        .select(source_file_path().alias("path"))
    )
    non_empty_lines = (
        _build_trip_reader(spark, years).text(folder).filter(F.col("value") != "")
    )
    row_counts = non_empty_lines.groupBy(source_file_path().alias("path")).agg(
        (F.count("*") - 1).alias("data_rows")
    )
    return _build_file_inventory(
        all_files.join(row_counts, "path", "left").fillna({"data_rows": 0}), years
    )


def _is_data_line() -> Column:
    return (F.col("line_no") > 1) & (F.col("line") != "")


def _build_trip_reader(
    spark: SparkSession, years: Collection[int] | None
) -> DataFrameReader:
    """Build a reader that applies the ``is_trip_file`` rule as a glob filter during file listing."""
    if years is not None and not years:
        raise _no_trip_files_error(years)
    month_glob = (
        ""
        if years is None
        else "{" + ",".join(f"{year:04d}" for year in years) + "}[0-9][0-9]"
    )
    return spark.read.options(
        recursiveFileLookup=True, pathGlobFilter=f"{month_glob}*.csv"
    )


def _parse_trip_headers(
    header_lines: DataFrame, years: Collection[int] | None
) -> FileHeaders:
    headers = FileHeaders.measure(materialize(header_lines))
    if not headers.files:
        raise _no_trip_files_error(years)
    return headers


def _read_header_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each file's first non-blank line as its ``header``. Spark's built-in readers cannot stop after one line."""
    for batch in batches:
        for file in batch.to_pylist():
            with io.TextIOWrapper(
                open_file(file["address"]), encoding="utf-8", errors="replace"
            ) as lines:
                if header := next((line for line in lines if line.strip(" \n")), None):
                    yield pa.record_batch(
                        {"path": [file["path"]], "header": [header.removesuffix("\n")]}
                    )


def _add_source_file(trips: DataFrame) -> DataFrame:
    return trips.select(
        "path",
        file_name(F.col("path")).alias("source_file"),
        *trips.drop("path").columns,
    )


def _build_file_inventory(files: DataFrame, years: Collection[int]) -> DataFrame:
    name = file_name(F.col("path"))
    is_selected = is_trip_file(F.col("path"), years)
    if files.filter(is_selected).isEmpty():
        raise _no_trip_files_error(years)
    return files.select(
        "path",
        name.alias("file_name"),
        is_selected.alias("selected"),
        F.when(is_selected, extract_file_month(name)).alias("month_key"),
        F.when(is_selected, F.col("data_rows")).alias("data_rows"),
    )


def _no_trip_files_error(years: Collection[int] | None) -> FileNotFoundError:
    return FileNotFoundError(
        "No trip CSV file found"
        + ("" if years is None else f" for the years {sorted(years)}")
    )
