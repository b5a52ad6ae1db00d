"""CSV I/O that round-trips all values except NUL bytes, including nulls, empty strings, quotes and whitespace."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from docktide.session import run_concurrently
from docktide.sources.headers import CSV_DIALECT
from docktide.storage import replacing_writer

WRITE_OPTIONS = {
    **CSV_DIALECT,
    "header": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "maxRecordsPerFile": 1_000_000,
}
# Unquoted empty fields are always read as null. A nullValue that never occurs keeps a quoted "" as an empty string.
READ_OPTIONS = {
    **CSV_DIALECT,
    "header": True,
    "nullValue": "\0",
    "enforceSchema": False,
}


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV with an explicit schema. Fields may contain newlines, so each file is read by a single task."""
    return spark.read.schema(schema).options(**READ_OPTIONS, multiLine=True).csv(path)


def write_csv(table: DataFrame, path: str) -> DataFrame:
    """Write a table as CSV with a row limit per file, overwriting existing output, and read it back."""
    replacing_writer(table, path).options(**WRITE_OPTIONS).csv(path)
    return read_csv(table.sparkSession, path, table.schema)


def write_csv_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Write each table to ``output_dir/<name>`` concurrently and return the written tables by name."""
    written_tables = run_concurrently(
        spark,
        [
            partial(write_csv, table, f"{output_dir}/{name}")
            for name, table in tables.items()
        ],
    )
    return dict(zip(tables, written_tables))
