"""Test helpers for comparing tables and querying a data directory with DuckDB."""

import json
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(df, *columns):
    """Collect a small DataFrame as a list of tuples sorted by ``repr``."""
    return sorted(
        (tuple(row) for row in df.select(*(columns or df.columns)).collect()), key=repr
    )


def read_json(path):
    return json.loads(Path(path).read_text())


def get_file_mtimes(directory):
    """Return the modification time of each part file under a directory, for detecting rewrites."""
    return {
        str(path): path.stat().st_mtime_ns
        for path in Path(directory).rglob("part-*")
        if path.is_file()
    }


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that two DataFrames or Arrow tables have the same columns, types and rows, ignoring row order."""
    actual, expected = (
        table if isinstance(table, pa.Table) else table.toArrow()
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sortable_fields = [
        field for field in actual.schema if not pa.types.is_list(field.type)
    ]
    sort_keys = [
        (f.name, "ascending")
        for f in sorted(sortable_fields, key=lambda f: pa.types.is_floating(f.type))
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        left = actual[name].combine_chunks()
        right = expected[name].combine_chunks()
        if pa.types.is_list(left.type):
            left, right = left.flatten(), right.flatten()
        assert left.type == right.type, name
        if pa.types.is_floating(left.type):
            assert left.is_null().equals(right.is_null()), name
            np.testing.assert_allclose(
                left.fill_null(0),
                right.fill_null(0),
                tolerance,
                tolerance,
                err_msg=name,
            )
        elif not left.equals(right):
            assert left.to_pylist() == right.to_pylist(), name
