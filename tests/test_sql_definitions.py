"""Tests that each query with a reference SQL definition returns the same rows as that SQL."""

import importlib
import pkgutil

import pytest

from docktide import queries
from docktide.queries import incremental, trips_sql
from tests.helpers import assert_same_rows, run_sql


def discover_sql_queries():
    yield pytest.param(
        incremental.stream_net_flow, trips_sql.HOURLY_NET_FLOW, id="stream_net_flow"
    )
    module_names = {module.name for module in pkgutil.iter_modules(queries.__path__)}
    for name in sorted(name for name in module_names if f"{name}_sql" in module_names):
        query_module, sql_module = (
            importlib.import_module(f"docktide.queries.{name}{suffix}")
            for suffix in ("", "_sql")
        )
        for function_name, function in vars(query_module).items():
            if getattr(
                function, "__module__", None
            ) == query_module.__name__ and not function_name.startswith("_"):
                if sql := getattr(sql_module, function_name.upper(), None):
                    yield pytest.param(function, sql, id=function_name)


@pytest.mark.parametrize(("query", "sql"), list(discover_sql_queries()))
def test_query_matches_sql_on_sample_tables(spark, data_dir, query, sql):
    assert_same_rows(query(spark, data_dir), run_sql(data_dir, sql))


@pytest.mark.usefixtures("tight_limits")
@pytest.mark.parametrize(("query", "sql"), list(discover_sql_queries()))
def test_query_matches_sql_on_edge_cases_using_large_table_code_paths(
    spark, odd_dir, query, sql
):
    expected = run_sql(odd_dir, sql)
    assert expected.num_rows
    assert_same_rows(query(spark, odd_dir), expected)
