"""Check that every query with a SQL equivalent returns the same rows in Spark and DuckDB."""

from importlib import import_module

import pytest

from tests.support import assert_same_table, run_duckdb_query
from tocsin.cli import get_named_queries

CASES = [
    pytest.param(query, sql, id=name)
    for name, query in get_named_queries().items()
    if (sql := getattr(import_module(f"{query.__module__}_sql"), name.upper(), None))
]


@pytest.mark.parametrize(("query", "sql"), CASES)
def test_query_matches_sql(spark, data_dir, query, sql):
    expected = run_duckdb_query(data_dir, sql)
    assert expected.num_rows > 0
    assert_same_table(query(spark, data_dir).toArrow(), expected)
