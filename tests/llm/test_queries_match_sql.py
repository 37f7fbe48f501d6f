"""Test that corpus queries with a SQL equivalent return the same rows as that SQL in DuckDB."""

from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from tests.llm.samples import EDGE_CASE_ROWS, SCHEMA
from tests.support import make_arrow_table, assert_same_table, write_table
from tocsin.llm import queries, queries_sql

CASES = [
    pytest.param(
        queries.exact_duplicate_groups, queries_sql.EXACT_DUPLICATE_GROUPS, id="exact"
    ),
    pytest.param(
        queries.boilerplate_removal, queries_sql.BOILERPLATE_REMOVAL, id="boilerplate"
    ),
]


def run_duckdb_query(data_dir, sql):
    documents = pq.read_table(Path(data_dir, "documents.parquet"))
    return duckdb.connect().register("documents", documents).sql(sql).to_arrow_table()


@pytest.mark.parametrize(("query", "sql"), CASES)
def test_matches_duckdb_on_full_corpus(spark, data_dir, query, sql):
    assert_same_table(query(spark, data_dir).toArrow(), run_duckdb_query(data_dir, sql))


@pytest.mark.parametrize(("query", "sql"), CASES)
def test_matches_duckdb_on_edge_cases_and_skewed_data(
    spark, tmp_path, huge_data, query, sql
):
    duplicates = [
        (100 + n, "Menu\n\nOne text on many sites", f"site {n % 9}") for n in range(40)
    ]
    write_table(
        tmp_path, "documents", make_arrow_table(SCHEMA, EDGE_CASE_ROWS + duplicates)
    )
    assert_same_table(
        query(spark, str(tmp_path)).toArrow(), run_duckdb_query(tmp_path, sql)
    )
