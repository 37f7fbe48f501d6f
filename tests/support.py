"""Shared test data builders and assertion helpers."""

from __future__ import annotations

import json
import math
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tocsin.sinks.commits import OutputFolder
from tocsin.sources.tables import SCHEMAS, table_path

HOUR = timedelta(hours=1)


def at(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_arrow_table(schema: str, records: list) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    dicts = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in records
    ]
    return pa.Table.from_pylist(dicts, arrow_schema)


def make_df(spark: SparkSession, schema: str, records: list) -> DataFrame:
    """Build a DataFrame from records. ``schema`` is a DDL string or a table name."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(
        make_arrow_table(schema, records) if records else [], schema
    )


def write_table(
    data_dir: Path, name: str, records: list | pa.Table, part: int = 0
) -> None:
    """Atomically write a Parquet part file to table ``name`` under ``data_dir``."""
    table_dir = Path(table_path(str(data_dir), name))
    table_dir.mkdir(parents=True, exist_ok=True)
    table = (
        records
        if isinstance(records, pa.Table)
        else make_arrow_table(SCHEMAS[name], records)
    )
    pq.write_table(table, table_dir / "_landing")
    (table_dir / "_landing").rename(table_dir / f"part-{part}.parquet")


def make_series_df(
    spark: SparkSession, start: str = "2024-01-01", **counts: list[int]
) -> DataFrame:
    """Build hourly time series from lists of counts. The series name ``overall`` maps to ``*``."""
    records = [
        ("*" if name == "overall" else name, at(start) + hour_offset * HOUR, int(count))
        for name, values in counts.items()
        for hour_offset, count in enumerate(values)
    ]
    return make_df(
        spark, "series_name STRING, hour_start TIMESTAMP, alert_count BIGINT", records
    )


def collect_dicts(df: DataFrame, *order_by: str) -> list[dict]:
    """Collect rows as dicts, with timestamps in UTC."""
    return (df.orderBy(*order_by) if order_by else df).toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def collect_by_key(df: DataFrame, key: str) -> dict:
    """Collect rows as dicts indexed by the ``key`` column, which must be unique."""
    records = collect_dicts(df)
    assert len({row[key] for row in records}) == len(records), f"{key} repeats"
    return {row[key]: row for row in records}


def read_report_text(spark: SparkSession, path: Path | str) -> str:
    """Read the current version of a report or export as text."""
    version_dir = Path(OutputFolder(spark, str(path)).current())
    files = sorted(
        file for file in version_dir.iterdir() if not file.name.startswith((".", "_"))
    )
    return "".join(file.read_text(encoding="utf-8") for file in files)


def read_jsonl_report(spark: SparkSession, path: Path | str) -> list[dict]:
    """Read the records of a JSON Lines report."""
    return [json.loads(line) for line in read_report_text(spark, path).splitlines()]


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB SQL query against the tables in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = Path(table_path(data_dir, name))
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection.sql(sql).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order, with a float tolerance of 1e-9."""
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert _values_equal(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"


def _sorted_rows(table: pa.Table) -> list[tuple]:
    is_float = [pa.types.is_floating(field.type) for field in table.schema]
    floats_last = sorted(range(table.num_columns), key=is_float.__getitem__)
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in floats_last]
    )


def _values_equal(found: object, wanted: object) -> bool:
    if type(found) is not type(wanted):
        return False
    if isinstance(found, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(found, (list, tuple)):
        return len(found) == len(wanted) and all(map(_values_equal, found, wanted))
    return found == wanted
