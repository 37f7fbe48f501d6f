"""Tests for table commits and CSV exports."""

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import (
    HOUR,
    at,
    make_df,
    read_report_text,
    make_series_df,
    collect_tuples,
)
from tocsin.sinks.commits import OutputFolder
from tocsin.sinks.csv_export import export_csv, read_export
from tocsin.sinks.tables import Table, publish, read_published

SCHEMA = "time TIMESTAMP, value INT"
WEEKS = [at("2024-01-01") + 168 * week * HOUR for week in range(3)]


def test_failed_rerun_preserves_published_rows(spark, tmp_path):
    publish(spark.range(1), str(tmp_path))
    with pytest.raises(PySparkException):
        publish(
            spark.range(9).select(F.raise_error("stop").cast("int").alias("id")),
            str(tmp_path),
        )
    assert read_published(spark, str(tmp_path)).count() == 1
    publish(spark.range(2), str(tmp_path))
    assert read_published(spark, str(tmp_path)).count() == 2


def test_upserts_idempotent_writes_and_time_travel(spark, tmp_path):
    table = Table(spark, f"{tmp_path}/table", SCHEMA, key=["time"], time="time")
    assert collect_tuples(table.read()) == []
    table.write(make_df(spark, SCHEMA, [(week, 0) for week in WEEKS]))
    table.write(make_df(spark, SCHEMA, []))
    table.write(make_df(spark, SCHEMA, [(WEEKS[1], 1)]), 2)
    retried_commit = table.write(make_df(spark, SCHEMA, [(WEEKS[1], 99)]), 2)
    assert collect_tuples(table.read_commit(retried_commit)) == [(WEEKS[1], 1)]
    assert collect_tuples(table.read()) == list(zip(WEEKS, [0, 1, 0]))
    assert collect_tuples(table.read(before=2)) == list(zip(WEEKS, [0, 0, 0]))
    boundary_rows = [(WEEKS[0], 0), (WEEKS[2], 0)]
    assert (
        collect_tuples(table.read(near=make_df(spark, SCHEMA, boundary_rows)))
        == boundary_rows
    )


@pytest.mark.parametrize(
    ("key", "values"), [([], range(18)), (["time"], range(15, 18))]
)
def test_compaction_preserves_rows(spark, tmp_path, key, values):
    table = Table(spark, str(tmp_path), SCHEMA, key)
    for i in range(18):
        table.write(make_df(spark, SCHEMA, [(WEEKS[i % 3], i)]))
    folder = OutputFolder(spark, str(tmp_path))
    assert (len(folder.live()), len(folder.superseded())) == (3, 16)
    assert collect_tuples(table.read(), "value") == [(value,) for value in values]
    assert max(collect_tuples(table.read(before=15), "value")) == (14,)


def test_late_row_lookup_prunes_scan_to_about_one_day_per_row(spark, tmp_path):
    table = Table(spark, str(tmp_path), SCHEMA, time="time")
    start, day = int(WEEKS[0].timestamp()), 86_400
    per_second_df = spark.range(7 * day).selectExpr(
        f"timestamp_seconds({start} + id)", "id"
    )
    table.write(per_second_df.toDF("time", "value"))
    result_df = table.read(
        near=make_df(spark, SCHEMA, [(WEEKS[0], 0), (WEEKS[1] - HOUR, 0)])
    )
    assert len(result_df.collect()) == 2 * 3600
    scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 2.5 * day


def test_reads_and_writes_skip_listing_unless_manifest_is_truncated(
    spark, tmp_path, monkeypatch
):
    folder = OutputFolder(spark, str(tmp_path))
    first_path = folder.replace(os.mkdir)
    with monkeypatch.context() as patch:
        patch.setattr(
            OutputFolder, "_attempts", lambda _: pytest.fail("the folder was listed")
        )
        commit_paths = [folder.replace(os.mkdir) for _ in range(40)]
        assert OutputFolder(spark, str(tmp_path)).current() == commit_paths[-1]
        assert [commit.path for commit in folder.live(before=40)] == [commit_paths[-2]]
        assert folder.commit(0, 40, os.mkdir) == commit_paths[-1]
    assert [commit.path for commit in folder.live(before=1)] == [first_path]
    manifest = tmp_path / "_MANIFEST"
    manifest.write_text(manifest.read_text()[:35])
    assert folder.current() == commit_paths[-1]


def test_writer_expires_only_its_own_superseded_commits(spark, tmp_path):
    previous_writer = OutputFolder(spark, str(tmp_path), retention_seconds=3600)
    previous_paths = [previous_writer.replace(os.mkdir) for _ in range(4)]
    current_writer = OutputFolder(spark, str(tmp_path), retention_seconds=0)
    current_paths = [current_writer.replace(os.mkdir) for _ in range(5)]
    assert (
        sorted(map(str, tmp_path.glob("commit=*")))
        == previous_paths + current_paths[-2:]
    )


def test_publish_rejects_folder_with_unmanaged_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(ValueError, match="notes.txt is not a commit"):
        publish(spark.range(1), str(tmp_path))


def test_csv_export_round_trips_ambiguous_dst_hour(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_export(spark, str(tmp_path), "alert_count BIGINT")
    for counts in ([9, 9, 9], [1, 2]):
        series_df = make_series_df(spark, "2023-10-29", a=counts).drop("series_name")
        export_csv(series_df, str(tmp_path))
    assert read_report_text(spark, tmp_path).splitlines() == [
        "timestamp,alert_count",
        "2023-10-29 03:00:00+03:00,1",
        "2023-10-29 03:00:00+02:00,2",
    ]
    reloaded_df = read_export(spark, str(tmp_path), "alert_count BIGINT")
    assert collect_tuples(reloaded_df.drop("time_text")) == collect_tuples(series_df)
