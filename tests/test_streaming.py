"""Tests that streams match batch results across arrival orders, batch boundaries and restarts."""

import itertools
import os
import random
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import brute_force
from tests.support import (
    HOUR,
    assert_same_table,
    at,
    make_df,
    run_duckdb_query,
    collect_tuples,
    write_table,
)
from tocsin.plans.stores import DriftReferences
from tocsin.queries import streams, streams_sql
from tocsin.settings import Settings
from tocsin.sinks.commits import OutputFolder
from tocsin.sources.tables import table_path
from tocsin.streaming.alerts import CountDrift, OnTimeCounts
from tocsin.streaming.live import LatencyHistogram
from tocsin.streaming.service import AlertRules, RateLimiter, RequestRate

SOURCE_TABLE_BY_STREAM = {
    "stream_feed_ingest": "feed_payloads",
    "stream_event_dedup": "alert_events",
    "stream_hourly_counts": "alert_events",
    "stream_regional_features": "alert_events",
    "stream_count_drift": "alert_events",
    "stream_scoring": "scoring_requests",
    "stream_degradation_monitor": "model_versions",
    "stream_request_rate": "request_log",
    "stream_alert_rules": "request_log",
    "stream_rate_limit": "request_log",
    "stream_latency_histogram": "request_log",
}
ORDER_SENSITIVE_STREAMS = {"stream_rate_limit", "stream_latency_histogram"}
STATIC_TABLES = {"model_versions", "model_promotions", "drift_references"}


def make_request(request_id, offset_seconds, predictions=None, client="client"):
    requested_at = at("2024-01-07 22:00") + timedelta(seconds=offset_seconds)
    return (
        request_id,
        requested_at,
        "POST",
        "/",
        200,
        0.1,
        None,
        client,
        "m",
        predictions,
    )


def feed(job, requests, batch_id):
    job.process(job.prepare(make_df(job.spark, "request_log", requests)), batch_id)


@pytest.mark.parametrize("name", SOURCE_TABLE_BY_STREAM)
def test_stream_matches_batch_after_overlapping_input_and_restart(
    spark, data_dir, tmp_path, monkeypatch, name
):
    for static_table in STATIC_TABLES - {SOURCE_TABLE_BY_STREAM[name]}:
        write_table(
            tmp_path, static_table, pq.read_table(table_path(data_dir, static_table))
        )
    rows = pq.read_table(table_path(data_dir, SOURCE_TABLE_BY_STREAM[name]))
    if name in ORDER_SENSITIVE_STREAMS:
        rows = rows.sort_by(
            [("requested_at", "ascending"), ("request_id", "ascending")]
        )
    else:
        rows = rows.take(random.Random(1).sample(range(len(rows)), len(rows)))

    def write_part_and_run(part):
        part_size = len(rows) // 3
        write_table(
            tmp_path,
            SOURCE_TABLE_BY_STREAM[name],
            rows.slice(part * part_size, part_size + 20),
            part,
        )
        return getattr(streams, name)(spark, str(tmp_path), f"{tmp_path}/out")

    call_counter = itertools.count()
    original_commit = OutputFolder.commit

    def commit_once_then_fail(*args):
        if next(call_counter) == 0:
            original_commit(*args)
        raise OSError("the job was stopped")

    write_part_and_run(0)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(OutputFolder, "commit", commit_once_then_fail)
        write_part_and_run(1)
    result = write_part_and_run(2).toArrow()
    # Only the late-row count includes duplicates, so it alone is affected by the overlapping files.
    reference_dir = tmp_path if name == "stream_hourly_counts" else data_dir
    assert_same_table(
        result, run_duckdb_query(reference_dir, getattr(streams_sql, name.upper()))
    )


def test_alert_rules_handle_traffic_gaps_backfill_and_late_rows(spark, tmp_path):
    day = 86_400
    batches = [
        [make_request(1, 6000, 1), make_request(2, 3 * day)],
        [make_request(3, 20 * day)],
        [],
        [make_request(4, day + 7000, 1)],
        [make_request(5, -2 * day)],
        [make_request(6, -5 * day)],
    ]
    job = AlertRules(spark, f"{tmp_path}/out")
    for batch_id, rows in enumerate(batches):
        write_table(tmp_path, "request_log", rows, batch_id)
        feed(job, rows, batch_id)
        expected = run_duckdb_query(tmp_path, streams_sql.STREAM_ALERT_RULES)
        assert_same_table(job.result().toArrow(), expected)
    assert job.alerts.read().filter("withdrawn").count() == 120


def test_rate_limiter_keeps_window_state_and_evicts_expired_entries(spark, tmp_path):
    rows = [
        make_request(i, seconds)
        for i, seconds in enumerate([0, 1, 1, 1, 9, 10, 10, 11, 30])
    ]
    job = RateLimiter(spark, str(tmp_path), Settings(max_requests=2, window_seconds=10))
    for batch_id, batch in enumerate([rows[:3], [], rows[2:6], rows[6:]]):
        feed(job, batch, batch_id)
    expected = brute_force.simulate_rate_limiter(
        [(row[0], "client", row[1]) for row in rows], 2, 10
    )
    assert collect_tuples(job.result().drop("client_key")) == expected
    assert collect_tuples(job.admissions.read(), "request_id") == [(8,)]

    feed(job, [make_request(20, 25), make_request(21, 26)], 4)
    assert collect_tuples(job.result(), "request_id", "allowed")[-2:] == [
        (20, True),
        (21, False),
    ]


def test_client_clock_skew_does_not_affect_other_clients(spark, tmp_path):
    rows = [
        make_request(i, seconds) for i, seconds in enumerate([0, 1, 2, 600, 1200, 1800])
    ]
    future_request = make_request(99, 10**8, client="wrong clock")
    job = RateLimiter(spark, str(tmp_path), Settings(max_requests=2))
    for batch_id, batch in enumerate([rows[:2], [future_request], rows[2:]]):
        feed(job, batch, batch_id)
    expected = brute_force.simulate_rate_limiter(
        [(row[0], "client", row[1]) for row in rows], 2, 60
    )
    assert [allowed for _, allowed, _, _ in expected] == [
        True,
        True,
        False,
        True,
        True,
        True,
    ]
    assert collect_tuples(job.result().drop("client_key")) == [
        *expected,
        (99, True, 1, 0),
    ]


@pytest.mark.parametrize(
    ("idle_batches", "late"), [("true", [3, 5, 7]), ("false", [7])]
)
def test_latency_histogram_counts_each_row_or_records_it_as_late(
    spark, tmp_path, idle_batches, late
):
    session, day = spark.newSession(), 86_400
    session.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", idle_batches)
    batches = [
        [make_request(1, 0), make_request(2, 3 * day)],
        [
            make_request(3, 0),
            make_request(4, 2.5 * day),
            make_request(5, 2 * day),
            make_request(6, 2 * day + 1e-6),
        ],
        [make_request(7, day)],
    ]
    job = LatencyHistogram(session, f"{tmp_path}/out")
    for part, rows in enumerate(batches):
        write_table(tmp_path, "request_log", rows * 2, part)
        result_df = job.catch_up(str(tmp_path))
    assert collect_tuples(job.late_rows.read().distinct(), "request_id") == [
        (request_id,) for request_id in late
    ]
    assert sum(count for (count,) in collect_tuples(result_df, "requests")) == 7 - len(
        late
    )


@pytest.mark.parametrize(
    ("job_type", "column", "expected"),
    [
        (RateLimiter, "allowed", [False, True, True]),
        (LatencyHistogram, "requests", [3]),
    ],
)
@pytest.mark.parametrize(("batch_bytes", "n_batches"), [(1, 2), (0, 1)])
def test_splitting_backlog_into_micro_batches_preserves_result(
    spark, tmp_path, job_type, column, expected, batch_bytes, n_batches
):
    for part, rows in enumerate(
        [[make_request(1, 0), make_request(2, 1)], [make_request(3, 2)]]
    ):
        write_table(tmp_path, "request_log", rows, part)
        os.utime(
            f"{table_path(str(tmp_path), 'request_log')}/part-{part}.parquet",
            (1, 1 + part),
        )
    settings = Settings(max_requests=2, stream_batch_bytes=batch_bytes)
    job = job_type(spark, f"{tmp_path}/out", settings)
    query = job.start(str(tmp_path))
    query.awaitTermination()
    assert (
        sum(progress.numInputRows > 0 for progress in query.recentProgress) == n_batches
    )
    assert (
        sorted(value for (value,) in collect_tuples(job.result(), column)) == expected
    )


def test_micro_batch_is_read_from_source_once(spark, tmp_path):
    start = at("2024-01-01")
    rows = [(start + n * HOUR, "a", "local_csv", start + 9 * HOUR) for n in range(10)]
    job = OnTimeCounts(spark, f"{tmp_path}/out")
    for part in range(2):
        write_table(tmp_path, "alert_events", rows, part)
        query = job.start(str(tmp_path))
        query.awaitTermination()
        assert sum(progress.numInputRows for progress in query.recentProgress) == len(
            rows
        )


def test_drift_monitor_uses_updated_reference(spark, tmp_path):
    start = at("2024-01-01")
    references = DriftReferences(spark, str(tmp_path))
    job = CountDrift(spark, f"{tmp_path}/out", references)
    for batch_id, (mean, expected_alerts) in enumerate(
        [(0.01, [("a", 0.01)]), (9.0, [])]
    ):
        references.save(
            make_df(spark, "drift_references", [("a", start, {"alert_count": mean})])
        )
        event = (start + batch_id * HOUR, "a", "local_csv", start)
        job.process(make_df(spark, "alert_events", [event]), batch_id)
        assert (
            collect_tuples(job.result(), "region", "reference_mean") == expected_alerts
        )


def test_running_query_processes_new_files(spark, tmp_path):
    write_table(tmp_path, "request_log", [make_request(1, 0)])
    job = RequestRate(spark, f"{tmp_path}/out")
    query = job.start(str(tmp_path), every="1 second")
    try:
        query.processAllAvailable()
        write_table(
            tmp_path, "request_log", [make_request(1, 0), make_request(2, 1)], part=1
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_tuples(job.result(), "requests") == [(2,)]
