"""Tests for client traffic, alert rules and rate limiting, using synthetic request logs."""

import random
from datetime import timedelta

import pytest

from tests import brute_force
from tests.support import (
    assert_same_table,
    at,
    make_df,
    run_duckdb_query,
    collect_tuples,
    write_table,
)
from tocsin.operators import admission, rate_limit, traffic
from tocsin.queries import service, service_sql
from tocsin.settings import Settings

REQUESTS_SCHEMA = "request_id BIGINT, client_key STRING, requested_at TIMESTAMP"


def make_bursty_requests(seed):
    """Generate bursty requests with many tied timestamps.

    One client is continuously active and the others are intermittent.
    """
    rng = random.Random(seed)
    offsets_by_client = {
        "steady": [rng.randrange(160) / 2 for _ in range(70)]
        + [20 + rng.randrange(80) / 4 for _ in range(150)],
        "instant": [7.0] * 60 + [17.0] * 3,
        "": [rng.randrange(300) for _ in range(70)],
        "calm": [0, 10, 20, 30, 40, 50],
    }
    start = at("1969-12-31 23:59")
    requests = [
        (c, start + timedelta(seconds=s))
        for c in offsets_by_client
        for s in offsets_by_client[c]
    ]
    rng.shuffle(requests)
    return [(request_id, *request) for request_id, request in enumerate(requests)]


@pytest.fixture(params=["whole runs", "legs", "thinned legs"])
def replay_in(request, monkeypatch):
    """Lower the replay thresholds so that small inputs exercise each code path."""
    if request.param != "whole runs":
        monkeypatch.setattr(admission, "ROWS_PER_LEG", 70)
    if request.param == "thinned legs":
        monkeypatch.setattr(admission, "DRIFT_MARGIN", 1)


@pytest.mark.parametrize("seed", [1, 2])
def test_decisions_match_sequential_limiter(spark, huge_data, replay_in, seed):
    requests = make_bursty_requests(seed)
    settings = Settings(max_requests=4, window_seconds=10)
    decisions_df = rate_limit.apply_rate_limit(
        make_df(spark, REQUESTS_SCHEMA, requests), settings
    )
    expected = brute_force.simulate_rate_limiter(requests, 4, 10)
    assert collect_tuples(decisions_df.drop("client_key", "requested_at")) == expected


def test_decisions_are_exact_under_sustained_variable_load(spark, monkeypatch):
    monkeypatch.setattr(admission, "DRIFT_MARGIN", 6)
    rng = random.Random(6)
    offsets = [
        10 * (bucket + rng.random())
        for bucket in range(40)
        for _ in range(rng.choice([2, 100, 100, 300]))
    ]
    requests = [
        (i, "a", at("2024-01-01") + timedelta(seconds=s)) for i, s in enumerate(offsets)
    ]
    settings = Settings(max_requests=3, window_seconds=10)
    decisions_df = rate_limit.apply_rate_limit(
        make_df(spark, REQUESTS_SCHEMA, requests), settings
    )
    expected = brute_force.simulate_rate_limiter(requests, 3, 10)
    assert collect_tuples(decisions_df.drop("client_key", "requested_at")) == expected


@pytest.mark.parametrize("limits", [(1, 5, 1000), (1, 2, 4)])
def test_simulate_limits_applies_each_limit_independently(spark, replay_in, limits):
    requests, expected = make_bursty_requests(4), []
    for limit in limits:
        denied_ids = [
            i
            for i, allowed, *_ in brute_force.simulate_rate_limiter(requests, limit, 10)
            if not allowed
        ]
        expected.append(
            (
                limit,
                len(requests),
                len(denied_ids),
                len({requests[i][1] for i in denied_ids}),
            )
        )
    simulation_df = rate_limit.simulate_limits(
        make_df(spark, REQUESTS_SCHEMA, requests), limits, 10
    )
    assert collect_tuples(simulation_df) == expected


@pytest.mark.parametrize("rows_per_task", [10_000, 10])
def test_trailing_counts_include_ties_and_exclude_expired_requests(
    spark, huge_data, rows_per_task
):
    requests = make_bursty_requests(5)
    window = timedelta(seconds=10)
    counts_df = rate_limit.count_trailing_attempts(
        make_df(spark, REQUESTS_SCHEMA, requests), 10, rows_per_task
    )
    assert collect_tuples(counts_df) == [
        (
            i,
            client,
            sum(c == client and time - window < t <= time for _, c, t in requests),
        )
        for i, client, time in requests
    ]


def test_client_keys(spark):
    cases = [
        (" \tt.example\t , b", "peer", "t.example"),
        (" , b", "peer", ""),
        ("", "peer", "peer"),
        (None, "", "unknown"),
        (None, None, "unknown"),
    ]
    log_df = make_df(
        spark, "forwarded_for STRING, client_host STRING, expected STRING", cases
    )
    assert all(
        key == expected
        for key, expected in collect_tuples(log_df, traffic.client_key(), "expected")
    )


def test_finds_heavy_clients_when_cardinality_exceeds_sketch_capacity(spark):
    log_df = spark.range(400_000).selectExpr(
        "id AS request_id",
        "CASE WHEN id % 3 = 0 THEN ',' WHEN id % 120 = 1 THEN 'heavy' "
        "WHEN id % 420 = 2 THEN 'light' ELSE string(id) END AS forwarded_for",
        "string(NULL) AS client_host",
    )
    assert collect_tuples(traffic.estimate_heavy_clients(log_df)) == [
        ("", pytest.approx(133_334, abs=400)),
        ("heavy", pytest.approx(3334, abs=400)),
    ]


@pytest.mark.parametrize(
    "name", ["service_dashboard", "service_alert_episodes", "slo_report"]
)
def test_reports_handle_incident_across_midnight_and_day_without_traffic(
    spark, tmp_path, name
):
    def make_request(minute, second, status, duration, predictions=None):
        requested_at = at("2024-01-01 23:50") + timedelta(
            minutes=minute, seconds=second
        )
        request_id = minute * 100 + second
        return (
            request_id,
            requested_at,
            "GET",
            "/",
            status,
            duration,
            None,
            None,
            "m",
            predictions,
        )

    durations = [0.0, 0.005, 1.0, 1.0001, 10.0, 99.0]
    rows = [
        make_request(m, n, [429, 401][n % 2], durations[n])
        for m in range(25)
        for n in range(6)
    ]
    write_table(
        tmp_path, "request_log", [*rows, *rows[:9], make_request(3000, 0, 200, 0.1, 1)]
    )
    expected = run_duckdb_query(tmp_path, getattr(service_sql, name.upper()))
    assert expected.num_rows >= 3
    assert_same_table(getattr(service, name)(spark, tmp_path).toArrow(), expected)
