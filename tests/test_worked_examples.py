"""Query tests on small synthetic datasets with hand-computed expected results."""

import json
from datetime import timedelta

import pytest
from pytest import approx

from tests.support import (
    HOUR,
    at,
    read_jsonl_report,
    make_series_df,
    collect_tuples,
    write_table,
)
from tocsin import cli
from tocsin.plans import challenge
from tocsin.plans.stores import ModelRegistry
from tocsin.queries import data_drift, inference, lifecycle, service
from tocsin.settings import Settings
from tocsin.sinks.tables import read_published

# Midnight in Kyiv at the start of a Monday.
MONDAY = at("2024-01-07 22:00")
MODEL = "boosted_global"


def make_constant_model(version, prediction):
    return {
        "model_name": MODEL,
        "model_version": version,
        "metrics": {"best_mae": prediction},
        "feature_columns": ["hour"],
        "run_info": "{}",
        "artifact": {"base_score": prediction, "trees": [[{"leaf": 0.0}]]},
    }


def make_request(
    request_id,
    offset_hours,
    status=200,
    duration=0.1,
    predictions=None,
    path="/v1/predict",
):
    timestamp = MONDAY + offset_hours * HOUR
    model_name = MODEL if predictions else None
    return (
        request_id,
        timestamp,
        "POST",
        path,
        status,
        duration,
        None,
        "client",
        model_name,
        predictions,
    )


@pytest.fixture
def folder(tmp_path):
    """Create a data directory with alerts, model versions, promotions and drift references.

    Version 1 predicts 1 and is promoted on Monday; version 2 predicts 4 and follows two hours later.
    Region ``a`` has one alert per hour on Sunday, and two in each of Monday's first ten hours.
    """
    timestamps = [
        MONDAY + hours * HOUR for hours in [*range(-24, 0), *(n / 2 for n in range(20))]
    ]
    write_table(
        tmp_path, "alert_events", [(ts, "a", "local_csv", ts) for ts in timestamps * 2]
    )
    write_table(
        tmp_path,
        "model_versions",
        [make_constant_model("1", 1.0), make_constant_model("2", 4.0)],
    )
    promotions = [
        (1, MODEL, "1", MONDAY, "retrain"),
        (2, MODEL, "2", MONDAY + 2 * HOUR, "manual"),
    ]
    write_table(tmp_path, "model_promotions", promotions)
    references = [
        ("a", MONDAY, {"alert_count": 1.0}),
        ("a", MONDAY + HOUR, {"alert_count": 8.0}),
    ]
    write_table(tmp_path, "drift_references", references)
    return tmp_path


def test_version_traffic(spark, folder):
    requests = [
        make_request(1, -1, predictions=1),
        make_request(2, 0, 200, 0.5, 2),
        make_request(3, 1, 200, 1.5, 3),
    ]
    write_table(
        folder,
        "request_log",
        [*requests, *requests, make_request(4, 2, predictions=7), make_request(5, 2)],
    )
    result_df = service.version_traffic(spark, str(folder))
    assert collect_tuples(
        result_df, "model_version", "requests", "predictions", "mean_duration_s"
    ) == [
        ("1", 2, 5, 1.0),
        ("2", 1, 7, 0.1),
        ("unknown", 1, 1, 0.1),
    ]


def test_served_forecast_accuracy(spark, folder):
    items = [
        {"region": region, "features": {"hour": 0}} for region in ("a", "quiet", None)
    ]
    body = json.dumps({"items": items})
    write_table(
        folder, "scoring_requests", [(n, MONDAY + n * HOUR, True, body) for n in (1, 3)]
    )
    rows = collect_tuples(inference.served_forecast_accuracy(spark, str(folder)))
    # The actuals are 2 and 0, so the errors are 1 and 1 for version 1, and 2 and 4 for version 2.
    assert rows == [(MODEL, "1", 2, 1, 1, 75), (MODEL, "2", 2, 3, approx(10**0.5), 250)]


def test_weekly_drift_timeline(spark, folder):
    result_df = data_drift.weekly_drift_timeline(spark, str(folder))
    assert [row[2:] for row in collect_tuples(result_df)] == [
        (24, 1, None, None, None),
        (10, 2, 1, 1, True),
    ]


def test_what_if_drift(spark, folder):
    assert collect_tuples(data_drift.what_if_drift(spark, str(folder))) == [
        ("*", 2, 10, 2, 4, True),
        ("a", 2, 10, 8, 0.25, False),
    ]


def test_holdout_ab_comparison(spark, folder):
    result_df = lifecycle.holdout_ab_comparison(spark, str(folder))
    assert collect_tuples(result_df) == [(MODEL, "2", "1", 2, 1, "model_b", -1, -1)]


def test_challenge_compares_two_models_on_holdout(spark, folder):
    output_dir = f"{folder}/out"
    registry = ModelRegistry(spark, output_dir, str(folder))
    variants = challenge.registered_variant(
        "old", registry, MODEL, "1"
    ), challenge.fresh_trees("trees")
    # Trained on a constant 3, the trees have errors of 2 and 3; the old model's are 0 and 5.
    series_df = make_series_df(spark, a=[3] * 32 + [1, 6], short=[1] * 26)
    comparison_df = challenge.challenge(
        series_df, *variants, output_dir, ["mae", "rmse"]
    )
    assert collect_tuples(
        comparison_df, "series_name", "primary_metric", "value_a", "value_b", "winner"
    ) == [
        ("a", "mae", 2.5, 2.5, "tie"),
        ("a", "rmse", approx(12.5**0.5), approx(6.5**0.5), "trees"),
    ]
    entry, _ = read_jsonl_report(spark, f"{output_dir}/ab_evaluation")
    assert (entry["evaluation_type"], entry["label_a"]) == ("holdout_ab", "old")
    assert entry["metrics_b"] == approx({"mae": 2.5, "rmse": 6.5**0.5, "mape": 125})
    with pytest.raises(ValueError, match="primary metric"):
        challenge.challenge(series_df, *variants, output_dir, ["r2"])


def test_serving_model_metadata(spark, folder):
    result_df = lifecycle.serving_model_metadata(spark, str(folder))
    assert collect_tuples(result_df) == [
        (MODEL, "2", MONDAY + 2 * HOUR, "manual", ["hour"], 4, 4, 0, "{}")
    ]


def test_rate_limit_audit(spark, folder):
    statuses = [429, 200, 401, 200, 200, 429]
    write_table(
        folder,
        "request_log",
        [make_request(n, 0, status) for n, status in enumerate(statuses)],
    )
    result_df = service.rate_limit_audit(spark, str(folder), Settings(max_requests=2))
    assert collect_tuples(result_df) == [(MONDAY, 5, 2, 3, 2, 1)]


def test_request_rates_cover_twenty_year_log(spark, folder):
    hours = timedelta(days=7305) // HOUR
    write_table(
        folder, "request_log", [make_request(1, -hours, 500), make_request(2, 0)]
    )
    rates_df = service.request_rate_by_status(spark, str(folder))
    totals_df = rates_df.selectExpr(
        "count(*)", "count(DISTINCT window_start)", "sum(requests)"
    )
    assert collect_tuples(totals_df) == [(2 * (12 * hours + 1), 12 * hours + 1, 2)]


def test_release_command_fails_only_if_latest_release_fails(spark, folder, capsys):
    requests = [
        make_request(1, 1, 503, path="/health"),
        make_request(2, 2, duration=0.75),
        make_request(3, 2),
    ]
    write_table(
        folder,
        "request_log",
        [*requests, *requests, make_request(4, 2, 500, path="/other")],
    )
    write_table(
        folder, "model_promotions", [(0, MODEL, "lost", MONDAY, "manual")], part=1
    )
    output_dir = f"{folder}/out"
    command = ["release", f"{folder}/request_log.parquet", "--data", str(folder)]
    command += ["--registry", output_dir, "--output", output_dir]

    assert cli.main(command, spark) == 1
    assert "p95 latency 0.750s exceeds SLO 0.500s" in capsys.readouterr().err
    assert cli.main([*command, "--slo-p95-seconds", "0.75"], spark) == 0
    verdicts_df = read_published(spark, f"{output_dir}/release_verdicts")
    assert collect_tuples(
        verdicts_df, "promotion_id", "requests", "verdict", "messages"
    ) == [
        (0, 0, "failed", ["version lost does not load"]),
        (1, 0, "failed", ["failed health checks: 1"]),
        (2, 2, "passed", []),
    ]


def test_named_query_uses_cli_settings(spark, folder):
    write_table(folder, "request_log", [make_request(1, 0, duration=0.75)])
    (folder / "settings.toml").write_text("slo_p95_seconds = 1.0")
    command = [
        "query",
        "slo_report",
        "--data",
        str(folder),
        "--output",
        f"{folder}/out",
    ]
    for options, expected_passed in [
        ([], False),
        (["--settings", f"{folder}/settings.toml"], True),
    ]:
        assert cli.main([*command, *options], spark) == 0
        assert collect_tuples(
            read_published(spark, f"{folder}/out/result"), "passed"
        ) == [(expected_passed,)]
