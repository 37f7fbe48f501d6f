"""Tests for retraining, monitoring, drift and rollback across runs, including failed runs."""

import json
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import (
    HOUR,
    at,
    collect_dicts,
    make_df,
    read_jsonl_report,
    read_report_text,
    make_series_df,
    collect_tuples,
    write_table,
)
from tocsin import cli
from tocsin.operators import degradation, drift, registry
from tocsin.operators.features import feature_matrix, feature_names
from tocsin.operators.validation import ValidationError
from tocsin.plans import monitor
from tocsin.plans.retrain import retrain
from tocsin.plans.stores import DriftReferences, ModelRegistry
from tocsin.settings import Settings
from tocsin.sinks.tables import read_published

TEN_AM = at("2024-01-05 10:00")


def version(model_name, model_version, mae, rmse=1.0, loads=True):
    return {
        "model_name": model_name,
        "model_version": model_version,
        "metrics": {"mae": mae, "rmse": rmse, "mape": 1.0},
        "feature_columns": ["hour"],
        "artifact": {"base_score": 1.0, "trees": [[{"leaf": 0.0}]]} if loads else None,
    }


def write_alerts(path, max_per_hour):
    """Write five days of alerts to a local CSV, with up to ``max_per_hour`` alerts per hour."""
    rng = random.Random(1)
    timestamps = [
        datetime(2024, 6, 1) + timedelta(hours=hour, seconds=second)
        for hour in range(120)
        for second in range(rng.randint(1, max_per_hour))
    ]
    lines = [f"{timestamp},{rng.choice('ab')}" for timestamp in timestamps]
    path.write_text("\n".join(["timestamp,region", *lines, lines[0], ",a"]))
    return str(path)


def test_retrain_compares_versions_and_keeps_serving_version_on_failure(
    spark, tmp_path, monkeypatch
):
    output_dir = tmp_path / "out"
    models = ModelRegistry(spark, str(output_dir))
    references = DriftReferences(spark, str(output_dir))

    def run_retrain(max_per_hour):
        source = "local_csv", write_alerts(
            tmp_path / f"{max_per_hour}.csv", max_per_hour
        )
        summary_df = retrain(
            spark, *source, models, references, str(output_dir), Settings(n_trees=10)
        )
        return collect_dicts(summary_df)[0]

    first_run = run_retrain(3)
    assert first_run["drift_alerts"] == 0
    assert {
        first_run[name] for name in ("previous_version", "mae_degraded", "winner")
    } == {None}
    validation_report = json.loads(read_report_text(spark, output_dir / "validation"))
    assert (validation_report["repeated_rows"], validation_report["rejected_rows"]) == (
        1,
        {"empty_timestamp": 1},
    )

    second_run = run_retrain(30)
    assert (
        second_run["model_version"]
        > second_run["previous_version"]
        == first_run["model_version"]
    )
    assert second_run["drift_alerts"] == 1
    assert second_run["mae_degraded"] and second_run["winner"] == "previous"
    assert monitor.metrics_history(spark, str(output_dir)).read().count() == 2
    assert (
        read_jsonl_report(spark, output_dir / "monitoring_alerts")[0]["alerts"][0][
            "metric"
        ]
        == "mae"
    )
    (comparison,) = read_jsonl_report(spark, output_dir / "ab_evaluation")
    assert comparison["winner"] == f"boosted_global@{first_run['model_version']}"

    monkeypatch.setattr(models, "promote", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        run_retrain(5)
    assert collect_tuples(models.serving(), "model_version") == [
        (second_run["model_version"],)
    ]


def test_failed_verification_writes_no_metrics_history(spark, tmp_path, monkeypatch):
    output_dir = f"{tmp_path}/out"
    models = ModelRegistry(spark, output_dir)
    references = DriftReferences(spark, output_dir)
    register = models.register
    corrupt_artifact = F.col("artifact").withField("base_score", F.lit(99.0))
    monkeypatch.setattr(
        models,
        "register",
        lambda df: register(df.withColumn("artifact", corrupt_artifact)),
    )
    source = "local_csv", write_alerts(tmp_path / "in.csv", 3)
    with pytest.raises(ValidationError, match="Reloaded"):
        retrain(spark, *source, models, references, output_dir, Settings(n_trees=10))
    assert monitor.metrics_history(spark, output_dir).read().isEmpty()


def test_run_info_with_duplicate_keys_parses_in_new_session(spark):
    row = {**version("m", "1", 1.0), "run_info": '{"tuned":true,"a":1,"a":2}'}
    versions_df = registry.list_versions(
        make_df(spark.newSession(), "model_versions", [row])
    )
    assert collect_tuples(versions_df, "tuned") == [(True,)]


def test_new_version_sorts_after_future_dated_version(spark, tmp_path):
    future_version = "29990101T000000Z"
    write_table(tmp_path, "model_versions", [version("m", future_version, 1.0)])
    write_table(
        tmp_path,
        "model_promotions",
        [(7, "m", future_version, at("2999-01-01"), "manual")],
    )
    models = ModelRegistry(spark, f"{tmp_path}/out", str(tmp_path))
    new_version = models.register(models.versions().select("*", "metrics.*"))
    assert (
        collect_tuples(models.serving(), "model_version")
        == [(new_version,)]
        == [("29990101T000001.000000Z",)]
    )


def test_rollback_is_idempotent_and_requires_better_loadable_version(spark, tmp_path):
    versions = [version("worse", str(n), 2.0**n, loads=n != 3) for n in range(1, 5)]
    versions += [version("mixed", "1", 1.0), version("mixed", "4", 1.0, rmse=9.0)]
    model_names = ["worse", "mixed", "lost"]
    promotions = [
        (i, name, "4", TEN_AM, "retrain") for i, name in enumerate(model_names)
    ]
    write_table(tmp_path, "model_versions", versions)
    write_table(tmp_path, "model_promotions", promotions)
    models = ModelRegistry(spark, f"{tmp_path}/out", str(tmp_path))
    for _ in range(2):
        assert collect_tuples(monitor.roll_back(models)) == [
            ("lost", "4", None, False, "4"),
            ("mixed", "4", "1", False, "4"),
            ("worse", "4", "2", True, "2"),
        ]
        assert collect_tuples(models.serving(), *registry.VERSION_KEY) == [
            ("mixed", "4"),
            ("worse", "2"),
        ]
        assert models.promotions().count() == 4

    promote_args = [
        "promote",
        "--registry",
        f"{tmp_path}/out",
        "--data",
        str(tmp_path),
        "worse",
    ]
    assert [
        cli.main([*promote_args, model_version], spark)
        for model_version in ("1", "3", "9")
    ] == [0, 1, 1]
    assert ("worse", "1") in collect_tuples(models.serving(), *registry.VERSION_KEY)


def test_compare_versions_supports_each_metric_and_rejects_invalid_input(spark):
    rows = [
        version("m", "1", 0.0, 4.0),
        version("m", "2", 9.0),
        version("m", "3", 0.5, 3.0),
    ]
    versions_df = make_df(spark, "model_versions", rows)
    expected = {
        "mae": ("m@1", -0.5, -0.5),
        "rmse": ("m@3", 1, 0.25),
        "mape": ("tie", 0, 0),
    }
    for metric, outcome in expected.items():
        comparison_df = degradation.compare_versions(versions_df, "m", "3", "1", metric)
        assert collect_tuples(comparison_df, "winner", "delta", "relative_delta") == [
            outcome
        ]
    with pytest.raises(ValidationError, match="no metrics"):
        degradation.compare_versions(versions_df, "m", "3", "4")
    with pytest.raises(ValueError, match="primary metric"):
        degradation.compare_versions(versions_df, "m", "3", "1", "r2")


def test_metrics_history_preserves_entries_without_duplicates(spark, tmp_path):
    tuned_version = {
        **version("m", "2", None),
        "metrics": {"mae": 0.1, "best_mae": 1.25},
    }
    rows = [
        version("m", "1", 1.0),
        tuned_version,
        version("m", "3", None),
        version("m", "4", 1.0, 1.0),
    ]
    initial_entries = collect_dicts(
        monitor.monitor_registry(
            make_df(spark, "model_versions", rows[:2]), str(tmp_path)
        )
    )
    history_df = monitor.monitor_registry(
        make_df(spark, "model_versions", rows), str(tmp_path)
    )
    assert all(entry in collect_dicts(history_df) for entry in initial_entries)
    alert_suffix = "degraded: 1.0000 -> 1.2500 (+25.0%)"
    assert collect_tuples(
        history_df, "model_version", "previous_version", "alerts"
    ) == [
        ("1", None, []),
        ("2", "1", [f"MAE {alert_suffix}", f"RMSE {alert_suffix}"]),
        ("4", "2", ["MAPE degraded: 0.0000 -> 1.0000 (+100.0%)"]),
    ]

    malformed_df = history_df.withColumn("model_name", F.lit(None))
    monitor.metrics_history(spark, str(tmp_path)).write(malformed_df)
    with pytest.raises(ValidationError, match="malformed"):
        monitor.monitor_registry(make_df(spark, "model_versions", rows), str(tmp_path))


def test_late_arriving_promotions_are_merged_into_pointer_history(spark, tmp_path):
    rng = random.Random(2)
    rows = [
        (
            i,
            rng.choice("ab"),
            str(rng.randrange(9)),
            TEN_AM + rng.randrange(9) * HOUR / 2,
            "manual",
        )
        for i in range(30)
    ]
    audit = monitor.PointerAudit(spark, str(tmp_path))
    for batch in (rows[20:], rows[:5], rows):
        history_df = audit.merge(make_df(spark, "model_promotions", batch))
    promotions_df = make_df(spark, "model_promotions", rows)
    assert collect_tuples(history_df) == collect_tuples(
        registry.pointer_intervals(promotions_df)
    )
    current_ids = collect_tuples(audit.current.read(), "promotion_id")
    assert current_ids == collect_tuples(
        registry.latest_promotions(promotions_df), "promotion_id"
    )


def test_drift_seeds_only_missing_and_empty_references(spark, tmp_path):
    reference_rows = [
        ("emptied", TEN_AM, {"alert_count": 1.0}),
        ("emptied", at("2999-01-01"), {}),
        ("risen", TEN_AM, {"alert_count": 0.0}),
        ("at_threshold", TEN_AM, {"alert_count": 4.0}),
        ("fallen", TEN_AM, {"alert_count": 99.0}),
    ]
    write_table(tmp_path, "drift_references", reference_rows)
    references = DriftReferences(spark, f"{tmp_path}/out", str(tmp_path))
    series_names = ["at_threshold", "emptied", "fallen", "new", "risen"]
    features_df = feature_matrix(
        make_series_df(spark, **dict.fromkeys(series_names, [5] * 30))
    )
    for expected_outcome in ("seeded", "ok"):
        outcomes_df = monitor.check_drift(
            features_df, references, f"{tmp_path}/out", per_series=True
        )
        count_outcomes = collect_tuples(
            outcomes_df.filter("feature = 'alert_count'"), "series_name", "outcome"
        )
        assert count_outcomes == list(
            zip(series_names, ["ok", expected_outcome, "ok", expected_outcome, "alert"])
        )
        assert outcomes_df.filter("outcome = 'skipped'").count() == 9
        assert references.read().count() == 7

    monitor.check_drift(features_df.limit(0), references, f"{tmp_path}/out")
    report = json.loads(read_report_text(spark, tmp_path / "out" / "drift_alerts"))
    assert (report["alert_count"], report["alerts"]) == (0, [])


def test_feature_means_ignore_non_numeric_values(spark):
    rows = [("a", 1.0, "n/a", "2"), ("a", float("nan"), None, "x"), ("a", 3.0, "", "4")]
    schema = "series_name STRING, alert_count DOUBLE, hour STRING, day_of_week STRING"
    means_df = drift.feature_means(make_df(spark, schema, rows))
    assert collect_tuples(means_df) == [
        ("a", "alert_count", 2),
        ("a", "day_of_week", 3),
    ]


def test_analyze_command_writes_all_outputs_and_fails_on_empty_input(
    spark, tmp_path, capsys
):
    (tmp_path / "settings.toml").write_text(
        "lags = [1, 2]\nseason = 12\ntuning_trials = 2"
    )
    options = [
        "--output",
        f"{tmp_path}/out",
        "--tuning",
        "--settings",
        f"{tmp_path}/settings.toml",
    ]
    alerts_path = write_alerts(tmp_path / "in.csv", 3)
    assert cli.main(["analyze", "--input", alerts_path, *options], spark) == 0
    assert {path.name for path in (tmp_path / "out").iterdir()} == {
        *("hourly_counts", "features", "regional_counts", "quarantine", "validation"),
        *("baseline_metrics", "evaluation_summary", "skipped", "tuning_results"),
    }
    header = read_report_text(spark, tmp_path / "out" / "features").splitlines()[0]
    assert header.startswith("timestamp,") and header.endswith(",alert_count_lag_2")

    (tmp_path / "empty.csv").write_text("timestamp,region\n")
    assert (
        cli.main(["analyze", "--input", f"{tmp_path}/empty.csv", *options], spark) == 1
    )
    assert "no usable alert" in capsys.readouterr().err


def test_cli_runs_end_to_end_from_ingestion_to_scoring(spark, tmp_path):
    input_args = ["--input", write_alerts(tmp_path / "in.csv", 3)]
    registry_args = ["--registry", f"{tmp_path}/registry"]
    body = json.dumps({"features": dict.fromkeys(feature_names(), 1)})
    write_table(tmp_path, "scoring_requests", [(1, at("2999-01-01"), False, body)])
    for table_name in ("model_versions", "model_promotions"):
        write_table(tmp_path, table_name, [])
    for command in (
        ["merge", *input_args],
        ["prepare", *input_args],
        ["retrain", *input_args, *registry_args],
        ["monitor", *registry_args],
        [
            "challenge",
            *input_args,
            *registry_args,
            "trees",
            "boosted_global",
            "--metric",
            "rmse",
        ],
        ["backfill", *input_args, *registry_args],
        ["drift", *registry_args, f"{tmp_path}/prepare/features"],
        ["stream", "scoring", *registry_args, "--data", str(tmp_path)],
        ["score", *registry_args, f"{tmp_path}/scoring_requests.parquet"],
        ["query", "scoring_feature_means", "--data", str(tmp_path)],
    ):
        assert cli.main([*command, "--output", f"{tmp_path}/{command[0]}"], spark) == 0
    assert cli.main(["rollback", *registry_args], spark) == cli.main(["list"]) == 0
    (forecast,) = collect_dicts(read_published(spark, f"{tmp_path}/score/predictions"))
    assert 0 < forecast["prediction"] < 4
    comparison, *_ = read_jsonl_report(spark, tmp_path / "challenge" / "ab_evaluation")
    assert (comparison["label_b"], comparison["primary_metric"]) == (
        "boosted_global",
        "rmse",
    )
    assert read_published(spark, f"{tmp_path}/query/result").count() == 5
    same_version_args = ["boosted_global", *[forecast["model_version"]] * 2]
    assert cli.main(["compare", *registry_args, *same_version_args], spark) == 0
