"""Tests for physical plan properties that affect query scalability."""

import re
from unittest.mock import Mock

import pytest

from tocsin.models import naive
from tocsin.operators import serving
from tocsin.operators.resample import SeriesSet, all_series, regional_counts
from tocsin.plans import challenge
from tocsin.plans.stores import ModelRegistry
from tocsin.queries import forecasting, inference, ingestion, lifecycle, series, service
from tocsin.queries.common import read_archive_events
from tocsin.settings import DEFAULTS


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    def explain(query):
        query(spark, data_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def no_automatic_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize(
    "query",
    [
        series.regional_feature_matrix,
        forecasting.ar1_holdout,
        forecasting.seasonal_ar_holdout,
    ],
)
def test_gap_filled_rows_are_never_shuffled(plan_of, query):
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", plan_of(query))
    assert shuffle_inputs and not any(
        re.search("hour_start|alert_count", columns) for columns in shuffle_inputs
    )


def test_backfill_assigns_model_versions_without_shuffling_features(
    spark, data_dir, plan_of, monkeypatch
):
    materialize_spy = Mock(wraps=serving.materialize_columnar)
    monkeypatch.setattr(serving, "materialize_columnar", materialize_spy)
    inference.forecast_backfill_job(spark, data_dir)
    (versioned_df,) = materialize_spy.call_args.args
    shuffle_inputs = re.findall(r"Exchange\nInput .*", plan_of(lambda *_: versioned_df))
    assert shuffle_inputs and not any(
        "alert_count" in columns for columns in shuffle_inputs
    )


def test_unused_models_are_filtered_before_shuffle(
    plan_of, no_automatic_broadcast, tmp_path
):
    def predict_with_serving_models(spark, data_dir):
        variant = challenge.registered_variant(
            "serving", ModelRegistry(spark, str(tmp_path), data_dir)
        )
        return variant.predict(
            all_series(read_archive_events(spark, data_dir)), DEFAULTS
        )

    plan = plan_of(predict_with_serving_models)
    (shuffle_match,) = re.finditer(r"\) Exchange\nInput .*artifact", plan)
    assert plan.index("Join type: LeftSemi") < shuffle_match.start()
    assert not re.search(r"BroadcastExchange\nInput .*(artifact|model_name)", plan)


def test_overall_models_avoid_regional_scan_and_shuffle(plan_of):
    def score_overall_series(spark, data_dir):
        series_set = SeriesSet.from_counts(
            regional_counts(read_archive_events(spark, data_dir))
        )
        return naive.holdout_scores(series_set.overall)

    plan = plan_of(score_overall_series)
    assert "period" not in plan and "Exchange" not in plan


def test_request_body_is_not_used_as_shuffle_key(plan_of):
    plan = plan_of(inference.scoring_feature_means)
    shuffle_keys = re.findall(r"hashpartitioning\(.*", plan)
    assert any("scoring_id" in key for key in shuffle_keys) and not any(
        "body" in key for key in shuffle_keys
    )


def test_each_model_solver_appears_once_in_plan(plan_of):
    assert plan_of(forecasting.seasonal_ar_holdout).count("_solve_seasonal") == 1
    assert (
        plan_of(forecasting.daily_retrain_backtest).count("solve_with_intercept") == 1
    )


@pytest.mark.parametrize(
    "query", [lifecycle.registry_serving_status, lifecycle.metric_degradation_alerts]
)
def test_registry_queries_prune_trees_column_and_apply_group_limit_before_shuffle(
    plan_of, query
):
    plan = plan_of(query)
    assert not any("trees" in schema for schema in re.findall(r"ReadSchema: .*", plan))
    assert re.search(r"row_number\(\), \d, Partial", plan)


def test_log_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of(service.prediction_counters)
    assert "PushedFilters: [IsNotNull(model_name), IsNotNull(prediction_count)]" in plan
    assert "forwarded_for" not in plan


def test_feed_bodies_are_parsed_once_and_not_shuffled(plan_of):
    plan = plan_of(ingestion.feed_payload_verdicts)
    assert plan.count("parseJson") == 1
    (shuffle_input,) = re.findall(r"\) Exchange\nInput .*", plan)
    assert "body" not in shuffle_input
