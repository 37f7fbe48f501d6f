"""Tests for scoring forecast requests with stored models. Malformed bodies are synthetic."""

import json
import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import HOUR, at, make_df, collect_tuples
from tocsin.functions.prediction import predict
from tocsin.models import bulk
from tocsin.operators import joins, scoring
from tocsin.operators.validation import ValidationError
from tocsin.plans.score import backfill_forecasts, score_requests
from tocsin.settings import Settings
from tocsin.sinks.tables import read_published
from tocsin.sources.forecast_requests import parse_requests

TEN_AM = at("2024-01-05 10:00")


def make_skewed_tree(depth, base_score=0.0):
    """Build a model artifact with a skewed tree that returns ``min(floor(hour), depth)``.

    Nodes after the root are stored bottom-up.
    """
    tree = [{"leaf": float(depth)}]
    for level in reversed(range(depth)):
        split = {"feature": "hour", "threshold": level + 1.0}
        tree += [
            {"leaf": float(level)},
            {**split, "lt_node": len(tree) + 1, "ge_node": len(tree)},
        ]
    return {
        "base_score": base_score,
        "trees": [[tree[-1], *tree[:-1]], [{"leaf": 0.5}]],
    }


def version(model_version, artifact, feature_columns=("hour", "is_weekend")):
    model = {"model_name": "boosted_global", "feature_columns": feature_columns}
    return {**model, "model_version": model_version, "artifact": artifact}


@pytest.fixture
def registry(spark):
    versions = [
        version("1", make_skewed_tree(3)),
        version("2", make_skewed_tree(3, 100)),
        version("3", None),
    ]
    promotion_specs = [
        (9, "1", 0),
        (5, "2", 1),
        (4, "1", 1),
        (1, "3", 2),
        (2, "mistyped", 3),
    ]
    promotions = [
        (i, "boosted_global", name, TEN_AM + h * HOUR, "manual")
        for i, name, h in promotion_specs
    ]
    return make_df(spark, "model_versions", versions), make_df(
        spark, "model_promotions", promotions
    )


def test_validate_requests_assigns_verdicts(spark, registry):
    valid_features = {"hour": "2", "is_weekend": 0, "extra": 1.5}
    cases = [
        (
            False,
            {"features": valid_features, "model_name": "", "region": 5, "items": 5},
            "ok",
        ),
        (
            True,
            {
                "items": [{"features": valid_features, "region": None}],
                "model_name": None,
            },
            "ok",
        ),
        (False, {"features": {}}, "missing_features"),
        (
            True,
            {"items": [{"features": valid_features}, {"features": {"HOUR": 1}}]},
            "missing_features",
        ),
        (False, {"features": {}, "model_name": "Boosted_global"}, "model_not_found"),
        *(
            (False, {"features": {**valid_features, "x": x}}, "malformed")
            for x in (None, True, [1], "NaN")
        ),
        *(
            (True, {"items": items}, "malformed")
            for items in ([], {}, [None], [[]], [{}])
        ),
        (True, {"items": [{"features": valid_features, "region": 5}]}, "malformed"),
        (False, {"features": valid_features, "model_name": 5}, "malformed"),
        (True, {"features": valid_features}, "malformed"),
        (False, [{"features": valid_features}], "malformed"),
    ]
    rows = [
        (i, TEN_AM, is_batch, json.dumps(body))
        for i, (is_batch, body, _) in enumerate(cases)
    ]
    parsed_df = parse_requests(make_df(spark, "scoring_requests", rows * 2))
    validated_df = scoring.validate_requests(parsed_df, *registry)
    assert collect_tuples(validated_df, "scoring_id", "verdict") == [
        (i, case[2]) for i, case in enumerate(cases)
    ]
    missing_df = scoring.missing_features(validated_df)
    assert collect_tuples(missing_df, "scoring_id", "item_no", "missing_features") == [
        (2, 0, ["hour", "is_weekend"]),
        (3, 1, ["hour", "is_weekend"]),
    ]


def test_scoring_uses_model_version_active_at_request_time(spark, registry, tmp_path):
    items = [{"region": "a", "features": {"hour": 1, "is_weekend": 0}}]
    items += [{"features": {"hour": 0.99, "is_weekend": 0}}]
    rows = [
        (h, TEN_AM + h * HOUR, True, json.dumps({"items": items})) for h in range(-1, 4)
    ]
    predictions_df = score_requests(
        make_df(spark, "scoring_requests", rows), *registry, str(tmp_path)
    )
    assert collect_tuples(predictions_df.drop("model_name")) == [
        (0, 0, "a", "1", 1.5),
        (0, 1, None, "1", 0.5),
        (1, 0, "a", "2", 101.5),
        (1, 1, None, "2", 100.5),
    ]
    rejected_df = read_published(spark, f"{tmp_path}/rejected")
    assert collect_tuples(rejected_df, "scoring_id", "status_code") == [
        (-1, 404),
        (2, 404),
        (3, 404),
    ]


def test_backfill_uses_model_version_active_at_each_hour(spark, registry, tmp_path):
    versions_df, promotions_df = registry
    promotion_after_hour = [
        (
            20,
            "boosted_global",
            "1",
            TEN_AM + 4 * HOUR + timedelta(microseconds=1),
            "manual",
        )
    ]
    promotions_df = promotions_df.union(
        make_df(spark, "model_promotions", promotion_after_hour)
    )
    schema = "series_name STRING, hour_start TIMESTAMP, alert_count LONG, hour INT, is_weekend INT"
    rows = [
        (name, TEN_AM + h * HOUR, h, 2, 0)
        for name in ("*", "no model")
        for h in range(-1, 6)
    ]
    features_df = make_df(spark, schema, rows)
    forecasts_df = backfill_forecasts(
        features_df, versions_df, promotions_df, str(tmp_path)
    )
    assert collect_tuples(
        forecasts_df, "alert_count", "model_version", "prediction"
    ) == [
        (0, "1", 2.5),
        (1, "2", 102.5),
        (2, "3", None),
        (3, "mistyped", None),
        (4, "mistyped", None),
        (5, "1", 2.5),
    ]
    with pytest.raises(ValidationError, match="is_weekend"):
        backfill_forecasts(
            features_df.drop("is_weekend"), versions_df, promotions_df, str(tmp_path)
        )


def test_backfill_handles_nulls_duplicates_and_shared_model(spark, tmp_path):
    version_row = {
        **version("1", make_skewed_tree(3), ["hour"]),
        "model_name": "boosted_a",
    }
    promotions = [
        (1, "boosted_a", "1", None),
        (2, "boosted_a", None, TEN_AM + HOUR),
        (3, None, "1", TEN_AM),
        (4, "another_b", "1", TEN_AM),
        (5, "boosted_*", "1", TEN_AM),
    ]
    timestamps = {0: None, 1: TEN_AM, 2: TEN_AM, 3: TEN_AM + HOUR}
    rows = [
        (name, time, n, 2)
        for name in ("*", "a", "b", None)
        for n, time in timestamps.items()
    ]
    forecasts_df = backfill_forecasts(
        make_df(
            spark,
            "series_name STRING, hour_start TIMESTAMP, alert_count LONG, hour INT",
            rows,
        ),
        make_df(spark, "model_versions", [version_row] * 2),
        make_df(spark, "model_promotions", promotions * 2),
        str(tmp_path),
        Settings(production_model="boosted_a"),
    )
    expected_forecasts = [(0, "1", 2.5), (1, "1", 2.5), (2, "1", 2.5), (3, None, None)]
    assert collect_tuples(
        forecasts_df, "series_name", "alert_count", "model_version", "prediction"
    ) == [(name, *forecast) for name in "*a" for forecast in expected_forecasts]


def test_sharded_and_inline_predictions_match_brute_force(spark):
    linear = {
        "base_score": 1.0,
        "trees": [],
        "slopes": [{"feature": "hour", "slope": -2.0}],
    }
    artifacts = {
        "deep": make_skewed_tree(30),
        "flat": make_skewed_tree(0),
        "linear": linear,
    }
    rng = random.Random(1)
    rows = []
    for i, name in enumerate([*artifacts] * 9):
        inputs = [{"x": 0.0, "hour": rng.randrange(80) / 2} for _ in range(i % 9)]
        rows.append((i, "boosted_global", name, inputs))
    expected = [
        (
            i,
            [
                brute_force.predict_from_artifact(artifacts[name], features)
                for features in inputs
            ],
        )
        for i, _, name, inputs in rows
    ]
    schema = "id INT, model_name STRING, model_version STRING, inputs ARRAY<MAP<STRING, DOUBLE>>"
    requests_df = make_df(spark, schema, rows)
    version_rows = [
        version(name, artifact)
        for name, artifact in {**artifacts, "idle": linear}.items()
    ]
    versions_df = make_df(spark, "model_versions", version_rows)

    sharded_df = bulk.with_predictions(
        requests_df, versions_df, ["id"], inputs_per_shard=3
    )
    assert collect_tuples(sharded_df, "id", "predictions") == expected
    assert sharded_df.rdd.getNumPartitions() == sum(len(row[3]) for row in rows) // 3
    inline_predictions = F.transform(
        "inputs", lambda features: predict(F.col("artifact"), features)
    )
    assert (
        collect_tuples(
            requests_df.join(versions_df, "model_version"), "id", inline_predictions
        )
        == expected
    )


@pytest.mark.parametrize("inputs_per_shard", [1, 100])
def test_unused_null_and_duplicate_versions_in_one_bucket_add_no_rows(
    spark, monkeypatch, inputs_per_shard
):
    monkeypatch.setattr(joins, "KEY_BUCKETS", 1)
    artifacts = {
        "1": make_skewed_tree(3),
        "idle": make_skewed_tree(3, 100),
        "incomplete": None,
        None: make_skewed_tree(1),
    }
    versions_df = make_df(
        spark, "model_versions", [version(*entry) for entry in artifacts.items()] * 2
    )
    schema = "id INT, model_name STRING, model_version STRING, inputs ARRAY<MAP<STRING, DOUBLE>>"
    requests_df = make_df(
        spark, schema, [(i, "boosted_global", "1", [{"hour": i}]) for i in (0, 1, 1)]
    )
    scored_df = bulk.with_predictions(
        requests_df, versions_df, ["id"], inputs_per_shard
    )
    assert collect_tuples(scored_df, "id", "predictions") == [
        (0, [0.5]),
        (1, [1.5]),
        (1, [1.5]),
    ]
    assert (
        collect_tuples(
            bulk.with_predictions(
                requests_df.limit(0), versions_df, ["id"], inputs_per_shard
            )
        )
        == []
    )
