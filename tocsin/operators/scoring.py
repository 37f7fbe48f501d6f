"""Score each forecast request with the model version that was active when it arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tocsin.functions.clock import HOUR, period_start
from tocsin.functions.metrics import error_metrics
from tocsin.models import bulk
from tocsin.operators import registry
from tocsin.operators.joins import lookup_join
from tocsin.operators.registry import VERSION_KEY
from tocsin.operators.validation import deduplicate_events
from tocsin.session import materialize, materialize_columnar

_MISSING_FEATURES = (
    "transform(items, item -> array_except(feature_columns, map_keys(item.features)))"
)


def validate_requests(
    parsed: DataFrame, versions: DataFrame, promotions: DataFrame
) -> DataFrame:
    """Add a validation ``verdict`` and the response ``status_code`` to each parsed request.

    A request is accepted or rejected as a whole. ``model_version`` is the active version, and
    ``feature_columns`` lists its inputs, or is null if it is not loadable. No model trees are read.

    Requests are materialized once, and versions are resolved without reading the request items.
    """
    version_features = registry.filter_loadable(versions).select(
        *VERSION_KEY, "feature_columns"
    )
    with_version = registry.with_active_version(
        materialize_columnar(parsed),
        promotions.join(version_features, VERSION_KEY, "left"),
        "received_at",
        "scoring_id",
        ["feature_columns"],
    )
    verdict = f"""
        CASE WHEN NOT well_formed THEN 'malformed'
             WHEN feature_columns IS NULL THEN 'model_not_found'
             WHEN size(flatten({_MISSING_FEATURES})) > 0 THEN 'missing_features'
             ELSE 'ok' END
    """
    return with_version.selectExpr(
        "*",
        f"{verdict} AS verdict",
        "CASE verdict WHEN 'ok' THEN 200 WHEN 'model_not_found' THEN 404 ELSE 422 END status_code",
    )


def score_accepted(validated: DataFrame, versions: DataFrame) -> DataFrame:
    """Score the ``ok`` requests, returning ``regions`` and ``predictions`` in item order."""
    accepted = validated.filter("verdict = 'ok'").selectExpr(
        "scoring_id",
        "received_at",
        *VERSION_KEY,
        "items.region regions",
        "items.features inputs",
    )
    return bulk.with_predictions(accepted, versions, ["scoring_id"])


def explode_predictions(scored: DataFrame) -> DataFrame:
    """Explode scored requests into one row per item, with its region and prediction."""
    return (
        scored.selectExpr("*", "posexplode(predictions) AS (item_no, prediction)")
        .withColumn("region", F.expr("regions[item_no]"))
        .select(
            "scoring_id", "received_at", "item_no", "region", *VERSION_KEY, "prediction"
        )
    )


def missing_features(validated: DataFrame) -> DataFrame:
    """Return one row per item that lacks features, listing them in the model's feature order."""
    return (
        validated.filter("well_formed AND feature_columns IS NOT NULL")
        .selectExpr(
            "*", f"posexplode({_MISSING_FEATURES}) AS (item_no, missing_features)"
        )
        .filter("size(missing_features) > 0")
        .select("scoring_id", "item_no", *VERSION_KEY, "missing_features")
    )


def request_feature_means(parsed: DataFrame) -> DataFrame:
    """Return the mean and the counts of numeric and non-numeric values per model and feature."""
    return (
        parsed.selectExpr("model_name", "explode(items.features) AS features")
        .selectExpr("model_name", "explode(features) AS (feature, value)")
        .groupBy("model_name", "feature")
        .agg(
            F.expr("count(value) AS n_values"),
            F.expr("count_if(value IS NULL) AS n_dropped"),
            F.expr("avg(value) AS mean_value"),
        )
        .filter("n_values > 0")
    )


def served_accuracy(items: DataFrame, alerts: DataFrame) -> DataFrame:
    """Compute error metrics per version for the forecasts that specify a region.

    Each forecast is compared with the region's alert count in the hour of the request.
    """
    join_keys = ["region", "hour_start"]
    forecasts = materialize(
        items.filter("region != ''").withColumn(
            "hour_start", period_start("received_at", HOUR)
        )
    )
    # Forecasts cover a short, recent time range, so filter the archive to it before deduplicating.
    first_hour, last_hour = (
        forecasts.agg(agg_fn("hour_start")).scalar() for agg_fn in (F.min, F.max)
    )
    hour_start = period_start("started_at", HOUR)
    actuals = (
        deduplicate_events(
            alerts.filter(
                (F.col("started_at") >= first_hour) & (hour_start <= last_hour)
            )
        )
        .groupBy("region", hour_start.alias("hour_start"))
        .agg(F.count("*").alias("alert_count"))
    )
    return (
        lookup_join(forecasts, actuals, join_keys, ["scoring_id", "item_no"], "left")
        .fillna(0, ["alert_count"])
        .groupBy(*VERSION_KEY)
        .agg(F.count("*").alias("forecasts"), *error_metrics())
    )
