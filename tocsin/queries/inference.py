"""Inference with registered models and analysis of scoring requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tocsin.operators import registry, scoring, serving
from tocsin.operators.features import feature_matrix
from tocsin.operators.resample import all_series, nonzero_counts
from tocsin.plans.score import backfill_forecasts, score_requests
from tocsin.queries.common import read_archive_events, resolve_output_folder
from tocsin.settings import DEFAULTS, Settings
from tocsin.sinks.tables import publish
from tocsin.sources.forecast_requests import parse_requests
from tocsin.sources.tables import read_table


def batch_scoring_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score the items of each valid request with the model version active at request time."""
    requests = read_table(spark, data_dir, "scoring_requests")
    output = resolve_output_folder(spark, output)
    return score_requests(
        requests, *_read_registry_tables(spark, data_dir), output, settings
    )


def forecast_backfill_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Backfill each series' forecasts alongside actuals, using the version active at each hour."""
    series = all_series(read_archive_events(spark, data_dir))
    output = resolve_output_folder(spark, output)
    features = feature_matrix(series, settings.lags, settings.time_zone)
    return backfill_forecasts(
        features, *_read_registry_tables(spark, data_dir), output, settings
    )


def scoring_request_verdicts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the validation result and HTTP status that the service would give each request."""
    return _load_validated_requests(spark, data_dir, settings).selectExpr(
        "scoring_id",
        "verdict",
        "status_code",
        "if(verdict = 'malformed', NULL, model_name) AS model_name",
        "if(verdict = 'malformed', NULL, size(items)) AS item_count",
    )


def scoring_missing_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return request items that lack required model features, with the missing feature names."""
    return scoring.missing_features(_load_validated_requests(spark, data_dir, settings))


def scoring_feature_means(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the mean and non-numeric value count of each request feature, per model."""
    requests = read_table(spark, data_dir, "scoring_requests")
    return scoring.request_feature_means(
        parse_requests(requests, settings.production_model)
    )


def served_forecast_accuracy(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Evaluate the regional forecasts served by each model version against actual counts."""
    batch_requests = _load_validated_requests(spark, data_dir, settings, "is_batch")
    scored = scoring.score_accepted(
        batch_requests, read_table(spark, data_dir, "model_versions")
    )
    archive = read_table(spark, data_dir, "alert_events")
    return scoring.served_accuracy(scoring.explode_predictions(scored), archive)


def next_day_forecast(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish a recursive 24-hour forecast for each series using its serving model."""
    counts = nonzero_counts(read_archive_events(spark, data_dir))
    models = registry.serving_models(*_read_registry_tables(spark, data_dir))
    forecasts = serving.recursive_forecast(counts, models, settings)
    return publish(forecasts, f"{resolve_output_folder(spark, output)}/forecasts")


def _read_registry_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name)
        for name in ("model_versions", "model_promotions")
    ]


def _load_validated_requests(
    spark: SparkSession, data_dir: str, settings: Settings, which: str = "true"
) -> DataFrame:
    requests = read_table(spark, data_dir, "scoring_requests").filter(which)
    parsed = parse_requests(requests, settings.production_model)
    return scoring.validate_requests(parsed, *_read_registry_tables(spark, data_dir))
