"""Batch scoring jobs for forecast requests and full feature tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tocsin.operators import scoring, serving
from tocsin.session import run_concurrently
from tocsin.settings import DEFAULTS, Settings
from tocsin.sinks.tables import publish
from tocsin.sources.forecast_requests import parse_requests


def score_requests(
    requests: DataFrame,
    versions: DataFrame,
    promotions: DataFrame,
    output: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write ``predictions`` and the ``rejected`` requests with reasons; return the predictions."""
    parsed = parse_requests(requests, settings.production_model)
    validated = scoring.validate_requests(parsed, versions, promotions)
    scored = scoring.score_accepted(validated, versions)
    predictions = scoring.explode_predictions(scored).drop("received_at")
    rejected = validated.filter("verdict != 'ok'").selectExpr(
        "scoring_id", "received_at", "model_name", "status_code", "verdict AS reason"
    )
    published_predictions, _ = run_concurrently(
        requests.sparkSession,
        lambda: publish(predictions, f"{output}/predictions"),
        lambda: publish(rejected, f"{output}/rejected"),
    )
    return published_predictions


def backfill_forecasts(
    features: DataFrame,
    versions: DataFrame,
    promotions: DataFrame,
    output: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Overwrite ``forecasts`` with what the service would have predicted for every feature row."""
    forecasts = serving.predict_with_active_versions(
        features, versions, promotions, settings
    )
    return publish(forecasts, f"{output}/forecasts")
