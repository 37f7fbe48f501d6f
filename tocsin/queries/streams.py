"""Queries that run the streaming jobs until all available input has been processed.

Rerunning a job with the same ``output`` resumes it and reads only newly arrived files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tocsin.plans.stores import DriftReferences, ModelRegistry
from tocsin.queries.common import resolve_output_folder
from tocsin.settings import DEFAULTS, Settings
from tocsin.streaming import alerts, live, models, service


def stream_feed_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Ingest each alert from the incoming feed responses exactly once."""
    job = alerts.FeedIngest(spark, resolve_output_folder(spark, output), settings)
    return job.catch_up(data_dir)


def stream_event_dedup(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Deduplicate valid incoming alerts, keeping the first delivery of each."""
    job = alerts.EventDedup(spark, resolve_output_folder(spark, output), settings)
    return job.catch_up(data_dir)


def stream_hourly_counts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Count on-time alerts and late rows per region and hour, with a one-hour grace period."""
    job = alerts.OnTimeCounts(spark, resolve_output_folder(spark, output), settings)
    return job.catch_up(data_dir)


def stream_regional_features(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute regional calendar and lag features for hours with alerts, updating on late data."""
    job = alerts.RegionalFeatures(spark, resolve_output_folder(spark, output), settings)
    return job.catch_up(data_dir)


def stream_count_drift(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the regions and days whose alert rate drifts above the reference mean.

    The drift threshold defaults to 25%.
    """
    output = resolve_output_folder(spark, output)
    job = alerts.CountDrift(
        spark, output, DriftReferences(spark, output, data_dir), settings
    )
    return job.catch_up(data_dir)


def stream_scoring(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score incoming forecast requests and return the response to each."""
    output = resolve_output_folder(spark, output)
    job = models.Scorer(spark, output, ModelRegistry(spark, output, data_dir), settings)
    return job.catch_up(data_dir)


def stream_degradation_monitor(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compare each model's two latest versions and report the metrics that degraded."""
    job = models.DegradationMonitor(
        spark, resolve_output_folder(spark, output), settings
    )
    return job.catch_up(data_dir)


def stream_request_rate(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return five-minute request counts, rates and mean latency by method, path and status."""
    job = service.RequestRate(spark, resolve_output_folder(spark, output), settings)
    return job.catch_up(data_dir)


def stream_alert_rules(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the minutes at which each operational alert rule fires."""
    job = service.AlertRules(spark, resolve_output_folder(spark, output), settings)
    return job.catch_up(data_dir)


def stream_rate_limit(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the rate limiter's decision for each incoming request."""
    job = service.RateLimiter(spark, resolve_output_folder(spark, output), settings)
    return job.catch_up(data_dir)


def stream_latency_histogram(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the live latency histogram and p95 per endpoint and five-minute window."""
    job = live.LatencyHistogram(spark, resolve_output_folder(spark, output), settings)
    return job.catch_up(data_dir)
