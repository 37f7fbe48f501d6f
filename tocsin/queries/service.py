"""Traffic, latency, health and rate limiting queries for the forecast service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tocsin.operators import rate_limit, service_health, traffic
from tocsin.settings import DEFAULTS, Settings
from tocsin.sources.tables import read_table


def request_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly request counts and running totals by method, path and status."""
    return traffic.hourly_counters(_read_request_log(spark, data_dir))


def request_rate_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests per second by status in five-minute windows, including empty windows."""
    return traffic.rate_by_status(_read_request_log(spark, data_dir))


def prediction_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count predictions served per model, in five-minute windows and as a running total."""
    return traffic.prediction_counters(_read_request_log(spark, data_dir))


def version_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return request counts, prediction counts and latency per model version."""
    promotions_df = read_table(spark, data_dir, "model_promotions")
    return traffic.version_traffic(_read_request_log(spark, data_dir), promotions_df)


def latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative latency histogram per method and path."""
    return traffic.latency_histogram(_read_request_log(spark, data_dir))


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact p50, p95 and p99 latency and the error rate per method and path."""
    return traffic.latency_summary(_read_request_log(spark, data_dir)).drop("failed")


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate daily latency percentiles per path."""
    return traffic.estimate_daily_latency(_read_request_log(spark, data_dir))


def slo_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report hourly compliance with the latency and error rate SLOs for each path."""
    return traffic.slo_report(_read_request_log(spark, data_dir), settings)


def service_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rates, failures and p95 latency for each minute over a trailing five-minute window."""
    return service_health.dashboard_metrics(_read_request_log(spark, data_dir))


def service_alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incidents that the four operational alert rules would have raised."""
    return service_health.alert_episodes(_read_request_log(spark, data_dir))


def client_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize traffic, rate limit rejections and authentication failures per client."""
    return traffic.client_activity(_read_request_log(spark, data_dir))


def approx_active_clients(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate how many distinct clients the rate limiter tracks per hour, per day and overall."""
    return traffic.estimate_active_clients(_read_request_log(spark, data_dir), settings)


def approx_heavy_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return heavy hitters (clients sending over 0.5% of all requests) with approximate counts."""
    return traffic.estimate_heavy_clients(_read_request_log(spark, data_dir))


def trailing_request_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the client's attempts in the trailing window that ends at each non-exempt request.

    The window defaults to one minute.
    """
    requests_df = rate_limit.attempts(_read_request_log(spark, data_dir), settings)
    return rate_limit.count_trailing_attempts(requests_df, settings.window_seconds)


def rate_limit_decisions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Simulate a shared rate limiter and return its decision for each request.

    The limit defaults to 60 requests per client per minute.
    """
    requests_df = rate_limit.attempts(_read_request_log(spark, data_dir), settings)
    return rate_limit.apply_rate_limit(requests_df, settings).drop("requested_at")


def rate_limit_sizing(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the requests and clients that would be throttled at 0.5x, 1x and 2x the limit."""
    limit = settings.max_requests
    requests_df = rate_limit.attempts(_read_request_log(spark, data_dir), settings)
    return rate_limit.simulate_limits(
        requests_df, [limit // 2 or 1, limit, limit * 2], settings.window_seconds
    )


def rate_limit_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count hourly mismatches between the per-replica rate limiters and a shared limiter."""
    return rate_limit.audit_decisions(_read_request_log(spark, data_dir), settings)


def _read_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "request_log")
