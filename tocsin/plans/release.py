"""Post-deployment checks that each production model release loads and meets its SLOs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tocsin.operators import registry, traffic
from tocsin.operators.registry import VERSION_KEY
from tocsin.operators.validation import require_no_violations
from tocsin.session import materialize_columnar
from tocsin.settings import DEFAULTS, Settings
from tocsin.sinks.tables import publish

HEALTH_PATH = "/health"
FORECAST_PATHS = ("/v1/predict", "/v1/predict/batch")


def check_releases(
    request_log: DataFrame,
    versions: DataFrame,
    promotions: DataFrame,
    output: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write ``release_verdicts``: one row per production model promotion, with ``messages``.

    A release covers the requests between its promotion and the next. It has ``failed`` if its
    version does not load, a health check fails, or its forecast requests breach an SLO.
    Otherwise it has ``passed``, or is ``untested`` if there were no forecast requests.
    """
    releases = promotions.filter(F.col("model_name") == settings.production_model)
    path = F.col("url_path")
    filtered = request_log.filter(path.isin(HEALTH_PATH, *FORECAST_PATHS))
    requests = materialize_columnar(
        traffic.deduplicate_requests(
            filtered, "requested_at", "url_path", "status_code", "duration_s"
        )
    ).withColumn("model_name", F.lit(settings.production_model))
    release_requests = registry.with_active_version(
        requests, releases, "requested_at", "request_id", ["promotion_id"]
    )
    failed_checks = release_requests.filter(
        (path == HEALTH_PATH) & (F.col("status_code") != 200)
    )
    health_stats = failed_checks.groupBy("promotion_id").agg(
        F.count("*").alias("health_failures")
    )
    forecast_requests = release_requests.filter(path != HEALTH_PATH)
    latency_stats = traffic.latency_summary(
        forecast_requests, ["promotion_id"], {"p95_s": 95}
    )
    loadable = registry.filter_loadable(versions).select(
        *VERSION_KEY, F.lit(True).alias("model_loads")
    )

    metric_columns = ["health_failures", "requests", "error_rate", "p95_s"]
    failure_messages = F.array(
        F.expr(
            "if(model_loads, NULL, 'version ' || model_version || ' does not load')"
        ),
        F.expr(
            "if(health_failures = 0, NULL, 'failed health checks: ' || health_failures)"
        ),
        *traffic.slo_breaches(settings),
    )
    verdict = "if(size(messages) > 0, 'failed', if(requests = 0, 'untested', 'passed')) AS verdict"
    verdicts = (
        releases.join(loadable, VERSION_KEY, "left")
        .join(health_stats, "promotion_id", "left")
        .join(latency_stats, "promotion_id", "left")
        .fillna({"model_loads": False, **dict.fromkeys(metric_columns, 0)})
        .select(
            "promoted_at", "promotion_id", *VERSION_KEY, "model_loads", *metric_columns
        )
        .withColumn("messages", F.array_compact(failure_messages))
        .selectExpr("*", verdict)
    )
    return publish(verdicts, f"{output}/release_verdicts")


def require_latest_release_passed(verdicts: DataFrame) -> None:
    """Raise if the currently serving release failed its checks."""
    failed = registry.latest_promotions(verdicts).filter("verdict = 'failed'")
    require_no_violations(
        failed.select("model_version", "messages"),
        "The newest release failed its check",
    )
