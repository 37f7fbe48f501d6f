"""Request, latency and client metrics for the forecast service, computed from its request log.

The log may contain duplicate requests. Each operator selects only the columns it needs before
deduplicating, and uses partial aggregation so that a busy endpoint or client does not cause skew.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tocsin.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    period_index,
    period_start,
    utc_date,
)
from tocsin.functions.metrics import format_fixed_point
from tocsin.operators import registry
from tocsin.operators.percentiles import exact_percentiles
from tocsin.operators.resample import fill_gaps
from tocsin.session import materialize
from tocsin.settings import DEFAULTS, Settings

RATE_WINDOW = 5 * MINUTE
ENDPOINT = ("http_method", "url_path")
LABELS = (*ENDPOINT, "status_code")
# Inclusive upper bounds of the latency histogram buckets in seconds, formatted as `le` labels.
LATENCY_BOUNDS = (
    "0.005 0.01 0.025 0.05 0.075 0.1 0.25 0.5 0.75 1.0 2.5 5.0 7.5 10.0 +Inf".split()
)
PERCENTILES = {"p50_s": 50, "p95_s": 95, "p99_s": 99}

# These give a rank error of 0.02% for quantiles and a standard error of 0.8% for distinct counts.
_QUANTILE_ACCURACY = 5000
_SKETCH_BITS = 14
# The error in a client's count is up to 0.02% of all requests from the sketches, plus up to 0.05%
# from the groups in which the client falls outside the top k.
_TRACKED_CLIENTS = 10_000
_TOP_CLIENTS = 2000
_SKETCH_GROUPS = 256
_CLIENT_COUNT_ERROR = 0.001


def deduplicate_requests(log: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``request_id`` and ``columns`` once per request, assuming duplicates are identical."""
    return log.select("request_id", *columns).distinct()


def client_key() -> Column:
    """Return the first forwarded address (even if empty), else the client host or ``unknown``."""
    return F.expr(r"""
        CASE WHEN forwarded_for != '' THEN btrim(substring_index(forwarded_for, ',', 1), ' \t')
             WHEN client_host != '' THEN client_host
             ELSE 'unknown' END AS client_key
    """)


def filter_subject_to_rate_limit(
    log: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Keep requests that reach the rate limiter: authenticated and not on an exempt path."""
    is_exempt = F.col("url_path").isin(*settings.exempt_paths)
    return log.filter(~is_exempt & (F.col("status_code") != 401))


def cumulative_buckets() -> list[Column]:
    """Return aggregate expressions that count the requests at or below each latency bound."""
    return [
        F.expr(f"count_if(duration_s <= double('{bound}'))") for bound in LATENCY_BOUNDS
    ]


def histogram_quantile(counts: str, quantile: float) -> Column:
    """Estimate a quantile from a ``cumulative_buckets`` array, interpolating within its bucket.

    Returns the lower bound if it falls in the ``+Inf`` bucket, and null if there are no requests.
    """
    edges = ", ".join(
        f"{bound}D" for bound in ["0", *LATENCY_BOUNDS[:-1], LATENCY_BOUNDS[-2]]
    )
    rank = f"{quantile}D * element_at({counts}, -1)"
    bucket = f"size(filter({counts}, count -> count < {rank}))"
    low = f"array({edges})[{bucket}]"
    high = f"array({edges})[{bucket} + 1]"
    prev_count = f"coalesce(get({counts}, {bucket} - 1), 0)"
    return F.expr(
        f"{low} + try_divide(({high} - {low}) * ({rank} - {prev_count}), {counts}[{bucket}] - {prev_count})"
    )


def hourly_counters(log: DataFrame) -> DataFrame:
    """Count requests per method, path, status and hour, with a running total."""
    requests = deduplicate_requests(
        log, *LABELS, period_start("requested_at", HOUR).alias("hour_start")
    )
    hourly = requests.groupBy(*LABELS, "hour_start").agg(F.count("*").alias("requests"))
    cumulative_window = Window.partitionBy(*LABELS).orderBy("hour_start")
    return hourly.withColumn(
        "requests_total", F.sum("requests").over(cumulative_window)
    )


def prediction_counters(log: DataFrame) -> DataFrame:
    """Count predictions served per model and five-minute window, with a running total."""
    window_start = period_start("requested_at", RATE_WINDOW).alias("window_start")
    counts = (
        deduplicate_requests(
            _filter_prediction_requests(log),
            "model_name",
            window_start,
            "prediction_count",
        )
        .groupBy("model_name", "window_start")
        .agg(F.sum("prediction_count").alias("predictions"))
    )
    cumulative_window = Window.partitionBy("model_name").orderBy("window_start")
    return counts.withColumn(
        "predictions_total", F.sum("predictions").over(cumulative_window)
    )


def rate_by_status(log: DataFrame) -> DataFrame:
    """Compute requests per second by status for each five-minute window in the log's time range."""
    period = period_index("requested_at", RATE_WINDOW).alias("period")
    counts = materialize(
        deduplicate_requests(log, "status_code", period)
        .groupBy("status_code", "period")
        .count()
    )
    period_range = counts.selectExpr(
        "(min(period) AS first, max(period) AS last)"
    ).scalar()
    statuses = counts.select("status_code").distinct().withColumn("span", period_range)
    return fill_gaps(
        counts, "status_code", statuses.select("status_code", "span.*")
    ).selectExpr(
        f"timestamp_seconds(period * {RATE_WINDOW}) AS window_start",
        "status_code",
        "count AS requests",
        f"count / {RATE_WINDOW} AS request_rate",
    )


def version_traffic(log: DataFrame, promotions: DataFrame) -> DataFrame:
    """Aggregate requests, predictions and latency by active model version (``unknown`` if none)."""
    columns = ("model_name", "requested_at", "prediction_count", "duration_s")
    requests = materialize(
        deduplicate_requests(_filter_prediction_requests(log), *columns)
    )
    return (
        registry.with_active_version(requests, promotions, "requested_at", "request_id")
        .fillna("unknown", ["model_version"])
        .groupBy(*registry.VERSION_KEY)
        .agg(
            F.count("*").alias("requests"),
            F.sum("prediction_count").alias("predictions"),
            F.avg("duration_s").alias("mean_duration_s"),
            *_request_time_bounds(),
        )
    )


def latency_histogram(log: DataFrame) -> DataFrame:
    """Build a cumulative latency histogram for each method and path, with one row per bucket."""
    return (
        deduplicate_requests(log, *ENDPOINT, "duration_s")
        .groupBy(*ENDPOINT)
        .agg(
            F.array(*cumulative_buckets()).alias("counts"),
            F.sum("duration_s").alias("total"),
        )
        .select("*", F.posexplode("counts").alias("index", "cumulative_count"))
        .select(
            *ENDPOINT,
            (F.col("index") + 1).alias("bucket_no"),
            F.lit(LATENCY_BOUNDS)[F.col("index")].alias("le"),
            "cumulative_count",
            F.col("total").alias("duration_sum_s"),
        )
    )


def latency_summary(
    log: DataFrame,
    keys: Sequence[str] = ENDPOINT,
    percentiles: Mapping[str, float] = PERCENTILES,
) -> DataFrame:
    """Compute request and failure (status >= 400) counts, error rate and exact latency percentiles."""
    metric_cols = F.expr("duration_s AS value"), F.expr(
        "status_code >= 400 AS has_failed"
    )
    requests = materialize(deduplicate_requests(log, *keys, *metric_cols))
    totals = requests.groupBy(*keys).agg(
        F.expr("count(*) AS requests"),
        F.expr("count_if(has_failed) AS failed"),
        F.expr("count_if(has_failed) / count(*) AS error_rate"),
    )
    return totals.join(exact_percentiles(requests, keys, percentiles), list(keys))


def slo_breaches(settings: Settings = DEFAULTS) -> tuple[Column, Column]:
    """Return SLO breach messages for ``p95_s`` and ``error_rate``, null where the SLO is met."""

    def breach_message(column: str, threshold: float, template: str) -> Column:
        message = F.format_string(
            template.format(threshold), format_fixed_point(column, 3)
        )
        return F.when(F.col(column) > float(threshold), message)

    return (
        breach_message(
            "p95_s", settings.slo_p95_seconds, "p95 latency %ss exceeds SLO {:.3f}s"
        ),
        breach_message(
            "error_rate", settings.slo_error_rate, "error rate %s exceeds SLO {:.3f}"
        ),
    )


def slo_report(log: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Check the p95 latency and error rate SLOs for each path and hour."""
    hourly = log.withColumn("hour_start", period_start("requested_at", HOUR))
    latency_breach, error_breach = slo_breaches(settings)
    passed = latency_breach.isNull() & error_breach.isNull()
    messages = F.array(
        latency_breach, error_breach, F.when(passed, "All SLO targets met.")
    )
    return latency_summary(
        hourly, ["url_path", "hour_start"], {"p95_s": 95}
    ).withColumns(
        {
            "latency_ok": latency_breach.isNull(),
            "errors_ok": error_breach.isNull(),
            "passed": passed,
            "messages": F.array_compact(messages),
        }
    )


def estimate_daily_latency(log: DataFrame) -> DataFrame:
    """Count requests and estimate latency percentiles per path and UTC day via mergeable sketches."""
    quantiles = [percentile / 100 for percentile in PERCENTILES.values()]
    estimates = F.percentile_approx("duration_s", quantiles, _QUANTILE_ACCURACY)
    return (
        deduplicate_requests(
            log,
            "url_path",
            utc_date("requested_at").alias("request_date"),
            "duration_s",
        )
        .groupBy("url_path", "request_date")
        .agg(
            F.count("*").alias("requests"),
            *(estimates[index].alias(name) for index, name in enumerate(PERCENTILES)),
        )
    )


def client_activity(log: DataFrame) -> DataFrame:
    """Count requests, rate limit rejections, authentication failures and predictions per client."""
    return (
        deduplicate_requests(
            log, client_key(), "requested_at", "status_code", "prediction_count"
        )
        .groupBy("client_key")
        .agg(
            F.expr("count(*) AS requests"),
            F.expr("count_if(status_code = 429) AS rejections"),
            F.expr("count_if(status_code = 401) AS auth_failures"),
            F.expr("coalesce(sum(prediction_count), 0) AS predictions"),
            *_request_time_bounds(),
        )
    )


def estimate_active_clients(log: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Estimate the distinct clients subject to rate limiting per hour, per day and overall.

    The log is scanned once to build hourly HLL sketches, which are merged for the coarser grains.
    """
    # Hash the keys because sketches ignore empty strings, which are valid client keys.
    hourly_sketches = (
        filter_subject_to_rate_limit(log, settings)
        .select(period_start("requested_at", HOUR).alias("hour"), client_key())
        .groupBy("hour")
        .agg(F.hll_sketch_agg(F.xxhash64("client_key"), _SKETCH_BITS).alias("sketch"))
        .withColumns(dict.fromkeys(["day", "first_day"], period_start("hour", DAY)))
    )
    estimates = hourly_sketches.rollup("day", "hour").agg(
        F.expr("min(first_day) AS first_day"),
        F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS active_clients"),
    )
    return estimates.selectExpr(
        "CASE WHEN day IS NULL THEN 'all' WHEN hour IS NULL THEN 'day' ELSE 'hour' END AS grain",
        "coalesce(hour, day, first_day) AS period_start",
        "active_clients",
    )


def estimate_heavy_clients(log: DataFrame, share: float = 0.005) -> DataFrame:
    """Find heavy hitters: all clients above ``share`` of the requests, and none below half of it.

    Each task keeps a fixed-size frequent-items sketch, which avoids shuffling requests by client.
    The sketches are merged in groups, and the top-k counts are summed across groups. The error in
    each count is under 0.1% of all requests.
    """
    if share < 4 * _CLIENT_COUNT_ERROR:
        raise ValueError(
            f"A share of {share} is too small to estimate; use client_activity"
        )
    top_k_expr = (
        f"approx_top_k(client_key, {_TOP_CLIENTS}, {_TRACKED_CLIENTS}) AS leaders"
    )
    groups = materialize(
        deduplicate_requests(log, client_key())
        .withColumn("group", F.spark_partition_id() % _SKETCH_GROUPS)
        .groupBy("group")
        .agg(F.count("*").alias("requests"), F.expr(top_k_expr))
    )
    return (
        groups.selectExpr("inline(leaders) AS (client_key, count)")
        .groupBy("client_key")
        .agg(F.sum("count").alias("estimated_requests"))
        .filter(
            F.col("estimated_requests")
            >= groups.agg(F.sum("requests")).scalar() * 0.75 * share
        )
    )


def _filter_prediction_requests(log: DataFrame) -> DataFrame:
    return log.filter("model_name IS NOT NULL AND prediction_count IS NOT NULL")


def _request_time_bounds() -> list[Column]:
    return [
        F.min("requested_at").alias("first_request_at"),
        F.max("requested_at").alias("last_request_at"),
    ]
