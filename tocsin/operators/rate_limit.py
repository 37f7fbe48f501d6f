"""Replay logged requests through a single shared sliding-window rate limiter.

A request is allowed if its client has fewer than ``max_requests`` allowed requests in the trailing
window; denied requests do not count toward the limit. Time is split into window-sized buckets, so
a request affects only its own bucket and the next, and a high-volume client is spread over many
tasks. The sequential part of the algorithm is in ``tocsin.operators.admission``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tocsin.functions.clock import HOUR, MICROS_PER_SECOND, period_start
from tocsin.operators.admission import (
    BUCKET,
    ROWS_PER_LEG,
    find_contended_buckets,
    replay,
)
from tocsin.operators.joins import lookup_join, salted_join
from tocsin.operators.ordering import with_prefix_length, with_running_total
from tocsin.operators.traffic import (
    client_key,
    filter_subject_to_rate_limit,
    deduplicate_requests,
)
from tocsin.session import materialize
from tocsin.settings import DEFAULTS, Settings


def attempts(log: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the deduplicated requests that are subject to rate limiting.

    The output columns are ``request_id``, ``client_key`` and ``requested_at``.
    """
    return deduplicate_requests(
        filter_subject_to_rate_limit(log, settings), client_key(), "requested_at"
    )


def count_trailing_attempts(
    requests: DataFrame,
    window_seconds: int = DEFAULTS.window_seconds,
    rows_per_task: int = ROWS_PER_LEG,
) -> DataFrame:
    """Count the client's ``attempts`` in each request's trailing window, including that request.

    A sliding frame would recount the window for every row. Instead, each request emits +1 at its
    timestamp and -1 one window later, and a running sum gives the count. The sum is partitioned by
    client and bucket, or by evenly sized ranges if any bucket is too large for one task.
    """
    window_us = window_seconds * MICROS_PER_SECOND
    bucketed = materialize(_with_time_bucket(requests, window_us))
    id_columns = ["request_id", "client_key"]
    if bucketed.groupBy(*BUCKET).count().filter(f"count > {rows_per_task}").isEmpty():
        deltas = f"stack(2, bucket, at, 1, bucket + 1, at + {window_us}, -1) AS (bucket, at, change)"
        running_window = Window.partitionBy(*BUCKET).orderBy("at")
        bucket_window = running_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        attempt_count = F.count_if(F.col("change") < 0).over(bucket_window) + F.sum(
            "change"
        ).over(running_window)
        counted = bucketed.selectExpr(*id_columns, deltas).withColumn(
            "attempts", attempt_count
        )
        return counted.filter("change = 1").select(*id_columns, "attempts")

    # A third row with a zero delta reads the running total after all changes at its timestamp.
    deltas = f"stack(3, at, 1, at + {window_us}, -1, at, 0) AS (at, change)"
    changes = bucketed.selectExpr(*id_columns, deltas).selectExpr(
        "*", "change = 0 AS reads"
    )
    order = ["at", "reads", "request_id"]
    counted = with_running_total(
        changes, "attempts", F.col("change"), "client_key", order
    )
    return counted.filter("reads").select(*id_columns, "attempts")


def apply_rate_limit(
    requests: DataFrame, settings: Settings = DEFAULTS, time: str = "requested_at"
) -> DataFrame:
    """Add ``allowed``, ``remaining`` and ``retry_after_seconds`` to the output of ``attempts``.

    Each client's requests are processed in ``(time, request_id)`` order. Once admissions are known,
    each result is derived from at most ``2 * max_requests`` admissions in the request's bucket and
    the previous one.
    """
    limit = settings.max_requests
    window_us = settings.window_seconds * MICROS_PER_SECOND
    bucketed = materialize(_with_time_bucket(requests, window_us, time))
    contended = find_contended_buckets(bucketed, [limit])
    with_runs = lookup_join(bucketed, contended, BUCKET, ["request_id"], "left")
    replayed = replay(with_runs.filter("run IS NOT NULL"), contended, window_us)
    admitted = (
        with_runs.filter("run IS NULL").select(*replayed.columns).unionByName(replayed)
    )

    bucket_admissions = (
        admitted.withColumn("bucket", F.expr("explode(array(bucket, bucket + 1))"))
        .groupBy(*BUCKET)
        .agg(F.expr("sort_array(collect_list((at, request_id))) AS admissions"))
    )
    joined = salted_join(
        bucketed, bucket_admissions, BUCKET, ["request_id"], sizes=contended
    )
    # The quota in use is the number of unexpired admissions that precede the request.
    prefixes = {
        "expired": f"{{}}.at <= at - {window_us}",
        "earlier": "{} < (at, request_id)",
    }
    for name, condition in prefixes.items():
        joined = with_prefix_length(joined, name, "admissions", condition, 2 * limit)
    return joined.selectExpr(
        *requests.columns,
        f"earlier - expired < {limit} AS allowed",
        f"greatest({limit - 1} - (earlier - expired), 0) AS remaining",
        f"if(allowed, 0, int((admissions[expired].at + {window_us} - at) DIV {MICROS_PER_SECOND}) + 1)"
        " AS retry_after_seconds",
    )


def simulate_limits(
    requests: DataFrame,
    limits: Sequence[int],
    window_seconds: int = DEFAULTS.window_seconds,
) -> DataFrame:
    """Count the requests and clients that each of the ``limits`` would deny, in a single replay."""
    window_us = window_seconds * MICROS_PER_SECOND
    limits = sorted(set(limits))
    bucketed = materialize(_with_time_bucket(requests, window_us))
    contended = find_contended_buckets(bucketed, limits)
    admitted = replay(
        lookup_join(bucketed, contended, BUCKET, ["request_id"]), contended, window_us
    )
    denials = (
        contended.selectExpr("max_requests", "client_key", "count AS denied")
        .unionByName(admitted.selectExpr("max_requests", "client_key", "-1L AS denied"))
        .groupBy("max_requests", "client_key")
        .agg(F.sum("denied").alias("denied"))
        .groupBy("max_requests")
        .agg(
            F.expr("sum(denied) AS denied"),
            F.expr("count_if(denied > 0) AS clients_denied"),
        )
    )
    totals = bucketed.agg(F.count("*").alias("requests"))
    per_limit = totals.select(
        F.explode(F.lit(limits)).alias("max_requests"), "requests"
    )
    return per_limit.join(denials, "max_requests", "left").fillna(0)


def audit_decisions(log: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compare logged rate-limit decisions with those of a single shared limiter, per hour.

    Replicas that track their windows independently can allow a multiple of the limit; the excess is
    counted in ``let_through``. ``wrongly_refused`` counts 429s for requests within the limit.
    """
    was_refused = F.expr("status_code = 429 AS was_refused")
    requests = deduplicate_requests(
        filter_subject_to_rate_limit(log, settings),
        client_key(),
        "requested_at",
        was_refused,
    )
    return (
        apply_rate_limit(requests, settings)
        .groupBy(period_start("requested_at", HOUR).alias("hour_start"))
        .agg(
            F.expr("count(*) AS requests"),
            F.expr("count_if(was_refused) AS refused"),
            F.expr("count_if(NOT allowed) AS over_limit"),
            F.expr("count_if(NOT allowed AND NOT was_refused) AS let_through"),
            F.expr("count_if(allowed AND was_refused) AS wrongly_refused"),
        )
    )


def _with_time_bucket(
    requests: DataFrame, window_us: int, time: str = "requested_at"
) -> DataFrame:
    with_micros = requests.withColumn("at", F.unix_micros(time))
    return with_micros.selectExpr(
        "*", f"(at - pmod(at, {window_us})) DIV {window_us} AS bucket"
    )
