"""Streaming jobs over the request log of the forecast service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.functions.clock import (
    DAY,
    MICROS_PER_SECOND,
    MINUTE,
    period_index,
    period_start,
)
from tocsin.operators import rate_limit, service_health
from tocsin.operators.joins import lookup_join
from tocsin.operators.service_health import COUNTERS, MEASURED_COLUMNS, TICKS_PER_DAY
from tocsin.operators.traffic import (
    LABELS,
    RATE_WINDOW,
    client_key,
    filter_subject_to_rate_limit,
)
from tocsin.session import run_concurrently, materialize
from tocsin.settings import DEFAULTS, Settings
from tocsin.streaming.job import StreamJob, add_stored_totals, filter_unseen

_SEEN_SCHEMA = "request_id BIGINT, requested_at TIMESTAMP"


class RequestRate(StreamJob):
    """Maintain five-minute request counts and mean latency per method, path and status."""

    SOURCE = "request_log"
    _KEY = ("window_start", *LABELS)

    def __init__(self, spark: SparkSession, folder: str, settings: Settings = DEFAULTS):
        super().__init__(spark, folder, settings)
        self._seen = self._table("seen_requests", _SEEN_SCHEMA, time="requested_at")
        schema = (
            "window_start TIMESTAMP, http_method STRING, url_path STRING, status_code INT, "
            "requests BIGINT, duration_sum_s DOUBLE"
        )
        self.counters = self._table("counters", schema, self._KEY, "window_start")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("request_id", "requested_at", *LABELS, "duration_s")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        unseen = materialize(
            filter_unseen(batch_df, self._seen, ["request_id"], batch_id)
        )
        increments = (
            unseen.withColumn("window_start", period_start("requested_at", RATE_WINDOW))
            .groupBy(*self._KEY)
            .agg(
                F.count("*").alias("requests"),
                F.sum("duration_s").alias("duration_sum_s"),
            )
        )
        totals = add_stored_totals(increments, self.counters, self._KEY, batch_id)
        run_concurrently(
            self.spark,
            lambda: self._seen.write(unseen, batch_id),
            lambda: self.counters.write(totals, batch_id),
        )

    def result(self) -> DataFrame:
        return self.counters.read().selectExpr(
            *self._KEY,
            "requests",
            f"requests / {RATE_WINDOW} AS request_rate",
            "duration_sum_s / requests AS mean_duration_s",
        )


class AlertRules(StreamJob):
    """Track the evaluation ticks at which the service's alert rules fire.

    Each batch re-evaluates the days its rows can affect and any days added to the log's time
    range, including those with no traffic. An alert invalidated by late rows is marked as withdrawn.
    """

    SOURCE = "request_log"

    def __init__(self, spark: SparkSession, folder: str, settings: Settings = DEFAULTS):
        super().__init__(spark, folder, settings)
        self._seen = self._table("seen_requests", _SEEN_SCHEMA, time="requested_at")
        counters = ", ".join(f"{name} BIGINT" for name in COUNTERS)
        self._minutes = self._table(
            "minutes", f"tick TIMESTAMP, {counters}", ["tick"], "tick"
        )
        self._span = self._table("span", "first_tick BIGINT, last_tick BIGINT")
        schema = "rule STRING, tick TIMESTAMP, severity STRING, withdrawn BOOLEAN"
        self.alerts = self._table("alerts", schema, ["rule", "tick"], "tick")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("request_id", *MEASURED_COLUMNS)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        unseen = materialize(
            filter_unseen(batch_df, self._seen, ["request_id"], batch_id)
        )
        increments = materialize(
            service_health.tick_counters(unseen).select("tick", *COUNTERS)
        )
        old_span = self._span.read(batch_id)
        old_bounds = old_span.selectExpr(
            "explode(array(first_tick, last_tick)) AS tick"
        )
        all_days = service_health.tick_days(increments.select("tick").union(old_bounds))
        affected_days = materialize(self._affected(all_days, old_span, increments))
        totals = add_stored_totals(
            _convert_tick_to_timestamp(increments), self._minutes, ["tick"], batch_id
        )
        run_concurrently(
            self.spark,
            lambda: self._seen.write(unseen, batch_id),
            lambda: self._minutes.write(totals, batch_id),
            lambda: self._span.replace(all_days.drop("day").distinct(), batch_id),
        )
        self.alerts.write(self._changed_alerts(affected_days, batch_id), batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read().filter("NOT withdrawn").drop("withdrawn")

    @staticmethod
    def _affected(
        days: DataFrame, old_span: DataFrame, increments: DataFrame
    ) -> DataFrame:
        """Return the days whose lookback covers a new row, plus any between it and ``old_span``."""
        if old_span.isEmpty():
            return days
        tick_spans = increments.withColumn(
            "old", old_span.select(F.struct("*")).scalar()
        ).selectExpr(
            "least(tick, old.last_tick) AS first",
            f"greatest(tick, old.first_tick) + {service_health.max_lookback_ticks()} AS last",
        )
        first_day, last_day = (
            F.floor(F.col(bound) / TICKS_PER_DAY) for bound in ("first", "last")
        )
        day_spans = tick_spans.select(
            first_day.alias("first"), last_day.alias("last")
        ).distinct()
        affected_days = day_spans.selectExpr("explode(sequence(first, last)) AS day")
        return days.join(affected_days, "day", "left_semi")

    def _changed_alerts(self, days: DataFrame, batch_id: int) -> DataFrame:
        start_expr = f"day * {TICKS_PER_DAY} - {service_health.max_lookback_ticks()}"
        ticks_expr = (
            f"explode(sequence({start_expr}, (day + 1) * {TICKS_PER_DAY} - 1)) AS tick"
        )
        ticks = _convert_tick_to_timestamp(days.selectExpr(ticks_expr))
        counters = self._minutes.read(near=ticks).withColumn(
            "tick", period_index("tick", MINUTE)
        )
        firing = _convert_tick_to_timestamp(service_health.firing_ticks(counters, days))
        stored_alerts = (
            self.alerts.read(batch_id, ticks)
            .filter("NOT withdrawn")
            .join(days, period_index("tick", DAY) == F.col("day"), "left_semi")
        )
        return (
            firing.withColumn("fires", F.lit(True))
            .join(stored_alerts, ["rule", "tick", "severity"], "full")
            .filter("fires IS NULL OR withdrawn IS NULL")
            .withColumn("withdrawn", F.isnull("fires"))
        )


class RateLimiter(StreamJob):
    """Append the rate limit decision for each request to ``decisions``.

    Batches are expected in event-time order. A request that arrives after a newer one from the same
    client was admitted is evaluated as of that admission, as it would be by an online limiter.

    An admission expires once it is a full window older than its client's latest admission, or than
    the median of all clients' latest admissions. Clock skew therefore affects only that client.
    """

    SOURCE = "request_log"

    def __init__(self, spark: SparkSession, folder: str, settings: Settings = DEFAULTS):
        super().__init__(spark, folder, settings)
        admission_schema = "request_id BIGINT, client_key STRING, decided_at TIMESTAMP"
        self.admissions = self._table("admissions", admission_schema)
        decision_schema = (
            f"{admission_schema}, requested_at TIMESTAMP, allowed BOOLEAN, remaining INT, "
            "retry_after_seconds INT"
        )
        self.decisions = self._table("decisions", decision_schema, time="requested_at")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        requests = filter_subject_to_rate_limit(stream_df, self.settings)
        return requests.select("request_id", "requested_at", client_key())

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        stored_admissions = self.admissions.read(batch_id)
        latest_admissions = stored_admissions.groupBy("client_key").agg(
            F.expr("max((unix_micros(decided_at) AS at, request_id)) AS last")
        )
        last = F.col("last")
        is_late = F.expr("(unix_micros(requested_at) AS at, request_id)") < last
        decided_at = F.coalesce(
            F.when(is_late, F.timestamp_micros(last["at"] + 1)), "requested_at"
        )
        unseen = filter_unseen(batch_df, self.decisions, ["request_id"], batch_id)
        pending = lookup_join(
            unseen, latest_admissions, ["client_key"], ["request_id"], "left"
        ).select(*unseen.columns, decided_at.alias("decided_at"))
        # Replay stored admissions before the new requests so they still count against the limit.
        requests = pending.unionByName(stored_admissions, allowMissingColumns=True)
        decisions = rate_limit.apply_rate_limit(
            requests, self.settings, time="decided_at"
        )
        commit = self.decisions.write(
            decisions.filter("requested_at IS NOT NULL"), batch_id
        )

        allowed = self.decisions.read_commit(commit).filter("allowed")
        admissions = stored_admissions.unionByName(
            allowed.select(*stored_admissions.columns)
        )
        decided_micros = F.unix_micros("decided_at")
        client_times = admissions.groupBy("client_key").agg(
            F.max(decided_micros).alias("now")
        )
        median_time = client_times.agg(F.percentile_approx("now", 0.5)).scalar()
        client_times = client_times.withColumn("now", F.greatest("now", median_time))
        with_client_time = lookup_join(
            admissions, client_times, ["client_key"], ["request_id"]
        )
        in_window = (
            decided_micros
            > F.col("now") - self.settings.window_seconds * MICROS_PER_SECOND
        )
        self.admissions.replace(with_client_time.filter(in_window), batch_id)

    def result(self) -> DataFrame:
        return self.decisions.read().drop("requested_at", "decided_at")


def _convert_tick_to_timestamp(df: DataFrame) -> DataFrame:
    return df.withColumn("tick", F.timestamp_seconds(F.col("tick") * MINUTE))
