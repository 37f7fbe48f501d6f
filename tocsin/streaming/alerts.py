"""Streaming jobs over feed responses and incoming alert events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.functions.clock import (
    DAY,
    HOUR,
    add_seconds,
    calendar_features,
    period_start,
    utc_date,
)
from tocsin.operators import drift
from tocsin.operators.features import TARGET, feature_schema, lag_columns
from tocsin.operators.validation import EVENT_KEY, invalid_rows, valid_rows
from tocsin.plans.stores import DriftReferences
from tocsin.session import run_concurrently, materialize
from tocsin.settings import DEFAULTS, Settings
from tocsin.sources import feed
from tocsin.sources.tables import SCHEMAS
from tocsin.streaming.job import StreamJob, append_unseen, add_stored_totals

_EVENT_SCHEMA = "started_at TIMESTAMP, region STRING"
_HOUR_KEY = ["region", "hour_start"]


class FeedIngest(StreamJob):
    """Append each alert in the landed feed responses to ``events`` exactly once."""

    SOURCE = "feed_payloads"
    REREADS_BATCH = False

    def __init__(self, spark: SparkSession, folder: str, settings: Settings = DEFAULTS):
        super().__init__(spark, folder, settings)
        self.events = self._table("events", _EVENT_SCHEMA, time="started_at")
        schema = f"{SCHEMAS['feed_payloads']}, reason STRING"
        self.quarantine = self._table("quarantine", schema, time="fetched_at")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        validated = materialize(
            feed.validate_payloads(batch_df, self.settings.alert_type)
        )
        alerts = feed.explode_alerts(validated).select(*EVENT_KEY)
        failed = feed.failed_payloads(validated)
        run_concurrently(
            self.spark,
            lambda: append_unseen(alerts, self.events, EVENT_KEY, batch_id),
            lambda: append_unseen(failed, self.quarantine, ["payload_id"], batch_id),
        )

    def result(self) -> DataFrame:
        return self.events.read()


class EventDedup(StreamJob):
    """Deduplicate alerts into ``events``, keeping the earliest by ``(loaded_at, source_type)``.

    An earlier delivery that arrives out of order replaces the stored one.
    """

    SOURCE = "alert_events"

    def __init__(self, spark: SparkSession, folder: str, settings: Settings = DEFAULTS):
        super().__init__(spark, folder, settings)
        schema = f"{_EVENT_SCHEMA}, loaded_at TIMESTAMP, source_type STRING"
        self.events = self._table("events", schema, EVENT_KEY, "started_at")
        self.quarantine = self._table(
            "quarantine", f"{SCHEMAS['alert_events']}, reason STRING"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        valid = valid_rows(batch_df)
        delivery = F.struct("loaded_at", "source_type")
        stored_events = self.events.read(batch_id, near=valid, on=EVENT_KEY)
        stored_deliveries = stored_events.select(*EVENT_KEY, delivery.alias("stored"))
        upserts = (
            valid.groupBy(*EVENT_KEY)
            .agg(F.min(delivery).alias("arrived"))
            .join(stored_deliveries, list(EVENT_KEY), "left")
            .filter("stored IS NULL OR arrived < stored")
            .select(*EVENT_KEY, "arrived.*")
        )
        run_concurrently(
            self.spark,
            lambda: self.events.write(upserts, batch_id),
            lambda: self.quarantine.write(invalid_rows(batch_df), batch_id),
        )

    def result(self) -> DataFrame:
        return self.events.read()


class OnTimeCounts(StreamJob):
    """Count alerts per region and hour, routing rows past the grace period to ``late_rows``.

    Lateness is based on ``loaded_at`` rather than processing time, so a replay produces the same
    counts.
    """

    SOURCE = "alert_events"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: Settings = DEFAULTS,
        grace_seconds: int = HOUR,
    ):
        super().__init__(spark, folder, settings)
        self._grace_seconds = grace_seconds
        self._on_time = self._table("on_time_events", _EVENT_SCHEMA, time="started_at")
        self.late_rows = self._table("late_rows", SCHEMAS["alert_events"])
        schema = (
            "region STRING, hour_start TIMESTAMP, alert_count BIGINT, late_rows BIGINT"
        )
        self.counts = self._table("counts", schema, _HOUR_KEY, "hour_start")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        valid = valid_rows(batch_df)
        hour_start = period_start("started_at", HOUR)
        is_late = F.col("loaded_at") >= add_seconds(
            hour_start, HOUR + self._grace_seconds
        )
        on_time = valid.filter(~is_late).select(*EVENT_KEY)
        late = valid.filter(is_late)
        unseen, _ = run_concurrently(
            self.spark,
            lambda: append_unseen(on_time, self._on_time, EVENT_KEY, batch_id),
            lambda: self.late_rows.write(late, batch_id),
        )
        increments = (
            unseen.selectExpr(*EVENT_KEY, "false AS is_late")
            .union(late.selectExpr(*EVENT_KEY, "true"))
            .groupBy("region", hour_start.alias("hour_start"))
            .agg(
                F.expr("count_if(NOT is_late) alert_count"),
                F.expr("count_if(is_late) late_rows"),
            )
        )
        self.counts.write(
            add_stored_totals(increments, self.counts, _HOUR_KEY, batch_id), batch_id
        )

    def result(self) -> DataFrame:
        return self.counts.read()


class RegionalFeatures(StreamJob):
    """Maintain calendar and lag ``features`` for each region and hour that has alerts.

    A new event updates its own hour and the later hours whose lag features depend on it.
    """

    SOURCE = "alert_events"

    def __init__(self, spark: SparkSession, folder: str, settings: Settings = DEFAULTS):
        super().__init__(spark, folder, settings)
        self._lags = lag_columns(settings.lags)
        schema = f"region STRING, hour_start TIMESTAMP, {feature_schema(settings.lags)}"
        self._events = self._table("events", _EVENT_SCHEMA, time="started_at")
        self.features = self._table("features", schema, _HOUR_KEY, "hour_start")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        unseen = append_unseen(
            valid_rows(batch_df).select(*EVENT_KEY), self._events, EVENT_KEY, batch_id
        )
        hour_start = period_start("started_at", HOUR).alias("hour_start")
        increments = unseen.groupBy("region", hour_start).agg(
            F.count("*").alias(TARGET)
        )

        # Shift forward by each lag to find the affected hours, then back to find their inputs.
        lag_hours = {TARGET: 0, **self._lags}
        offsets = {
            lead - lag for lead in lag_hours.values() for lag in lag_hours.values()
        }
        stored = self.features.read(
            batch_id, near=_explode_hour_shifts(increments, offsets)
        )
        counts = stored.selectExpr(*increments.columns, "false AS is_new").union(
            increments.selectExpr("*", "true")
        )
        sums = [
            f"sum(if(shift = {lag}, {TARGET}, 0)) AS {name}"
            for name, lag in lag_hours.items()
        ]
        upserts = (
            _explode_hour_shifts(counts, set(lag_hours.values()))
            .groupBy(*_HOUR_KEY)
            .agg(F.bool_or("is_new").alias("is_revised"), *map(F.expr, sums))
            .filter(f"is_revised AND {TARGET} > 0")
            .withColumns(calendar_features("hour_start", self.settings.time_zone))
        )
        self.features.write(upserts, batch_id)

    def result(self) -> DataFrame:
        return self.features.read()


class CountDrift(StreamJob):
    """Alert on each region and UTC day whose hourly mean drifts above the region's reference mean.

    References are reloaded for each batch, so a new reference applies to every day that receives
    an event from then on. If that day no longer shows drift, its drift alert is withdrawn.
    """

    SOURCE = "alert_events"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        references: DriftReferences,
        settings: Settings = DEFAULTS,
    ):
        super().__init__(spark, folder, settings)
        self._references = references
        self._events = self._table("events", _EVENT_SCHEMA, time="started_at")
        self._days = self._table(
            "daily_counts",
            "region STRING, day TIMESTAMP, count BIGINT",
            ["region", "day"],
            "day",
        )
        self.alerts = self._table(
            "alerts",
            "region STRING, event_date DATE, observed_mean DOUBLE, reference_mean DOUBLE, "
            "relative_change DOUBLE, drifted BOOLEAN",
            ["region", "event_date"],
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        unseen = append_unseen(
            valid_rows(batch_df).select(*EVENT_KEY), self._events, EVENT_KEY, batch_id
        )
        increments = unseen.groupBy(
            "region", period_start("started_at", DAY).alias("day")
        ).count()
        totals = materialize(
            add_stored_totals(increments, self._days, ["region", "day"], batch_id)
        )
        references = drift.get_latest_references(self._references.read()).selectExpr(
            "series_name AS region", f"reference_stats.{TARGET} AS reference_mean"
        )
        rates = totals.join(references, "region").withColumns(
            {"event_date": utc_date("day"), "observed_mean": F.col("count") / 24}
        )
        stored = self.alerts.read(batch_id).selectExpr(
            "region", "event_date", "drifted AS stood"
        )
        alerts = (
            drift.with_relative_change(rates, "drifted", self.settings.drift_threshold)
            .join(stored, ["region", "event_date"], "left")
            .filter("drifted OR stood")
        )
        run_concurrently(
            self.spark,
            lambda: self._days.write(totals, batch_id),
            lambda: self.alerts.write(alerts, batch_id),
        )

    def result(self) -> DataFrame:
        return self.alerts.read().filter("drifted").drop("drifted")


def _explode_hour_shifts(df: DataFrame, offsets: set[int]) -> DataFrame:
    """Emit each row once per ``shift`` in ``offsets``, adding that many hours to ``hour_start``."""
    exploded = df.withColumn("shift", F.explode(F.lit(sorted(offsets))))
    return exploded.withColumn(
        "hour_start", add_seconds("hour_start", F.col("shift") * HOUR)
    )
