"""Hourly alert counts per region, updated incrementally from daily loads of the archive."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.functions.clock import HOUR, period_start, utc_date
from tocsin.operators.joins import lookup_join
from tocsin.operators.validation import EVENT_KEY, valid_rows
from tocsin.session import run_concurrently, materialize
from tocsin.sinks.tables import Table

_HOUR_KEY = ["region", "hour_start"]


class HourlyCounts:
    """Maintains the ``counts`` table, its underlying ``events`` and the log of ``applied`` loads.

    A load is all rows with the same UTC date of ``loaded_at``. Affected hours are recomputed from
    their events rather than incremented, and the load is recorded last. Loads are therefore
    idempotent, can be applied in any order, and are safe to retry after an interruption.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self._spark = spark
        self.counts = Table(
            spark,
            f"{base_dir}/counts",
            "region STRING, hour_start TIMESTAMP, alert_count BIGINT, revisions INT, "
            "first_load DATE, last_load DATE",
            key=_HOUR_KEY,
            time="hour_start",
        )
        self.events = Table(
            spark,
            f"{base_dir}/events",
            "region STRING, hour_start TIMESTAMP, started_at TIMESTAMP, load_date DATE",
            key=[*_HOUR_KEY, "started_at"],
            time="hour_start",
        )
        self.applied = Table(
            spark,
            f"{base_dir}/applied_loads",
            "load_date DATE, row_count BIGINT, digest DECIMAL(38)",
        )

    def apply(self, archive: DataFrame, before: date | None = None) -> DataFrame:
        """Apply new or changed loads, optionally only those ``before`` a date.

        Changes are detected with an order-independent digest of each load's rows. Unchanged hours
        are not rewritten. Returns the full counts table.
        """
        df = archive.withColumn("load_date", utc_date("loaded_at"))
        if before is not None:
            df = df.filter(F.col("load_date") < before)
        digest = F.sum(F.xxhash64(*EVENT_KEY).cast("decimal(28)")).alias("digest")
        loads = df.groupBy("load_date").agg(F.count("*").alias("row_count"), digest)
        pending = materialize(
            loads.join(self.applied.read(), loads.columns, "left_anti")
        )
        min_date, max_date = pending.selectExpr(
            "min(load_date)", "max(load_date)"
        ).first()
        if min_date is not None:
            # The range filter is pushed down to the scan; the join then selects the pending dates.
            range_filter = f"loaded_at BETWEEN '{min_date}T00:00:00Z' AND '{max_date}T23:59:59.999999Z'"
            candidates = valid_rows(df).filter(range_filter)
            self._merge(lookup_join(candidates, pending, ["load_date"], EVENT_KEY))
            self.applied.write(pending)
        return self.counts.read()

    def _merge(self, df: DataFrame) -> None:
        hour_start = period_start("started_at", HOUR).alias("hour_start")
        incoming = df.select("region", hour_start, "started_at", "load_date")
        stored_events, stored_counts = run_concurrently(
            self._spark,
            lambda: self._stored_events(incoming),
            lambda: self.counts.read(near=incoming, on=_HOUR_KEY),
        )
        merged = materialize(
            stored_events.withColumn("stored_date", F.col("load_date"))
            .unionByName(incoming, allowMissingColumns=True)
            .groupBy(*_HOUR_KEY, "started_at")
            .agg(
                F.min("load_date").alias("load_date"),
                F.min("stored_date").alias("stored_date"),
            )
        )
        new_counts = (
            merged.groupBy(*_HOUR_KEY, "load_date")
            .count()
            .groupBy(*_HOUR_KEY)
            .agg(
                F.sum("count").alias("alert_count"),
                F.count("*").alias("revisions"),
                F.min("load_date").alias("first_load"),
                F.max("load_date").alias("last_load"),
            )
        )
        changed_counts = new_counts.join(stored_counts, new_counts.columns, "left_anti")
        run_concurrently(
            self._spark,
            lambda: self.events.write(merged.filter("NOT load_date <=> stored_date")),
            lambda: self.counts.write(changed_counts),
        )

    def _stored_events(self, incoming: DataFrame) -> DataFrame:
        """Read the stored events for the hours in ``incoming``, using a skew-tolerant join."""
        candidates = self.events.read(near=incoming)
        if candidates.isEmpty():
            return candidates
        return lookup_join(
            candidates,
            incoming.select(*_HOUR_KEY).distinct(),
            _HOUR_KEY,
            ["started_at"],
        )
