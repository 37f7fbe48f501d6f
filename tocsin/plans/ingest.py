"""Jobs that ingest CSV exports and feed responses into alert event tables.

Each job writes rejected records to ``quarantine`` in its output directory, with a reason. With the
``strict`` setting, a job fails on any invalid or duplicate row instead.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.functions.clock import format_local_timestamp
from tocsin.operators import validation
from tocsin.operators.validation import EVENT_KEY
from tocsin.session import run_concurrently, materialize
from tocsin.settings import DEFAULTS, Settings
from tocsin.sinks.tables import Table, publish
from tocsin.sources import csv_files, feed
from tocsin.sources.loaders import (
    LoadResult,
    validate_lines,
    load_source,
    split_valid_and_rejected,
)

# The flag column that each source type sets on a merged event.
SOURCE_FLAGS = {
    "archive": "in_archive",
    "local_csv": "in_csv",
    "remote_csv": "in_csv",
    "active_feed": "in_feed",
    "history_feed": "in_feed",
}
_FLAGS = list(dict.fromkeys(SOURCE_FLAGS.values()))


def require_clean(load_result: LoadResult) -> None:
    """Raise if the source has duplicate alerts or, unless it is polled, rejected rows."""
    if not load_result.is_polled:
        validation.require_no_violations(load_result.rejected, "The input has bad rows")
    validation.require_checks_passed(validation.count_violations(load_result.rows))


def ingest_local_csv(
    spark: SparkSession, location: str, output_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load CSV exports with local timestamps into ``events``, counting each alert's ``copies``."""
    load_result = load_source(spark, "local_csv", location, settings)
    if settings.strict:
        require_clean(load_result)
    return _publish_with_quarantine(
        _count_copies(load_result),
        f"{output_dir}/events",
        load_result.rejected,
        output_dir,
    )


def ingest_remote_csv(
    spark: SparkSession,
    location: str | None,
    output_dir: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load a publisher's CSV exports into ``events``, renaming columns by ``settings.column_map``.

    The mapped rows are cached in ``raw`` before validation, so the source files are read only once
    and a failed load can be inspected.
    """
    lines = csv_files.read_lines(spark, location, "remote_csv")
    cached = publish(
        csv_files.parse_lines(lines, settings, settings.column_map), f"{output_dir}/raw"
    )
    load_result = split_valid_and_rejected(
        validate_lines(cached, "remote_csv", settings)
    )
    if settings.strict:
        require_clean(load_result)
    local_time = format_local_timestamp("started_at", settings.time_zone).alias(
        "local_time"
    )
    events = _count_copies(load_result).select(*EVENT_KEY, local_time, "copies")
    return _publish_with_quarantine(
        events, f"{output_dir}/events", load_result.rejected, output_dir
    )


def ingest_mixed_csv(
    spark: SparkSession,
    location: str | None,
    output_dir: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Load CSV files from any source into ``events``, detecting the timestamp format per row.

    ``wall_lines`` and ``zoned_lines`` count each alert's lines without and with a time zone.
    """
    lines = csv_files.read_lines(spark, location, None)
    raw = csv_files.parse_lines(lines, settings, settings.column_map)
    validated = materialize(csv_files.validate_rows(raw, "auto", settings.time_zone))
    load_result = split_valid_and_rejected(validated)
    if settings.strict:
        require_clean(load_result)
    format_counts = F.expr("count_if(NOT is_zoned) wall_lines"), F.expr(
        "count_if(is_zoned) zoned_lines"
    )
    events = validated.filter("reason IS NULL").groupBy(*EVENT_KEY).agg(*format_counts)
    return _publish_with_quarantine(
        events, f"{output_dir}/events", load_result.rejected, output_dir
    )


def ingest_feed_records(payloads: DataFrame, output_dir: str) -> DataFrame:
    """Unwrap feed responses into the ``records`` table, unfiltered and with raw field values."""
    unwrapped = materialize(
        feed.unwrap_payloads(payloads).withColumn(
            "body", F.when(F.isnotnull("fault"), F.col("body"))
        )
    )
    rejected = unwrapped.filter("fault IS NOT NULL").selectExpr(
        *feed.PAYLOAD_COLUMNS, "fault AS reason", "body"
    )
    records = feed.records(unwrapped).distinct()
    return _publish_with_quarantine(
        records, f"{output_dir}/records", rejected.distinct(), output_dir
    )


def ingest_active_feed(
    spark: SparkSession, location: str, output_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write each snapshot's alerts to ``snapshots`` and report duplicates per snapshot."""
    payloads = feed.read_payloads(spark, location, "active")
    validated = materialize(feed.validate_payloads(payloads, settings.alert_type))
    snapshots = _publish_with_quarantine(
        feed.snapshot_rows(validated),
        f"{output_dir}/snapshots",
        feed.failed_payloads(validated),
        output_dir,
    )
    violation_counts = validation.count_violations(snapshots, ["payload_id"])
    report = publish(violation_counts, f"{output_dir}/snapshot_report")
    if settings.strict:
        validation.require_checks_passed(report)
    return snapshots


def ingest_history_feed(
    spark: SparkSession, location: str, output_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Combine the history responses of all regions into ``events``, sorted by start time.

    Failed responses are quarantined with their ``region_uid``; the job fails only if none loads.
    """
    payloads = feed.read_payloads(spark, location, "history")
    validated = materialize(feed.validate_payloads(payloads, settings.alert_type))
    publish(feed.failed_payloads(validated), f"{output_dir}/quarantine")
    validation.require_non_empty(
        validated.filter("verdict = 'ok'"),
        f"No history response loads; see {output_dir}/quarantine",
    )
    events = publish(
        feed.deduplicate_alerts(validated).orderBy(*EVENT_KEY), f"{output_dir}/events"
    )
    validation.require_checks_passed(validation.count_violations(events))
    return events


def merge_sources(
    spark: SparkSession,
    sources: Mapping[str, str],
    output_dir: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert events from ``sources`` (type to location) into ``events`` and return the full table.

    Only events that are new or gain a source flag are written, in one atomic write. Flags are never
    cleared, so the merge is idempotent, independent of source order and safe to interrupt.
    """

    def load(source_type: str) -> DataFrame:
        cache_path = f"{output_dir}/raw_cache/{source_type}"
        load_result = load_source(
            spark, source_type, sources[source_type], settings, cache_path
        )
        publish(load_result.rejected, f"{output_dir}/quarantine/{source_type}")
        flags = {flag: F.lit(flag == SOURCE_FLAGS[source_type]) for flag in _FLAGS}
        return load_result.rows.withColumns(flags)

    incoming = reduce(
        DataFrame.unionByName,
        run_concurrently(spark, *(partial(load, name) for name in sources)),
    )
    flag_schema = ", ".join(f"{flag} BOOLEAN" for flag in _FLAGS)
    events = Table(
        spark,
        f"{output_dir}/events",
        f"started_at TIMESTAMP, region STRING, {flag_schema}",
        key=EVENT_KEY,
        time="started_at",
    )
    flag_count = F.expr(" + ".join(f"int({flag})" for flag in _FLAGS))
    changed_events = (
        events.read(near=incoming, on=EVENT_KEY)
        .withColumn("stored_flags", flag_count)
        .unionByName(incoming.withColumn("stored_flags", F.lit(0)))
        .groupBy(*EVENT_KEY)
        .agg(*(F.max(name).alias(name) for name in [*_FLAGS, "stored_flags"]))
        .filter(flag_count > F.col("stored_flags"))
    )
    events.write(changed_events)
    return events.read()


def _count_copies(load_result: LoadResult) -> DataFrame:
    return load_result.rows.groupBy(*EVENT_KEY).agg(F.count("*").alias("copies"))


def _publish_with_quarantine(
    df: DataFrame, path: str, rejected: DataFrame, output_dir: str
) -> DataFrame:
    published, _ = run_concurrently(
        df.sparkSession,
        lambda: publish(df, path),
        lambda: publish(rejected, f"{output_dir}/quarantine"),
    )
    return published
