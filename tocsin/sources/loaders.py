"""A single entry point for loading every type of alert source."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.operators import validation
from tocsin.session import materialize
from tocsin.settings import DEFAULTS, Settings
from tocsin.sinks.csv_export import export_alerts
from tocsin.sources import csv_files, feed
from tocsin.sources.tables import read_table_from_path

_REMOTE_SOURCES = ("remote_csv", "active_feed", "history_feed")


class LoadResult(NamedTuple):
    """The valid and rejected records loaded from a source.

    ``rows`` holds the valid ``(started_at, region)`` pairs, including duplicates. ``rejected``
    holds the rest in a source-specific schema, each with a ``reason``. ``is_polled`` marks a source
    polled per region, where overlaps and partial failures are expected: its rows are deduplicated,
    and its rejected records are not treated as errors.
    """

    rows: DataFrame
    rejected: DataFrame
    is_polled: bool = False


def load_source(
    spark: SparkSession,
    source_type: str,
    location: str | None,
    settings: Settings = DEFAULTS,
    cache_path: str | None = None,
) -> LoadResult:
    """Read and parse the data at ``location`` with the loader for ``source_type``.

    Alerts from a remote source overwrite the CSV export at ``cache_path``, if given, before any
    downstream validation.
    """
    if source_type not in LOADERS:
        raise ValueError(
            f"Unknown source type {source_type!r}; expected one of {list(LOADERS)}"
        )
    result = LOADERS[source_type](spark, location, settings)
    if cache_path and source_type in _REMOTE_SOURCES:
        export_alerts(result.rows, cache_path, settings)
    return result


def validate_lines(raw: DataFrame, source_type: str, settings: Settings) -> DataFrame:
    """Validate and materialize raw CSV rows, using the configured or source-default time format."""
    default_format = "offset" if source_type in _REMOTE_SOURCES else "wall"
    time_format = (
        default_format if settings.time_format == "by_source" else settings.time_format
    )
    return materialize(csv_files.validate_rows(raw, time_format, settings.time_zone))


def split_valid_and_rejected(validated: DataFrame) -> LoadResult:
    """Split validated CSV rows into valid and rejected records."""
    return LoadResult(
        validated.filter("reason IS NULL").select(*validation.EVENT_KEY),
        validated.filter("reason IS NOT NULL").select(
            "file_id", "line_no", "reason", "line_text"
        ),
    )


def _load_archive(
    spark: SparkSession, location: str | None, settings: Settings
) -> LoadResult:
    if not location:
        raise ValueError("No source location is given for the archive")
    # An explicit schema would read a missing column as nulls, so validate the stored schema first.
    raw = spark.read.parquet(location)
    validation.require_columns(raw, validation.EVENT_KEY)
    validation.require_timestamp_type(raw, "started_at")
    archive = read_table_from_path(spark, location, "alert_events")
    valid_alerts = validation.valid_rows(archive).select(*validation.EVENT_KEY)
    return LoadResult(valid_alerts, validation.invalid_rows(archive))


def _load_local_csv(
    spark: SparkSession, location: str | None, settings: Settings
) -> LoadResult:
    raw = csv_files.parse_lines(
        csv_files.read_lines(spark, location, "local_csv"), settings
    )
    return split_valid_and_rejected(validate_lines(raw, "local_csv", settings))


def _load_remote_csv(
    spark: SparkSession, location: str | None, settings: Settings
) -> LoadResult:
    lines = csv_files.read_lines(spark, location, "remote_csv")
    raw = csv_files.parse_lines(lines, settings, settings.column_map)
    return split_valid_and_rejected(validate_lines(raw, "remote_csv", settings))


def _load_feed(
    endpoint: str, spark: SparkSession, location: str | None, settings: Settings
) -> LoadResult:
    payloads = feed.read_payloads(spark, location, endpoint)
    is_history = endpoint == "history"
    if is_history and settings.history_regions is not None:
        payloads = payloads.filter(
            F.col("region_uid").isin(list(settings.history_regions))
        )
    validated = materialize(feed.validate_payloads(payloads, settings.alert_type))
    valid_alerts = feed.explode_alerts(validated).select(*validation.EVENT_KEY)
    rows = valid_alerts.distinct() if is_history else valid_alerts
    return LoadResult(rows, feed.failed_payloads(validated), is_polled=is_history)


LOADERS = {
    "archive": _load_archive,
    "local_csv": _load_local_csv,
    "remote_csv": _load_remote_csv,
    "active_feed": partial(_load_feed, "active"),
    "history_feed": partial(_load_feed, "history"),
}
