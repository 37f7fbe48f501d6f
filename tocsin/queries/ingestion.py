"""Alert ingestion, validation and profiling queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tocsin.operators import profiling, validation
from tocsin.plans import ingest
from tocsin.queries.common import resolve_output_folder
from tocsin.session import materialize
from tocsin.settings import DEFAULTS, Settings
from tocsin.sources import csv_files, feed
from tocsin.sources.tables import read_table, table_path


def local_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Ingest the local CSV exports and return distinct alerts with their source line counts."""
    lines_path = table_path(data_dir, "alert_csv_lines")
    return ingest.ingest_local_csv(
        spark, lines_path, resolve_output_folder(spark, output), settings
    )


def remote_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Ingest alerts from the publisher's CSV files, with local times and source line counts."""
    lines_path = table_path(data_dir, "alert_csv_lines")
    return ingest.ingest_remote_csv(
        spark, lines_path, resolve_output_folder(spark, output), settings
    )


def mixed_time_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Ingest alerts from all CSV files, accepting mixed timestamp formats."""
    lines_path = table_path(data_dir, "alert_csv_lines")
    return ingest.ingest_mixed_csv(
        spark, lines_path, resolve_output_folder(spark, output), settings
    )


def csv_file_verdicts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the first rule that would fail an all-or-nothing load of each local CSV file."""
    return csv_files.validate_files(_read_local_lines(spark, data_dir), settings)


def localize_wall_times(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Convert local CSV wall-clock times to UTC, unless DST makes them ambiguous or nonexistent."""
    parsed = csv_files.parse_lines(_read_local_lines(spark, data_dir), settings)
    return csv_files.resolve_wall_times(parsed, settings.time_zone)


def feed_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Extract the raw records from every parseable feed response."""
    payloads = read_table(spark, data_dir, "feed_payloads")
    return ingest.ingest_feed_records(payloads, resolve_output_folder(spark, output))


def feed_payload_verdicts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the validation result and record counts for each feed response."""
    validated = feed.validate_payloads(
        read_table(spark, data_dir, "feed_payloads"), settings.alert_type
    )
    return validated.select(
        "payload_id", "endpoint", "verdict", "records", "kept_records"
    ).distinct()


def active_feed_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Ingest alerts from the active feed, flagging duplicates within each snapshot."""
    payloads_path = table_path(data_dir, "feed_payloads")
    return ingest.ingest_active_feed(
        spark, payloads_path, resolve_output_folder(spark, output), settings
    )


def history_feed_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Ingest and deduplicate history feed alerts, keeping the earliest payload's ID for each."""
    payloads_path = table_path(data_dir, "feed_payloads")
    return ingest.ingest_history_feed(
        spark, payloads_path, resolve_output_folder(spark, output), settings
    )


def history_load_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize history feed fetches, failures and event counts for each configured region."""
    payloads = feed.read_payloads(
        spark, table_path(data_dir, "feed_payloads"), "history"
    )
    validated = materialize(
        feed.validate_payloads(payloads, settings.alert_type).drop("body")
    )
    return feed.fetch_report(validated, read_table(spark, data_dir, "feed_regions"))


def source_merge(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Merge all four sources with the archive and flag where each alert was found."""
    output = resolve_output_folder(spark, output)
    lines_path = table_path(data_dir, "alert_csv_lines")
    payloads_path = table_path(data_dir, "feed_payloads")
    source_paths = {
        "local_csv": lines_path,
        "remote_csv": lines_path,
        "active_feed": payloads_path,
        "history_feed": payloads_path,
    }
    ingest.merge_sources(
        spark, {"archive": table_path(data_dir, "alert_events")}, output
    )
    return ingest.merge_sources(spark, source_paths, output, settings)


def load_contract_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values and duplicate alerts per source and load date."""
    return validation.check_loads(
        spark.read.parquet(table_path(data_dir, "alert_events"))
    )


def duplicate_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate alerts in the archive, with their sources."""
    return validation.find_duplicate_alerts(read_table(spark, data_dir, "alert_events"))


def exploration_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw archive row counts and time ranges, overall and per region, ranked by count."""
    return profiling.summarize_archive(read_table(spark, data_dir, "alert_events"))


def approx_distinct_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct alert count per region without deduplicating the archive."""
    return profiling.estimate_event_counts(read_table(spark, data_dir, "alert_events"))


def _read_local_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_files.read_lines(
        spark, table_path(data_dir, "alert_csv_lines"), "local_csv"
    )
