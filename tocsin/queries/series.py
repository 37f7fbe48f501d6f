"""Queries for alert count time series, their features and the chronological train/test split."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.functions.clock import HOUR, local_midnight, utc_date
from tocsin.operators import holdout, resample
from tocsin.operators.features import (
    add_features,
    feature_matrix,
    feature_schema,
    target_renames,
)
from tocsin.plans.daily_loads import HourlyCounts
from tocsin.plans.prepare import prepare_series
from tocsin.queries.common import (
    read_archive_events,
    rename_series_to_region,
    resolve_output_folder,
)
from tocsin.settings import DEFAULTS, Settings
from tocsin.sinks.csv_export import export_csv, read_export
from tocsin.sinks.tables import publish
from tocsin.sources.tables import read_table, table_path


def hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overall alert counts as a gap-filled hourly series."""
    return resample.overall_series(read_archive_events(spark, data_dir)).drop(
        "series_name"
    )


def regional_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly alert counts per region, zero-filled over a common time range."""
    return rename_series_to_region(
        resample.regional_series(read_archive_events(spark, data_dir))
    )


def regional_daily_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return alert counts per region and local date, with each day's start time and length."""
    time_zone = settings.time_zone
    daily_df = resample.regional_series(
        read_archive_events(spark, data_dir), resample.local_days(time_zone)
    )
    start, end = (
        local_midnight(F.date_add("local_date", offset), time_zone) for offset in (0, 1)
    )
    return rename_series_to_region(daily_df).select(
        "region",
        "local_date",
        start.alias("day_start"),
        ((F.unix_seconds(end) - F.unix_seconds(start)) / HOUR)
        .cast("int")
        .alias("day_hours"),
        "alert_count",
    )


def regional_counts_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot hourly counts to one column per configured region, plus one for all other regions."""
    regions_df = read_table(spark, data_dir, "feed_regions")
    return resample.pivot_by_region(read_archive_events(spark, data_dir), regions_df)


def hourly_counts_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill regional hourly counts, upsert the latest load and return the stored table."""
    events_df = read_table(spark, data_dir, "alert_events")
    (latest_load_date,) = events_df.agg(utc_date(F.max("loaded_at"))).first()
    counts_table = HourlyCounts(spark, resolve_output_folder(spark, output))
    counts_table.apply(events_df, before=latest_load_date)
    return counts_table.apply(events_df)


def calendar_and_lag_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add calendar and lag features to the overall series, keeping leading rows with null lags."""
    series_df = resample.overall_series(read_archive_events(spark, data_dir))
    return add_features(series_df, settings.lags, settings.time_zone).drop(
        "series_name"
    )


def regional_feature_matrix(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the model-ready feature matrix for every region."""
    series_df = resample.regional_series(read_archive_events(spark, data_dir))
    return rename_series_to_region(
        feature_matrix(series_df, settings.lags, settings.time_zone)
    )


def feature_csv_roundtrip(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Export the overall feature matrix to CSV in local time and read it back with its schema."""
    path = f"{resolve_output_folder(spark, output)}/features"
    series_df = resample.overall_series(read_archive_events(spark, data_dir))
    features_df = feature_matrix(series_df, settings.lags, settings.time_zone)
    export_csv(features_df.drop("series_name"), path, settings.time_zone)
    return read_export(spark, path, feature_schema(settings.lags))


def prepare_series_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Prepare the local CSV exports for forecasting, and return the overall feature matrix."""
    input_path = table_path(data_dir, "alert_csv_lines")
    prepared = prepare_series(
        spark, "local_csv", input_path, resolve_output_folder(spark, output), settings
    )
    return prepared.features.drop("series_name")


def history_prepare_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Prepare the configured regions' history feed in strict mode and return all features."""
    region_uids = [
        row.region_uid for row in read_table(spark, data_dir, "feed_regions").collect()
    ]
    settings = replace(
        settings,
        source_type="history_feed",
        history_regions=region_uids,
        strict=True,
        regional_features=True,
    )
    input_path = table_path(data_dir, "feed_payloads")
    output = resolve_output_folder(spark, output)
    _, overall_df, regional_df = prepare_series(
        spark, settings.source_type, input_path, output, settings
    )
    column_renames = target_renames(settings.target, settings.lags)
    return overall_df.unionByName(regional_df).withColumnsRenamed(column_renames)


def chronological_split(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Summarize the chronological train/test split of each series and feature matrix.

    The underlying rows are written to ``split_rows``, labelled with ``basis`` and ``is_test``.
    """
    series_df = resample.all_series(read_archive_events(spark, data_dir))
    series_split_df = holdout.split(series_df, settings.test_share).withColumn(
        "basis", F.lit("series")
    )
    feature_split_df = holdout.split_features(series_df, settings).withColumn(
        "basis", F.lit("features")
    )
    splits_df = feature_split_df.unionByName(series_split_df, allowMissingColumns=True)
    published_df = publish(
        splits_df, f"{resolve_output_folder(spark, output)}/split_rows"
    )
    return holdout.summarize_splits(published_df, "basis")
