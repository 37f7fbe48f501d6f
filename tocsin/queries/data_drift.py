"""Data drift queries that compare alert features with saved reference statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tocsin.operators import drift
from tocsin.operators.features import feature_matrix
from tocsin.operators.resample import all_series, overall_series, regional_series
from tocsin.plans.monitor import check_drift
from tocsin.plans.stores import DriftReferences
from tocsin.queries.common import (
    read_archive_events,
    rename_series_to_region,
    resolve_output_folder,
)
from tocsin.settings import DEFAULTS, Settings
from tocsin.sources.tables import read_table


def drift_check_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compare overall feature means with the reference means, seeding them if none exist."""
    output = resolve_output_folder(spark, output)
    series = overall_series(read_archive_events(spark, data_dir))
    features = feature_matrix(series, settings.lags, settings.time_zone)
    outcomes = check_drift(
        features, DriftReferences(spark, output, data_dir), output, settings
    )
    return outcomes.drop("series_name")


def regional_drift_check(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compare each region's feature means with its reference means, seeding them if none exist."""
    output = resolve_output_folder(spark, output)
    series = regional_series(read_archive_events(spark, data_dir))
    features = feature_matrix(series, settings.lags, settings.time_zone)
    references = DriftReferences(spark, output, data_dir)
    outcomes = check_drift(features, references, output, settings, per_series=True)
    return rename_series_to_region(outcomes).drop("message")


def weekly_drift_timeline(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the mean hourly count per region and week with the reference as of that week."""
    series = regional_series(read_archive_events(spark, data_dir))
    references = read_table(spark, data_dir, "drift_references")
    return rename_series_to_region(drift.weekly_timeline(series, references, settings))


def what_if_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check whether five times the alert count would exceed the drift threshold for each series."""
    series = all_series(read_archive_events(spark, data_dir))
    features = feature_matrix(series, settings.lags, settings.time_zone)
    references = read_table(spark, data_dir, "drift_references")
    return drift.surge_sensitivity(
        features, references, threshold=settings.drift_threshold
    )
