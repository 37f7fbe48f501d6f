"""Model lifecycle queries: retraining, registry, degradation, A/B comparison and rollback."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.functions.clock import DAY, period_start
from tocsin.functions.metrics import METRICS
from tocsin.operators import degradation, registry, serving
from tocsin.operators.resample import all_series, regional_series
from tocsin.plans import challenge, monitor
from tocsin.plans.release import check_releases
from tocsin.plans.retrain import publish_linear_models, retrain
from tocsin.plans.stores import DriftReferences, ModelRegistry
from tocsin.queries.common import (
    read_archive_events,
    rename_series_to_region,
    resolve_output_folder,
)
from tocsin.session import materialize
from tocsin.settings import DEFAULTS, Settings
from tocsin.sinks.reports import write_json_lines
from tocsin.sources.tables import read_table, table_path


def retrain_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Retrain and register the production model; return one row comparing it to its predecessor."""
    return _retrain(spark, data_dir, output, settings).select(
        *registry.VERSION_KEY,
        "rows_processed",
        "rows_features",
        "drift_alerts",
        "mae",
        "previous_version",
        "previous_mae",
        "mae_degraded",
        "winner",
    )


def retrain_tuned_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Retrain with tuning; return one row with the best hyperparameters and reloaded model MAE."""
    return _retrain(spark, data_dir, output, replace(settings, tuning=True)).selectExpr(
        *registry.VERSION_KEY,
        "previous_version",
        "n_train",
        "n_test",
        "n_trials",
        "n_estimators",
        "max_depth",
        "learning_rate",
        "subsample",
        "tuning_mae",
        "reloaded_mae AS mae",
    )


def regional_model_publish(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Register a linear model for each region, and forecast the next hour with it."""
    series = regional_series(read_archive_events(spark, data_dir))
    model_registry = ModelRegistry(spark, resolve_output_folder(spark, output))
    return rename_series_to_region(
        publish_linear_models(series, model_registry, settings)
    )


def registry_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each model's versions, newest first, with normalized metadata and metric names."""
    return registry.list_versions(_versions(spark, data_dir))


def registry_serving_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's serving pointer, load status and two latest versions."""
    promotions = read_table(spark, data_dir, "model_promotions")
    return registry.serving_status(_versions(spark, data_dir), promotions)


def serving_model_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's serving version, promotion time, features, metrics and run details."""
    promotions = read_table(spark, data_dir, "model_promotions")
    return registry.serving_metadata(_versions(spark, data_dir), promotions)


def registry_pointer_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill each model's serving version history, then merge in the last day's promotions."""
    promotions = read_table(spark, data_dir, "model_promotions")
    last_day_start = promotions.agg(period_start(F.max("promoted_at"), DAY)).scalar()
    audit = monitor.PointerAudit(spark, resolve_output_folder(spark, output))
    audit.merge(promotions.filter(F.col("promoted_at") < last_day_start))
    return audit.merge(promotions)


def metric_degradation_alerts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the metrics that degraded by over 15% between each model's two latest versions."""
    return degradation.current_alerts(
        _versions(spark, data_dir), settings.degradation_threshold
    )


def monitoring_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Check every version against its predecessor, and return the metrics history."""
    versions = _versions(spark, data_dir)
    output = resolve_output_folder(spark, output)
    return monitor.monitor_registry(versions, output, settings).drop("recorded_at")


def rollback_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Roll back degraded models whose predecessor is better; return one row per promoted model."""
    return monitor.roll_back(
        ModelRegistry(spark, resolve_output_folder(spark, output), data_dir), settings
    )


def registry_ab_comparison(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare each version with its predecessor using the MAE stored in the registry."""
    version_pairs = registry.with_predecessor(
        registry.scored_versions(_versions(spark, data_dir))
    )
    return _report_ab(
        degradation.compare_with_predecessor(version_pairs), "label", output
    )


def holdout_ab_comparison(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compare each model's two latest versions on the same current holdout."""
    series = all_series(read_archive_events(spark, data_dir))
    comparisons = serving.compare_on_holdout(
        series, _versions(spark, data_dir), settings
    )
    return _report_ab(comparisons, "version", output)


def challenger_ab_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compare a new linear model to each series' serving model on a shared holdout, per metric."""
    series = all_series(read_archive_events(spark, data_dir))
    output = resolve_output_folder(spark, output)
    challenger = challenge.fresh_linear("challenger")
    champion = challenge.registered_variant(
        "serving", ModelRegistry(spark, output, data_dir)
    )
    comparisons = challenge.challenge(
        series, challenger, champion, output, METRICS, settings
    )
    return comparisons.select(
        "series_name",
        "primary_metric",
        "value_a",
        "value_b",
        "winner",
        "delta",
        "relative_delta",
    )


def release_check_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Check whether each production model release loaded and met the service's SLOs."""
    request_log = read_table(spark, data_dir, "request_log")
    output = resolve_output_folder(spark, output)
    promotions = read_table(spark, data_dir, "model_promotions")
    results = check_releases(
        request_log, _versions(spark, data_dir), promotions, output, settings
    )
    return results.drop("promoted_at", "model_name", "messages")


def _versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_versions")


def _retrain(
    spark: SparkSession, data_dir: str, output: str | None, settings: Settings
) -> DataFrame:
    output = resolve_output_folder(spark, output)
    model_registry = ModelRegistry(spark, output, data_dir)
    references = DriftReferences(spark, output, data_dir)
    archive_path = table_path(data_dir, "alert_events")
    return retrain(
        spark, "archive", archive_path, model_registry, references, output, settings
    )


def _report_ab(
    comparisons: DataFrame, column_prefix: str, output: str | None
) -> DataFrame:
    comparisons = materialize(comparisons)
    output = resolve_output_folder(comparisons.sparkSession, output)
    write_json_lines(comparisons, f"{output}/ab_evaluation")
    return comparisons.selectExpr(
        "model_name",
        f"{column_prefix}_a",
        f"{column_prefix}_b",
        "metrics_a.mae AS mae_a",
        "metrics_b.mae AS mae_b",
        "winner",
        "delta",
        "relative_delta",
    )
