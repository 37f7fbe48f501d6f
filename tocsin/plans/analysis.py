"""Analysis pipeline: prepare a source, evaluate baselines and optionally tune hyperparameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.operators import resample
from tocsin.plans.evaluate import evaluate_baselines, tune
from tocsin.plans.prepare import load_extended_series, prepare_series
from tocsin.session import run_concurrently
from tocsin.settings import DEFAULTS, Settings


def run_analysis(
    spark: SparkSession,
    source_type: str,
    location: str,
    output_dir: str,
    settings: Settings = DEFAULTS,
    extended_location: str | None = None,
) -> DataFrame:
    """Run all stages, write to ``output_dir`` and return a one-row summary. Raise if a stage fails.

    ``extended_location`` points to a longer history of the same source type for the seasonal model.
    """
    series, features, _ = prepare_series(
        spark, source_type, location, output_dir, settings
    )
    extended_series = load_extended_series(
        spark, source_type, extended_location, settings
    )
    scores, _ = run_concurrently(
        spark,
        lambda: evaluate_baselines(series, output_dir, settings, extended_series),
        lambda: tune(series.overall, output_dir, settings),
    )

    mae_summary = resample.filter_overall(scores).selectExpr(
        "max(mae) FILTER (WHERE model = 'seasonal_naive') AS seasonal_naive_mae",
        "min((mae, model)).model AS best_model",
        "min(mae) AS best_mae",
    )
    return mae_summary.select(
        series.overall.agg(F.sum("alert_count")).scalar().alias("events"),
        series.overall.agg(F.count("*")).scalar().alias("processed_rows"),
        features.agg(F.count("*")).scalar().alias("feature_rows"),
        series.regions.agg(F.count("*")).scalar().alias("regions"),
        "*",
    )
