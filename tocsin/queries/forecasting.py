"""Forecasting baselines, holdout evaluation and reporting jobs."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.functions.metrics import METRICS
from tocsin.models import (
    arima,
    autoregressive,
    boosting,
    linear,
    naive,
    per_series,
    pooled,
)
from tocsin.models.arima import ArimaOrder
from tocsin.operators import holdout
from tocsin.operators.ordering import with_row_number
from tocsin.operators.resample import (
    SeriesSet,
    all_series,
    overall_series,
    regional_counts,
    regional_series,
)
from tocsin.plans import evaluate
from tocsin.plans.analysis import run_analysis
from tocsin.queries.common import (
    read_archive_events,
    rename_series_to_region,
    resolve_output_folder,
)
from tocsin.session import materialize
from tocsin.settings import DEFAULTS, Settings
from tocsin.sinks import reports
from tocsin.sources.tables import table_path

DAILY_ARMA = ArimaOrder(p=1, q=1, sp=1, sq=1, period=24)
_PREDICTION = ("hour_start", "alert_count", "prediction")


def seasonal_naive_holdout(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Evaluate the seasonal-naive baseline (same hour, previous day) on each series' holdout."""
    series = all_series(read_archive_events(spark, data_dir))
    scores = naive.holdout_scores(series, settings)
    return evaluate.report_skipped(scores, series, resolve_output_folder(spark, output))


def seasonal_naive_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast the next 24 hours of each series by repeating its last 24 hours."""
    return naive.forecast(
        all_series(read_archive_events(spark, data_dir)), season=settings.season
    )


def ar1_holdout(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit an AR(1) model per series and evaluate its multi-step forecast on the holdout."""
    return autoregressive.ar1_scores(
        all_series(read_archive_events(spark, data_dir)), settings
    )


def seasonal_ar_holdout(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit a multiplicative seasonal AR model per series and evaluate it on the holdout."""
    return autoregressive.seasonal_ar_scores(
        all_series(read_archive_events(spark, data_dir)), settings
    )


def seasonal_arima_holdout(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    order: ArimaOrder = DAILY_ARMA,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit a seasonal ARIMA per series by maximum likelihood and evaluate it on the holdout."""
    series = all_series(read_archive_events(spark, data_dir))
    scores = arima.holdout_scores(series, order, settings)
    return evaluate.report_skipped(scores, series, resolve_output_folder(spark, output))


def ar_order_search(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Select each series' AR order, differencing and seasonal term by lowest holdout error."""
    series = all_series(read_archive_events(spark, data_dir))
    best_orders = autoregressive.select_best_orders(
        autoregressive.order_scores(series, settings)
    )
    results = evaluate.report_skipped(
        best_orders, series, resolve_output_folder(spark, output)
    )
    return results.drop("n_train", "n_test")


def linear_holdout_predictions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Predict each holdout hour of the overall series with the linear baseline."""
    series = overall_series(read_archive_events(spark, data_dir))
    predictions = linear.holdout_predictions(series, settings)
    return evaluate.report_holdout(
        predictions, resolve_output_folder(spark, output)
    ).select(*_PREDICTION)


def regional_linear_holdout(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit a linear regression per region and return its holdout error."""
    series = regional_series(read_archive_events(spark, data_dir))
    return rename_series_to_region(
        holdout.score(linear.holdout_predictions(series, settings))
    )


def daily_retrain_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backtest each region's linear model with daily retraining and return the next-day error."""
    series = regional_series(read_archive_events(spark, data_dir))
    return rename_series_to_region(linear.daily_backtest(series, settings))


def boosted_holdout_predictions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Predict each holdout hour of the overall series with the production model."""
    series = overall_series(read_archive_events(spark, data_dir))
    fit = boosting.fit(series, [boosting.production_params(settings)], settings)
    predictions = per_series.holdout_predictions(fit)
    return evaluate.report_holdout(
        predictions, resolve_output_folder(spark, output)
    ).select(*_PREDICTION)


def regional_boosted_holdout(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit boosted trees per region and return the training and holdout errors."""
    series = regional_series(read_archive_events(spark, data_dir))
    scores = boosting.min_leaf_scores(series, settings)
    return rename_series_to_region(
        evaluate.report_skipped(scores, series, resolve_output_folder(spark, output))
    )


def pooled_boosted_holdout(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit a single boosted model on all regions and return the holdout error per region."""
    series = regional_series(read_archive_events(spark, data_dir))
    return rename_series_to_region(
        holdout.score(pooled.holdout_predictions(series, settings))
    )


def regional_mae_pivot(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare seasonal-naive and boosted holdout MAE per region and report which is lower."""
    series = regional_series(read_archive_events(spark, data_dir))
    return rename_series_to_region(evaluate.regional_dashboard(series, settings))


def evaluation_report_markdown(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the evaluation summary of the seasonal-naive baseline, and return its table rows."""
    scores = naive.holdout_scores(
        all_series(read_archive_events(spark, data_dir)), settings
    )
    scores = materialize(scores.withColumn("model", F.lit("seasonal_naive")))
    reports.write_evaluation(
        scores, resolve_output_folder(spark, output), settings.project_name
    )
    rows = with_row_number(
        reports.format_summary_rows(scores), "row_no", "section", ["label"]
    )
    return rows.select("series_name", "section", "row_no", *METRICS, "line_text")


def baseline_evaluation_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score all baselines on the archive, write the reports, and return the scores."""
    series = SeriesSet.from_counts(
        regional_counts(read_archive_events(spark, data_dir))
    )
    return evaluate.evaluate_baselines(
        series, resolve_output_folder(spark, output), settings
    )


def tuning_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Tune tree hyperparameters and ARIMA orders, write the report, and return the trials."""
    series = overall_series(read_archive_events(spark, data_dir))
    trials = evaluate.tune(
        series, resolve_output_folder(spark, output), replace(settings, tuning=True)
    )
    return trials.drop("converged")


def analysis_run_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run the full analysis on the local CSV exports and return a one-row summary."""
    lines_path = table_path(data_dir, "alert_csv_lines")
    return run_analysis(
        spark, "local_csv", lines_path, resolve_output_folder(spark, output), settings
    )
