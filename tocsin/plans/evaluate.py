"""Jobs that evaluate forecasting models on the chronological holdout set and write reports."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tocsin.functions.metrics import METRICS, lower_error_label
from tocsin.models import (
    arima,
    autoregressive,
    boosting,
    linear,
    naive,
    per_series,
    tuning,
)
from tocsin.models.arima import ArimaOrder
from tocsin.operators import holdout
from tocsin.operators.resample import OVERALL, SeriesSet, filter_overall
from tocsin.operators.validation import ValidationError, require_non_empty
from tocsin.session import run_concurrently, materialize
from tocsin.settings import DEFAULTS, Settings
from tocsin.sinks import reports


def report_skipped(scores: DataFrame, series: DataFrame, output_dir: str) -> DataFrame:
    """Write unscored series to ``skipped`` with a reason, and return the remaining scores."""
    series_names = series.select("series_name").distinct()
    return _write_and_drop_skipped(
        materialize(holdout.with_skip_reasons(scores, series_names)), output_dir
    )


def report_holdout(predictions: DataFrame, output_dir: str) -> DataFrame:
    """Write error metrics for the non-null holdout ``predictions``. Raise if there are none."""
    predictions = materialize(predictions.filter("prediction IS NOT NULL"))
    require_non_empty(
        predictions, f"No model was fitted; that takes {holdout.MIN_ROWS} feature rows"
    )
    reports.write_json_lines(
        holdout.score(predictions), f"{output_dir}/holdout_metrics"
    )
    return predictions


def evaluate_baselines(
    series: SeriesSet,
    output_dir: str,
    settings: Settings = DEFAULTS,
    extended_series: DataFrame | None = None,
) -> DataFrame:
    """Score six baselines on the overall series and two on every region, and write the reports.

    ``extended_series`` is a longer overall series for the seasonal model. The job fails if an
    overall model cannot be scored, which happens with under 30 hours of data at default settings.
    Regional models that cannot be scored are listed in ``skipped``. The summary notes any overall
    model that was only partially fitted.
    """
    common_scorers = {
        "seasonal_naive": naive.holdout_scores,
        "boosted_min_leaf": boosting.min_leaf_scores,
    }
    overall_scorers = {
        "linear_regression": _linear_scores,
        "boosted_trees": _production_scores,
        "ar1": _arima_scores,
        "seasonal_ar": _seasonal_scores,
    }

    def evaluate(
        scorers: dict[str, Callable], df: DataFrame, series_names: DataFrame
    ) -> DataFrame:
        """Run all ``scorers`` in a single query plan so that common stages are reused."""
        input_overrides = (
            {} if extended_series is None else {"seasonal_ar": extended_series}
        )
        scores = (
            scorer(input_overrides.get(model, df), settings).withColumn(
                "model", F.lit(model)
            )
            for model, scorer in scorers.items()
        )
        all_scores = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), scores
        )
        expected_keys = series_names.withColumn(
            "model", F.explode(F.lit(list(scorers)))
        )
        return materialize(holdout.with_skip_reasons(all_scores, expected_keys))

    spark = series.overall.sparkSession
    overall_name = spark.sql(f"VALUES ('{OVERALL}') AS names(series_name)")
    overall, regional = run_concurrently(
        spark,
        lambda: evaluate(
            common_scorers | overall_scorers, series.overall, overall_name
        ),
        lambda: evaluate(common_scorers, series.regional, series.regions),
    )
    diagnostics = overall.select("model", "skip_reason", "caveat").collect()
    if failed := {model: reason for model, reason, _ in sorted(diagnostics) if reason}:
        raise ValidationError(f"Not every overall baseline could be scored: {failed}")
    notes = [
        f"`{model}`: {caveat}" for model, _, caveat in sorted(diagnostics) if caveat
    ]

    columns = ["series_name", "model", "n_train", "n_test", *METRICS, "skip_reason"]
    scores = _write_and_drop_skipped(
        overall[columns].union(regional[columns]), output_dir
    )
    reports.write_evaluation(scores, output_dir, settings.project_name, notes)
    return scores


def regional_dashboard(series: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Compare the holdout MAE of the two regional models for each series scored by both."""
    naive_scores = naive.holdout_scores(series, settings).selectExpr(
        "series_name", "mae AS seasonal_naive_mae"
    )
    boosted_scores = boosting.min_leaf_scores(series, settings).selectExpr(
        "series_name", "mae AS boosted_mae"
    )
    best_model = lower_error_label(
        F.col("seasonal_naive_mae"), F.col("boosted_mae"), "seasonal_naive", "boosted"
    )
    return naive_scores.join(boosted_scores, "series_name").withColumn(
        "best_model", best_model
    )


def tune(
    series: DataFrame, output_dir: str, settings: Settings = DEFAULTS
) -> DataFrame | None:
    """If enabled, tune hyperparameters on the overall series, then report and return the trials."""
    if not settings.tuning:
        return None
    trials = materialize(
        tuning.search(filter_overall(series), settings).drop("series_name")
    )
    reports.write_tuning(
        trials, list(tuning.TUNED_PARAMS), f"{output_dir}/tuning_results"
    )
    return trials


def _write_and_drop_skipped(results: DataFrame, output_dir: str) -> DataFrame:
    key_cols = [name for name in ("series_name", "model") if name in results.columns]
    skipped = results.filter("skip_reason IS NOT NULL").select(*key_cols, "skip_reason")
    reports.write_json_lines(skipped, f"{output_dir}/skipped")
    return results.filter("skip_reason IS NULL").drop("skip_reason")


def _linear_scores(series: DataFrame, settings: Settings) -> DataFrame:
    return holdout.score(linear.holdout_predictions(series, settings))


def _production_scores(series: DataFrame, settings: Settings) -> DataFrame:
    fits = boosting.fit(series, [boosting.production_params(settings)], settings)
    return per_series.holdout_scores(fits)


def _arima_scores(series: DataFrame, settings: Settings) -> DataFrame:
    """Score ARIMA, fitted in closed form for the default order, otherwise by maximum likelihood."""
    order = ArimaOrder(
        *settings.arima_order, *settings.arima_seasonal_order, settings.season
    )
    if order == ArimaOrder(p=1, period=settings.season):
        return autoregressive.ar1_scores(series, settings)
    return _mle_arima_scores(series, order, settings)


def _seasonal_scores(series: DataFrame, settings: Settings) -> DataFrame:
    order = ArimaOrder(*settings.arima_order, *settings.seasonal_order, settings.season)
    if order != ArimaOrder(p=1, sp=1, period=settings.season):
        return _mle_arima_scores(series, order, settings)
    scores = autoregressive.seasonal_ar_scores(
        series, settings, min_train=settings.season
    )
    caveat = "no training row has all seasonal lags, so only the first lag was fitted."
    return scores.withColumn(
        "caveat", F.when(F.col("n_train") <= settings.season + 1, caveat)
    )


def _mle_arima_scores(
    series: DataFrame, order: ArimaOrder, settings: Settings
) -> DataFrame:
    caveat = F.when(~F.col("converged"), "the likelihood search did not converge.")
    return arima.holdout_scores(series, order, settings).withColumn("caveat", caveat)
