"""Jobs that train, register and promote models."""

from __future__ import annotations

import json
import math
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.functions.barrier import evaluate_once
from tocsin.functions.metrics import METRICS, lower_error_label
from tocsin.functions.prediction import feature_map, predict
from tocsin.models import boosting, linear, per_series, tuning
from tocsin.models.boosting import TreeParams
from tocsin.operators import degradation, holdout, registry, serving
from tocsin.operators.features import feature_names, lag_columns, next_hour_features
from tocsin.operators.validation import ValidationError, require_no_violations
from tocsin.plans import monitor
from tocsin.plans.evaluate import evaluate_baselines, tune
from tocsin.plans.prepare import load_extended_series, prepare_series
from tocsin.plans.stores import DriftReferences, ModelRegistry
from tocsin.session import run_concurrently, materialize
from tocsin.settings import DEFAULTS, Settings
from tocsin.sinks.reports import write_json_lines


def retrain(
    spark: SparkSession,
    source_type: str,
    location: str,
    models: ModelRegistry,
    references: DriftReferences,
    output: str,
    settings: Settings = DEFAULTS,
    extended_location: str | None = None,
) -> DataFrame:
    """Run the scheduled retraining of the production model and return a one-row summary.

    Prepares the series, checks drift, evaluates the baselines and, if enabled, tunes
    hyperparameters. The new model is registered only if all of these succeed. It is then reloaded
    through its pointer and rescored. Only if that check passes are its metrics recorded and
    compared with the previous version's.
    """
    series, features, _ = prepare_series(spark, source_type, location, output, settings)
    overall = series.overall

    def count_drift_alerts() -> int | None:
        if not settings.drift_check:
            return None
        outcomes = monitor.check_drift(features, references, output, settings)
        return outcomes.coalesce(1).filter("outcome = 'alert'").count()

    def train() -> tuple[DataFrame, dict[str, Any]]:
        params, tuning_info = _choose_params(tune(overall, output, settings), settings)
        n_hours = overall.count()
        max_lag = max(lag_columns(settings.lags).values())
        row_counts = {
            "rows_processed": n_hours,
            "rows_features": max(n_hours - max_lag, 0),
        }
        run_info = {"source_type": source_type, **row_counts, **tuning_info}
        tuned_params = tuning.get_tuned_params(tuning.TREES, params)
        return _fit_production(overall, params, run_info, settings), {
            **run_info,
            **tuned_params,
        }

    def evaluate() -> None:
        extended = load_extended_series(spark, source_type, extended_location, settings)
        evaluate_baselines(series, output, settings, extended)

    (model, metadata), drift_alerts, _ = run_concurrently(
        spark, train, count_drift_alerts, evaluate
    )
    version = models.register(model)
    reload_metrics = _verify_serving_model(models, version, overall, settings)
    comparison = _compare_with_predecessor(models, output, settings)
    return _build_summary(
        comparison, {**metadata, **reload_metrics, "drift_alerts": drift_alerts}
    )


def publish_linear_models(
    series: DataFrame, models: ModelRegistry, settings: Settings = DEFAULTS
) -> DataFrame:
    """Register a new ``linear_`` model for each series, and forecast the next hour with it.

    The forecast uses the models reloaded through their pointers, not the ones just fitted.
    """
    features = feature_names(settings.lags)
    model_name = F.concat(F.lit("linear_"), "series_name")
    split_df = holdout.split_features(series, settings)
    fitted = materialize(linear.fit(split_df, features))
    scores = holdout.score(linear.predict_holdout(split_df, fitted, features))
    new_models = fitted.join(scores, "series_name").select(
        model_name.alias("model_name"),
        *METRICS,
        F.lit(features).alias("feature_columns"),
        F.expr("to_json((false AS tuned, n_train, n_test)) AS run_info"),
        linear.artifact(features).alias("artifact"),
    )
    version = models.register(new_models)

    reloaded = models.serving().filter(F.col("model_version") == version)
    active_versions = reloaded.select(*registry.VERSION_KEY, "run_info")
    next_hour_df = next_hour_features(series, settings.lags, settings.time_zone)
    inputs = next_hour_df.withColumn("model_name", model_name).join(
        active_versions, "model_name"
    )
    return serving.predict_rows(materialize(inputs), reloaded, features).selectExpr(
        "series_name",
        *registry.VERSION_KEY,
        "bigint(get_json_object(run_info, '$.n_train')) AS n_train",
        "hour_start AS next_hour",
        "prediction",
    )


def _choose_params(
    trials: DataFrame | None, settings: Settings
) -> tuple[TreeParams, dict]:
    """Return the hyperparameters to fit with and the tuning metadata to store with the version."""
    best = None
    if trials is not None and settings.register_tuned:
        best = trials.filter(
            F.col("is_best") & (F.col("family") == tuning.TREES)
        ).first()
    if best is None:
        return boosting.production_params(settings), {"tuned": False}
    return tuning.sample_tree_trials(settings)[best.trial_no - 1], {
        "tuned": True,
        "n_trials": settings.tuning_trials,
        "best_params": json.loads(best.params),
        "tuning_mae": best.mae,
    }


def _fit_production(
    overall: DataFrame, params: TreeParams, run_info: dict[str, Any], settings: Settings
) -> DataFrame:
    fitted = materialize(boosting.fit(overall, [params], settings)).coalesce(1)
    require_no_violations(
        fitted.filter("error IS NOT NULL").select("error"), "The production fit failed"
    )
    artifact = fitted.select("series_name", "artifact")
    scored = per_series.holdout_scores(fitted).join(artifact, "series_name")
    return scored.select(
        F.lit(settings.production_model).alias("model_name"),
        *METRICS,
        F.lit(feature_names(settings.lags)).alias("feature_columns"),
        F.lit(json.dumps(run_info)).alias("run_info"),
        "artifact",
    )


def _verify_serving_model(
    models: ModelRegistry, version: str, overall: DataFrame, settings: Settings
) -> dict[str, Any]:
    """Verify that the serving model is ``version`` and reproduces its stored holdout MAE."""
    serving_model = materialize(models.serving(settings.production_model)).coalesce(1)
    stored = serving_model.select("model_version", "metrics.mae").first()
    if stored is None or stored.model_version != version:
        raise ValidationError(
            f"Version {version} was saved, but the pointer does not load it"
        )
    _, test_df = holdout.split_train_test(holdout.split_features(overall, settings))
    inputs = feature_map({name: F.col(name) for name in feature_names(settings.lags)})
    with_model = test_df.withColumn(
        "artifact", serving_model.select("artifact").scalar()
    )
    prediction = evaluate_once(predict(F.col("artifact"), inputs))
    score = holdout.score(with_model.withColumn("prediction", prediction)).first()
    if not math.isclose(score.mae, stored.mae, abs_tol=1e-9):
        raise ValidationError(
            f"Reloaded, {version} has an MAE of {score.mae}, not {stored.mae}"
        )
    return {"n_train": score.n_train, "n_test": score.n_test, "reloaded_mae": score.mae}


def _compare_with_predecessor(
    models: ModelRegistry, output: str, settings: Settings
) -> DataFrame:
    """Record the latest version's metrics and write an A/B comparison with its predecessor.

    The lookup runs after registration so that it finds the version's actual predecessor.
    """
    versions = models.versions().filter(
        F.col("model_name") == settings.production_model
    )
    paired = materialize(
        registry.latest_with_predecessor(registry.scored_versions(versions))
    )
    if settings.monitoring:
        monitor.record_checks(paired, output, settings)
    write_json_lines(
        degradation.compare_with_predecessor(paired), f"{output}/ab_evaluation"
    )
    return degradation.with_alerts(paired, settings.degradation_threshold)


def _build_summary(comparison: DataFrame, metadata: dict[str, Any]) -> DataFrame:
    cols = {
        "bigint": ["rows_processed", "rows_features", "n_train", "n_test"],
        "int": ["drift_alerts", "n_trials", "n_estimators", "max_depth"],
        "double": ["learning_rate", "subsample", "tuning_mae", "reloaded_mae"],
    }
    return comparison.select(
        *registry.VERSION_KEY,
        *(
            F.lit(metadata.get(col)).cast(dtype).alias(col)
            for dtype in cols
            for col in cols[dtype]
        ),
        "mae",
        "previous_version",
        F.expr("previous.mae AS previous_mae"),
        F.expr(
            "if(previous IS NULL, NULL, array_contains(alerts.metric, 'mae')) AS mae_degraded"
        ),
        lower_error_label(F.col("mae"), F.col("previous.mae"), "new", "previous").alias(
            "winner"
        ),
    )
