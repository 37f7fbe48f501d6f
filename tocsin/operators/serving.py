"""Apply registered models to the hourly series that they forecast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tocsin.functions.clock import (
    HOUR,
    MICROS_PER_SECOND,
    add_seconds,
    calendar_features,
    period_start,
)
from tocsin.functions.metrics import error_metrics
from tocsin.functions.prediction import feature_map, predict
from tocsin.models import bulk
from tocsin.operators import degradation, holdout, registry
from tocsin.operators.features import TARGET, feature_names, lag_columns
from tocsin.operators.ordering import with_prefix_length
from tocsin.operators.validation import require_columns
from tocsin.session import materialize, materialize_columnar, repartition_for_compute
from tocsin.settings import DEFAULTS, Settings


def predict_rows(
    df: DataFrame, versions: DataFrame, feature_columns: Sequence[str]
) -> DataFrame:
    """Replace the ``feature_columns`` of each hourly row with its model version's ``prediction``.

    ``df`` is read twice and should be cheap to read.
    """
    inputs = F.array(feature_map({name: F.col(name) for name in feature_columns}))
    with_inputs = df.withColumn("inputs", inputs).drop(*feature_columns)
    scored = bulk.with_predictions(with_inputs, versions, ["hour_start"])
    return scored.selectExpr("* EXCEPT (predictions)", "predictions[0] AS prediction")


def predict_with_active_versions(
    features: DataFrame,
    versions: DataFrame,
    promotions: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score each feature row with the ``model_version`` that was active at the start of its hour.

    Rows before their model's first promotion are dropped, and an unloadable version gives a null
    ``prediction``. Raises an error if a version in use needs a column that ``features`` lacks.
    """
    require_columns(features, ["series_name", "hour_start", TARGET])
    version_features = registry.filter_loadable(versions).select(
        *registry.VERSION_KEY, "feature_columns"
    )
    promoted_versions = promotions.join(version_features, registry.VERSION_KEY, "left")
    with_version = materialize_columnar(
        _with_active_pointer(
            features, _build_pointer_timelines(promoted_versions, settings)
        )
    )
    required_features = [
        name
        for (name,) in with_version.select(F.explode("feature_columns"))
        .distinct()
        .collect()
    ]
    require_columns(features, required_features)

    output_columns = ["series_name", "hour_start", "model_version", TARGET]
    loadable = with_version.filter("feature_columns IS NOT NULL").select(
        *output_columns, "model_name", *required_features
    )
    unloadable = with_version.filter("feature_columns IS NULL").select(*output_columns)
    scored = predict_rows(loadable, versions, required_features).select(
        *output_columns, "prediction"
    )
    return scored.unionByName(unloadable, allowMissingColumns=True)


def recursive_forecast(
    counts: DataFrame,
    models: DataFrame,
    settings: Settings = DEFAULTS,
    horizon: int = 24,
) -> DataFrame:
    """Forecast ``horizon`` hours past the latest hour of ``counts`` for each series with a model.

    Lags within the horizon use earlier predictions; other lags use the observed count, or 0 if that
    hour has no row. The recursion runs as a single expression on one row per series.
    """
    lags = lag_columns(settings.lags)
    max_lag = max(lags.values())
    recent_counts = (
        counts.withColumn("last_hour", counts.agg(F.max("hour_start")).scalar())
        .selectExpr(
            "*",
            f"(unix_seconds(last_hour) - unix_seconds(hour_start)) DIV {HOUR} AS age",
        )
        .groupBy("series_name", "last_hour")
        .agg(
            F.expr(
                f"collect_list((age, alert_count)) FILTER (WHERE age < {max_lag}) AS known"
            )
        )
        .withColumn(
            "model_name", registry.model_name_for_series(settings.production_model)
        )
    )
    # History is ordered newest first, so at each step lag k is element k (1-based).
    history = F.expr(
        f"transform(sequence(0L, {max_lag - 1}L), age -> coalesce(map_from_entries(known)[age], 0D))"
    )

    def prepend_prediction(values: Column, step: Column) -> Column:
        calendar = calendar_features(
            add_seconds("last_hour", step * HOUR), settings.time_zone
        )
        lag_features = {name: F.element_at(values, lag) for name, lag in lags.items()}
        return F.array_prepend(
            values, predict(F.col("artifact"), feature_map(calendar | lag_features))
        )

    extended_history = F.aggregate(
        F.sequence(F.lit(1), F.lit(horizon)), history, prepend_prediction
    )
    predictions = F.posexplode(F.reverse(F.slice(extended_history, 1, horizon)))
    step = F.col("offset") + 1
    return (
        repartition_for_compute(recent_counts, "model_name")
        .join(models, "model_name")
        .select("*", predictions.alias("offset", "prediction"))
        .select(
            "series_name",
            step.alias("step"),
            add_seconds("last_hour", step * HOUR).alias("hour_start"),
            "model_version",
            "prediction",
        )
    )


def compare_on_holdout(
    series: DataFrame, versions: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each model's latest (a) and previous (b) loadable versions on the current holdout."""
    candidates = registry.latest_per_model(
        registry.filter_loadable(versions).select(*registry.VERSION_KEY), 2
    )
    _, test_rows = holdout.split_train_test(holdout.split_features(series, settings))
    with_model_name = test_rows.withColumn(
        "model_name", registry.model_name_for_series(settings.production_model)
    )
    joined = with_model_name.join(candidates, "model_name").select(
        *registry.VERSION_KEY, "hour_start", TARGET, *feature_names(settings.lags)
    )
    version_metrics = (
        predict_rows(materialize(joined), versions, feature_names(settings.lags))
        .groupBy(*registry.VERSION_KEY)
        .agg(F.struct(*error_metrics()).alias("metrics"))
    )
    version_pairs = (
        version_metrics.groupBy("model_name")
        .agg(
            F.expr("max(model_version) AS version_a"),
            F.expr("min(model_version) AS version_b"),
            F.expr("max_by(metrics, model_version) AS metrics_a"),
            F.expr("min_by(metrics, model_version) AS metrics_b"),
        )
        .filter("version_a != version_b")
        .selectExpr("*", "'model_a' AS label_a", "'model_b' AS label_b")
        .withColumn("evaluation_type", F.lit("holdout_ab"))
    )
    return degradation.compare(version_pairs)


def _build_pointer_timelines(promotions: DataFrame, settings: Settings) -> DataFrame:
    """Materialize one row per series with its model's promotion timeline.

    ``pointers`` holds the promoted versions in order, and ``starts`` the hour each takes effect.
    """
    # Only the last promotion in each hour matters, so a timeline has at most one entry per hour.
    shifted_time = F.timestamp_micros(
        F.unix_micros("promoted_at") + (HOUR * MICROS_PER_SECOND - 1)
    )
    effective_hour = _time_sort_key(period_start(shifted_time, HOUR)).alias("start")
    promoted_version = F.struct("model_version", "feature_columns")
    timelines = (
        promotions.groupBy("model_name", effective_hour)
        .agg(
            F.max_by(promoted_version, F.struct(*registry.PROMOTION_ORDER)).alias(
                "pointer"
            )
        )
        .groupBy("model_name")
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "pointer"))).alias("changes")
        )
        .selectExpr(
            "model_name", "changes.start AS starts", "changes.pointer AS pointers"
        )
    )
    return materialize(registry.with_series(timelines, settings.production_model))


def _with_active_pointer(features: DataFrame, timelines: DataFrame) -> DataFrame:
    """Add the model and version active at each row's hour, dropping rows before the timeline."""
    (max_length,) = timelines.agg(F.max(F.size("starts"))).first()
    # Features are already partitioned and sorted by series, so a sort-merge join avoids
    # shuffling them.
    joined = (
        features.withColumn("_time", _time_sort_key(F.col("hour_start")))
        .join(timelines.hint("merge"), "series_name")
        .filter("starts[0] <= _time")
    )
    return (
        with_prefix_length(joined, "_started", "starts", "{} <= _time", max_length or 0)
        .withColumn("pointer", F.expr("pointers[_started - 1]"))
        .select(*features.columns, "model_name", "pointer.*")
    )


def _time_sort_key(instant: Column) -> Column:
    """Return a sort key in epoch seconds that orders null timestamps first."""
    return F.coalesce(F.unix_seconds(instant), F.lit(-(2**63)))
