"""Linear regression of the hourly count on its calendar and lag features, one model per series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tocsin.functions.clock import DAY, HOUR, add_seconds, period_start
from tocsin.models.least_squares import product_sums, solve_with_intercept
from tocsin.operators import holdout
from tocsin.operators.features import TARGET, feature_matrix, feature_names
from tocsin.settings import DEFAULTS, Settings


def fit(split_rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Fit each series' ``coefficients`` (intercept, then slopes) on its training rows."""
    sums = product_sums(["1", *features, TARGET])
    return (
        split_rows.filter("NOT is_test")
        .groupBy("series_name")
        .agg(F.expr(f"array({', '.join(sums)}) AS sums"))
        .select("series_name", solve_with_intercept("sums").alias("coefficients"))
    )


def artifact(features: Sequence[str]) -> Column:
    """Convert fitted ``coefficients`` to the registry's artifact format."""
    slopes = (
        f"('{name}' feature, coefficients[{i}] slope)"
        for i, name in enumerate(features, 1)
    )
    return F.expr(
        f"(coefficients[0] base_score, array() trees, array({', '.join(slopes)}) slopes)"
    )


def predict_holdout(
    split_rows: DataFrame, models: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return the holdout rows with a ``prediction`` from their series' model."""
    joined = split_rows.filter("is_test").join(models, "series_name")
    return joined.withColumn("prediction", _linear_prediction(features)).drop(
        "coefficients"
    )


def holdout_predictions(series: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Fit each series and predict each of its holdout hours."""
    features = feature_names(settings.lags)
    split_rows = holdout.split_features(series, settings)
    return predict_holdout(split_rows, fit(split_rows, features), features)


def daily_backtest(
    series: DataFrame,
    settings: Settings = DEFAULTS,
    retrain_hour: int = 3,
    min_train: int = 168,
) -> DataFrame:
    """Refit each series daily at ``retrain_hour`` UTC on all earlier rows; score the next 24 hours.

    Product sums are additive, so each day's model is fitted on the running total of the preceding
    daily aggregates. The input is read twice in total rather than once per forecast origin.
    """
    features = feature_names(settings.lags)
    offset = retrain_hour * HOUR
    origin = add_seconds(period_start(add_seconds("hour_start", -offset), DAY), offset)
    df = feature_matrix(series, settings.lags, settings.time_zone).withColumn(
        "origin", origin
    )

    sums = {
        f"sum_{i}": expr
        for i, expr in enumerate(product_sums(["1", *features, TARGET]))
    }
    daily_sums = df.groupBy("series_name", "origin").agg(
        F.expr("count(*) AS n_test"),
        F.expr("bool_or(hour_start = origin) AS is_on_axis"),
        *(F.expr(f"{expr} AS {name}") for name, expr in sums.items()),
    )
    expanding_window = (
        Window.partitionBy("series_name")
        .orderBy("origin")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    models = (
        daily_sums.select(
            "series_name",
            "origin",
            "is_on_axis",
            F.sum("n_test").over(expanding_window).alias("n_train"),
            "n_test",
            F.array(*(F.sum(name).over(expanding_window) for name in sums)).alias(
                "sums"
            ),
        )
        .filter(f"is_on_axis AND n_train >= {min_train}")
        .withColumn("coefficients", solve_with_intercept("sums"))
    )
    return (
        df.join(models, ["series_name", "origin"])
        .groupBy("series_name", "origin", "n_train", "n_test")
        .agg(F.avg(F.abs(F.col(TARGET) - _linear_prediction(features))).alias("mae"))
    )


def _linear_prediction(features: Sequence[str]) -> Column:
    terms = (f"coefficients[{i}] * {name}" for i, name in enumerate(["1", *features]))
    return F.expr(" + ".join(terms))
