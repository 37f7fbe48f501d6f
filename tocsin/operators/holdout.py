"""Chronological train/test splitting and holdout scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tocsin.functions.metrics import error_metrics
from tocsin.operators.features import feature_matrix, series_time_window
from tocsin.settings import DEFAULTS, Settings

MIN_ROWS = 3
SPLIT_KEYS = ("series_name", "n_train", "n_test")


def split(
    df: DataFrame, test_share: float = DEFAULTS.test_share, min_rows: int = MIN_ROWS
) -> DataFrame:
    """Mark the last ``test_share`` of each series as its holdout.

    Adds ``position`` (0-based), ``n_train``, ``n_test`` and ``is_test``. Series with fewer than
    ``min_rows`` rows, or whose training or test set would be empty, are dropped.
    """
    if not 0 < test_share < 1:
        raise ValueError(
            f"The test share must lie strictly between 0 and 1, not {test_share}"
        )
    window = series_time_window()
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        df.withColumns(
            {
                "position": F.row_number().over(window) - 1,
                "n": F.count("*").over(unbounded_window),
            }
        )
        .withColumn("n_train", F.floor(F.col("n") * (1 - test_share)))
        .filter(f"n >= {min_rows} AND n_train BETWEEN 1 AND n - 1")
        .selectExpr(
            "* EXCEPT (n)", "n - n_train AS n_test", "position >= n_train AS is_test"
        )
    )


def split_features(
    series: DataFrame, settings: Settings = DEFAULTS, min_rows: int = MIN_ROWS
) -> DataFrame:
    """Build each series' feature matrix and mark its holdout rows."""
    features = feature_matrix(series, settings.lags, settings.time_zone)
    return split(features, settings.test_share, min_rows)


def split_train_test(split_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the training and holdout rows as separate DataFrames."""
    return split_df.filter("NOT is_test"), split_df.filter("is_test")


def summarize_splits(split_df: DataFrame, *keys: str) -> DataFrame:
    """Return each split's boundary timestamps and its train and test event counts."""
    return split_df.groupBy("series_name", *keys, "n_train", "n_test").agg(
        F.expr("max(hour_start) FILTER (WHERE NOT is_test) AS train_end"),
        F.expr("min(hour_start) FILTER (WHERE is_test) AS test_start"),
        F.expr("sum(alert_count) FILTER (WHERE NOT is_test) AS train_events"),
        F.expr("sum(alert_count) FILTER (WHERE is_test) AS test_events"),
    )


def score(predictions: DataFrame, *detail_cols: str) -> DataFrame:
    """Compute holdout error metrics, grouped by series and ``detail_cols``."""
    return predictions.groupBy(*SPLIT_KEYS, *detail_cols).agg(*error_metrics())


def with_skip_reasons(scores: DataFrame, expected_keys: DataFrame) -> DataFrame:
    """Left-join ``expected_keys`` to ``scores``, adding a ``skip_reason`` for unscored keys.

    Failed fits use their ``error`` as the reason. Series with no fit are reported as too short.
    """
    fit_error = F.col("error") if "error" in scores.columns else F.lit(None)
    reason = F.when(F.isnull("n_train"), "series too short").otherwise(fit_error)
    outcomes = expected_keys.join(scores, expected_keys.columns, "left")
    return outcomes.withColumn("skip_reason", reason).drop("error")
