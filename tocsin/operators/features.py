"""Calendar and lag features for hourly series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tocsin.functions.clock import HOUR, add_seconds, calendar_features
from tocsin.operators.validation import require_columns
from tocsin.settings import DEFAULTS

TARGET = "alert_count"
CALENDAR_FEATURES = ("hour", "day_of_week", "is_weekend")


def series_time_window() -> WindowSpec:
    """Return a window partitioned by series and ordered by hour, ascending."""
    return Window.partitionBy("series_name").orderBy("hour_start")


def lag_columns(
    lags: Sequence[int] | None = None, target: str = TARGET
) -> dict[str, int]:
    """Map each lag column name to its offset. Defaults to 1 and 24 if ``lags`` is None or empty."""
    lags = lags or DEFAULTS.lags
    if min(lags) < 1:
        raise ValueError(
            f"Lags must be positive, or a feature would see the future: {lags}"
        )
    return {f"{target}_lag_{lag}": lag for lag in lags}


def feature_names(lags: Sequence[int] | None = None) -> list[str]:
    """Return the feature column names in training order."""
    return [*CALENDAR_FEATURES, *lag_columns(lags)]


def target_renames(target: str, lags: Sequence[int] | None = None) -> dict[str, str]:
    """Map the default target and lag column names to their equivalents for ``target``."""
    return dict(zip([TARGET, *lag_columns(lags)], [target, *lag_columns(lags, target)]))


def feature_schema(lags: Sequence[int] | None = None, target: str = TARGET) -> str:
    """Return the DDL schema of the target and feature columns."""
    calendar_fields = [f"{name} INT" for name in CALENDAR_FEATURES]
    lag_fields = [f"{name} BIGINT" for name in lag_columns(lags, target)]
    return ", ".join([f"{target} BIGINT", *calendar_fields, *lag_fields])


def add_features(
    series: DataFrame,
    lags: Sequence[int] | None = None,
    time_zone: str = DEFAULTS.time_zone,
    target: str = TARGET,
) -> DataFrame:
    """Add local calendar features and lags of ``target``. Unavailable lags are null.

    Lag offsets are measured in rows, not hours, so they span gaps in the time series.
    """
    require_columns(series, ["series_name", "hour_start", target])
    window = series_time_window()
    lag_offsets = lag_columns(lags, target)
    lag_exprs = {
        name: F.lag(target, lag).over(window) for name, lag in lag_offsets.items()
    }
    return series.withColumns(
        {**calendar_features("hour_start", time_zone), **lag_exprs}
    )


def feature_matrix(
    series: DataFrame,
    lags: Sequence[int] | None = None,
    time_zone: str = DEFAULTS.time_zone,
) -> DataFrame:
    """Apply ``add_features`` and drop rows with any null lag, which a model cannot use."""
    return add_features(series, lags, time_zone).dropna(subset=list(lag_columns(lags)))


def next_hour_features(
    series: DataFrame,
    lags: Sequence[int] | None = None,
    time_zone: str = DEFAULTS.time_zone,
) -> DataFrame:
    """Build the features for the hour after each series' last observation."""
    window = series_time_window()
    lag_exprs = {
        name: F.lag(TARGET, lag - 1).over(window)
        for name, lag in lag_columns(lags).items()
    }
    return (
        series.withColumns(
            {**lag_exprs, "is_last": F.lead("hour_start").over(window).isNull()}
        )
        .filter("is_last")
        .withColumn("hour_start", add_seconds("hour_start", HOUR))
        .withColumns(calendar_features("hour_start", time_zone))
        .select("series_name", "hour_start", *feature_names(lags))
    )
