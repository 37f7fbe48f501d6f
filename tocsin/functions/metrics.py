"""Forecast error metrics and comparison helpers for model monitoring."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

METRICS = ("mae", "rmse", "mape")


def validate_metric(name: str) -> None:
    """Raise ``ValueError`` if ``name`` is not a supported model comparison metric."""
    if name not in METRICS:
        raise ValueError(f"The primary metric must be one of {METRICS}, not {name!r}")


def error_metrics(
    actual_col: str = "alert_count", prediction_col: str = "prediction"
) -> list[Column]:
    """Return the ``mae``, ``rmse`` and ``mape`` aggregate expressions.

    MAPE is a percentage and uses a denominator of 1 when the actual value is 0.
    """
    actual = F.col(actual_col)
    abs_error = F.abs(actual - F.col(prediction_col)).cast("double")
    denominator = F.when(actual == 0, 1).otherwise(F.abs(actual))
    return [
        F.avg(abs_error).alias("mae"),
        F.sqrt(F.avg(abs_error * abs_error)).alias("rmse"),
        (F.avg(abs_error / denominator) * 100).alias("mape"),
    ]


def normalize_metrics(metrics: Column) -> dict[str, Column]:
    """Extract ``mae``, ``rmse`` and ``mape`` from the stored metrics of a tuned or untuned run."""
    best_mae = metrics["best_mae"]
    tuned_metrics = {
        "mae": best_mae,
        "rmse": F.coalesce(metrics["best_rmse"], best_mae),
        "mape": F.coalesce(metrics["best_mape"], F.lit(0.0)),
    }
    is_tuned = best_mae.isNotNull()
    return {
        name: F.when(is_tuned, tuned_metrics[name]).otherwise(metrics[name])
        for name in METRICS
    }


def relative_change(old: Column, new: Column) -> Column:
    """Return the relative change from ``old`` to ``new``, or ``new`` itself if ``old`` is zero."""
    return F.when(old == 0, new).otherwise((new - old) / F.abs(old))


def lower_error_label(
    error_a: Column, error_b: Column, label_a: Column | str, label_b: Column | str
) -> Column:
    """Return the label with the lower error, ``tie`` if equal, or null if either error is null."""
    return (
        F.when(error_a < error_b, label_a)
        .when(error_b < error_a, label_b)
        .when(error_a == error_b, "tie")
    )


def format_fixed_point(value: Column | str, decimals: int) -> Column:
    """Format ``value`` to ``decimals`` decimal places using half-even rounding."""
    return F.replace(F.format_number(value, decimals), F.lit(","), F.lit(""))


def format_change(old: Column, new: Column) -> Column:
    """Format an increase for alert messages, e.g. ``2.0000 -> 2.5000 (+25.0%)``."""
    percent = format_fixed_point(relative_change(old, new) * 100, 1)
    return F.format_string(
        "%s -> %s (+%s%%)",
        format_fixed_point(old, 4),
        format_fixed_point(new, 4),
        percent,
    )
