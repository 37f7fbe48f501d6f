"""Compare a model version with its predecessor for degradation alerts, A/B tests and rollback.

The input is a table of scored versions with a ``previous`` struct, as returned by the registry
operators ``with_predecessor`` and ``latest_with_predecessor``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tocsin.functions.metrics import (
    METRICS,
    format_change,
    lower_error_label,
    relative_change,
    validate_metric,
)
from tocsin.operators import registry
from tocsin.operators.registry import VERSION_KEY
from tocsin.operators.validation import require_non_empty
from tocsin.settings import DEFAULTS


def with_alerts(
    version_pairs: DataFrame, threshold: float = DEFAULTS.degradation_threshold
) -> DataFrame:
    """Add ``previous_version`` and ``alerts``, one per metric that rose by over ``threshold``."""

    def build_alert(metric: Column) -> Column:
        old, new = metric["old"], metric["new"]
        change = relative_change(old, new)
        details = F.struct(
            metric["name"].alias("metric"),
            old.alias("previous_value"),
            new.alias("current_value"),
            change.alias("relative_change"),
            F.lit(float(threshold)).alias("threshold"),
            F.concat(
                F.upper(metric["name"]), F.lit(" degraded: "), format_change(old, new)
            ).alias("message"),
        )
        return F.when(change > threshold, details)

    metric_structs = ", ".join(
        f"('{m}' AS name, previous.{m} AS old, {m} AS new)" for m in METRICS
    )
    return version_pairs.withColumns(
        {
            "previous_version": F.col("previous.model_version"),
            "alerts": F.array_compact(
                F.transform(F.expr(f"array({metric_structs})"), build_alert)
            ),
        }
    )


def current_alerts(
    versions: DataFrame, threshold: float = DEFAULTS.degradation_threshold
) -> DataFrame:
    """Return one row per metric that degraded between a model's previous and latest versions."""
    latest = registry.latest_with_predecessor(registry.scored_versions(versions))
    alerts = with_alerts(latest, threshold).selectExpr(
        "model_name",
        "model_version AS current_version",
        "previous_version",
        "inline(alerts)",
    )
    return alerts.selectExpr("model_name", "metric", "* EXCEPT (model_name, metric)")


def compare(pairs: DataFrame, primary_metric: str = "mae") -> DataFrame:
    """Compare variants A and B, given ``label_a``, ``label_b``, ``metrics_a`` and ``metrics_b``.

    The lower primary metric wins. ``delta`` is B minus A, so it is positive when A wins.
    """
    validate_metric(primary_metric)
    a = F.col(f"metrics_a.{primary_metric}")
    b = F.col(f"metrics_b.{primary_metric}")
    return pairs.withColumns(
        {
            "primary_metric": F.lit(primary_metric),
            "value_a": a,
            "value_b": b,
            "winner": lower_error_label(a, b, F.col("label_a"), F.col("label_b")),
            "delta": b - a,
            "relative_delta": F.when(b == 0, b - a).otherwise((b - a) / b),
        }
    )


def compare_with_predecessor(
    version_pairs: DataFrame, primary_metric: str = "mae"
) -> DataFrame:
    """Compare each version (A) with its predecessor (B) using their stored metrics."""
    ab_pairs = version_pairs.filter("previous IS NOT NULL").selectExpr(
        "model_name",
        "model_name || '@' || model_version AS label_a",
        "model_name || '@' || previous.model_version AS label_b",
        "(mae, rmse, mape) AS metrics_a",
        "(previous.mae, previous.rmse, previous.mape) AS metrics_b",
        "'registry_metadata_ab' AS evaluation_type",
    )
    return compare(ab_pairs, primary_metric)


def compare_versions(
    versions: DataFrame,
    model_name: str,
    version_a: str,
    version_b: str,
    primary_metric: str = "mae",
) -> DataFrame:
    """Compare any two versions of a model using their stored metrics."""
    scored = registry.scored_versions(versions).filter(
        F.col("model_name") == model_name
    )
    variant_a, variant_b = (
        scored.filter(F.col("model_version") == version)
        for version in (version_a, version_b)
    )
    previous = variant_b.select(
        "model_name", F.struct("model_version", *METRICS).alias("previous")
    )
    version_pairs = variant_a.join(previous, "model_name")
    require_non_empty(
        version_pairs,
        f"{model_name} has no metrics for version {version_a} or for version {version_b}",
    )
    return compare_with_predecessor(version_pairs, primary_metric)


def rollback_decisions(
    versions: DataFrame,
    promotions: DataFrame,
    threshold: float = DEFAULTS.degradation_threshold,
) -> DataFrame:
    """Decide whether to roll back each model's promoted version to the previous loadable one.

    A model is rolled back if any metric degraded and the previous version had a strictly lower MAE.
    """
    version_pairs = registry.with_predecessor(
        registry.scored_versions(registry.filter_loadable(versions))
    )
    promoted = registry.latest_promotions(promotions).join(
        version_pairs, VERSION_KEY, "left"
    )
    return (
        with_alerts(promoted, threshold)
        .selectExpr(
            "model_name",
            "model_version AS pointed_version",
            "previous_version",
            "size(alerts) > 0 AND previous.mae < mae AS rolled_back",
        )
        .selectExpr(
            "*", "if(rolled_back, previous_version, pointed_version) AS serving_version"
        )
    )
