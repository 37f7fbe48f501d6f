"""Detect feature drift by comparing each series' feature means with its saved reference means.

Detection is one-sided: only a mean that rises by more than the threshold triggers an alert.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tocsin.functions.clock import local_date, local_midnight
from tocsin.functions.metrics import format_change, relative_change
from tocsin.operators.as_of import as_of_join
from tocsin.operators.features import CALENDAR_FEATURES, TARGET
from tocsin.session import materialize
from tocsin.settings import DEFAULTS, Settings

MONITORED_FEATURES = (TARGET, *CALENDAR_FEATURES)


def feature_means(
    features: DataFrame, columns: Sequence[str] = MONITORED_FEATURES
) -> DataFrame:
    """Compute the ``observed_mean`` per series and ``feature``.

    Non-numeric values are ignored. A column that is missing or has no numeric values yields no row.
    """
    mean_entries = ", ".join(
        f"'{name}', avg(nanvl(try_cast({name} AS DOUBLE), NULL))"
        for name in columns
        if name in features.columns
    )
    return (
        features.groupBy("series_name")
        .agg(F.expr(f"CAST(map({mean_entries}) AS MAP<STRING, DOUBLE>) AS means"))
        .selectExpr("series_name", "explode(means) AS (feature, observed_mean)")
        .filter("observed_mean IS NOT NULL")
    )


def get_latest_references(references: DataFrame) -> DataFrame:
    """Return the latest ``reference_stats`` for each series, even if they are empty."""
    return references.groupBy("series_name").agg(
        F.max_by("reference_stats", "generated_at").alias("reference_stats")
    )


def with_relative_change(
    df: DataFrame, flag_col: str, threshold: float, observed_col: str = "observed_mean"
) -> DataFrame:
    """Add the ``relative_change`` from ``reference_mean`` and a drift flag named ``flag_col``."""
    change = relative_change(F.col("reference_mean"), F.col(observed_col))
    return df.withColumns({"relative_change": change, flag_col: change > threshold})


def check(
    features: DataFrame,
    references: DataFrame,
    threshold: float = DEFAULTS.drift_threshold,
) -> DataFrame:
    """Return the drift ``outcome`` per series and monitored feature, with a ``message`` for alerts.

    The outcome is ``seeded`` if the series has no reference values, ``skipped`` if the feature is
    missing from the reference, and ``alert`` or ``ok`` otherwise.
    """
    reference_entries = ", ".join(
        f"'{name}', reference_stats.{name}" for name in MONITORED_FEATURES
    )
    joined = (
        feature_means(features)
        .join(get_latest_references(references), "series_name", "left")
        .selectExpr("*", f"map({reference_entries}) AS saved")
        .selectExpr("*", "saved[feature] AS reference_mean")
    )
    outcome = F.expr("""
        CASE WHEN array_max(map_values(saved)) IS NULL THEN 'seeded'
             WHEN reference_mean IS NULL THEN 'skipped'
             WHEN drifted THEN 'alert'
             ELSE 'ok' END
    """)
    change_text = format_change(F.col("reference_mean"), F.col("observed_mean"))
    message = F.when(
        F.col("drifted"), F.format_string("Drift on %s: %s", "feature", change_text)
    )
    return with_relative_change(joined, "drifted", threshold).select(
        "series_name",
        "feature",
        "observed_mean",
        "reference_mean",
        "relative_change",
        outcome.alias("outcome"),
        message.alias("message"),
    )


def seeded_stats(outcomes: DataFrame) -> DataFrame:
    """Pivot the observed means of each seeded series into a ``reference_stats`` struct."""
    stat_fields = ", ".join(
        f"max(if(feature = '{n}', observed_mean, NULL)) AS {n}"
        for n in MONITORED_FEATURES
    )
    seeded = outcomes.filter("outcome = 'seeded'")
    return seeded.groupBy("series_name").agg(
        F.expr(f"struct({stat_fields}) AS reference_stats")
    )


def weekly_timeline(
    series: DataFrame, references: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each series' mean count per local week with the reference as of the week's start."""
    time_zone = settings.time_zone
    week_start = F.trunc(local_date("hour_start", time_zone), "week").alias(
        "week_start"
    )
    weekly_means = materialize(
        series.groupBy("series_name", week_start)
        .agg(
            F.count("*").cast("int").alias("hours"),
            F.avg(TARGET).alias("observed_mean"),
        )
        .withColumn("monday", local_midnight("week_start", time_zone))
    )
    reference_means = references.withColumn(
        "reference_mean", F.col(f"reference_stats.{TARGET}")
    )
    joined = as_of_join(
        weekly_means,
        reference_means,
        "series_name",
        "monday",
        ["generated_at"],
        ["reference_mean"],
        ["monday"],
    )
    return with_relative_change(joined, "drifted", settings.drift_threshold).drop(
        "monday"
    )


def surge_sensitivity(
    features: DataFrame,
    references: DataFrame,
    factor: float = 5.0,
    threshold: float = DEFAULTS.drift_threshold,
) -> DataFrame:
    """Check whether each series would alert if all its counts were multiplied by ``factor``.

    A series without a reference mean count uses its observed mean, as it would after seeding.
    """
    means = features.groupBy("series_name").agg(
        F.avg(TARGET).alias("observed_mean"),
        F.avg(F.col(TARGET) * factor).alias("shifted_mean"),
    )
    joined = means.join(
        get_latest_references(references), "series_name", "left"
    ).select(
        *means.columns,
        F.coalesce(f"reference_stats.{TARGET}", "observed_mean").alias(
            "reference_mean"
        ),
    )
    return with_relative_change(joined, "would_alert", threshold, "shifted_mean")
