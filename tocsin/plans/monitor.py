"""Data and model monitoring jobs: drift, degradation, rollback and the pointer audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.functions.prediction import predict
from tocsin.operators import degradation, drift, registry
from tocsin.operators.joins import lookup_join
from tocsin.operators.registry import VERSION_KEY
from tocsin.operators.validation import require_no_violations
from tocsin.plans.stores import DriftReferences, ModelRegistry
from tocsin.session import run_concurrently, materialize
from tocsin.settings import DEFAULTS, Settings
from tocsin.sinks import reports
from tocsin.sinks.tables import Table

# The `origin` value of promotions written by `roll_back`.
_ROLLBACK = "automatic_rollback"


def check_drift(
    features: DataFrame,
    references: DriftReferences,
    output: str,
    settings: Settings = DEFAULTS,
    per_series: bool = False,
) -> DataFrame:
    """Check feature means for drift, seed missing or empty references, and write the alerts.

    The report is one document for a single series, or one entry per series with ``per_series``.
    """
    outcomes = materialize(
        drift.check(features, references.read(), settings.drift_threshold)
    )

    def seed_references() -> None:
        if not outcomes.filter("outcome = 'seeded'").isEmpty():
            references.save(drift.seeded_stats(outcomes))

    path = f"{output}/drift_alerts"
    run_concurrently(
        features.sparkSession,
        seed_references,
        lambda: reports.write_drift_alerts(
            outcomes, path, settings.drift_threshold, per_series
        ),
    )
    return outcomes


def metrics_history(spark: SparkSession, output: str) -> Table:
    """Return the append-only table of each version's metrics and alerts as first recorded."""
    schema = (
        "recorded_at TIMESTAMP, model_name STRING, model_version STRING, previous_version STRING, "
        "mae DOUBLE, rmse DOUBLE, mape DOUBLE, alerts ARRAY<STRING>"
    )
    return Table(spark, f"{output}/metrics_history", schema)


def record_checks(
    paired: DataFrame, output: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare versions with their predecessors, record the results, and return the history.

    Versions already in the history are not appended again. The ``monitoring_alerts`` report is
    overwritten with the alerts for each model's latest version.
    """
    spark = paired.sparkSession
    history = metrics_history(spark, output)
    existing = history.read()
    require_no_violations(
        existing.filter(
            "recorded_at IS NULL OR model_name IS NULL OR model_version IS NULL"
        ),
        "The metrics history is malformed",
    )
    results = materialize(
        degradation.with_alerts(paired, settings.degradation_threshold)
    )
    new_entries = results.join(existing, VERSION_KEY, "left_anti").withColumns(
        {"recorded_at": F.current_timestamp(), "alerts": F.col("alerts.message")}
    )
    latest_results = registry.latest_per_model(results, 1)
    run_concurrently(
        spark,
        lambda: history.write(new_entries),
        lambda: reports.write_degradation_alerts(
            latest_results, f"{output}/monitoring_alerts"
        ),
    )
    return history.read()


def monitor_registry(
    versions: DataFrame, output: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run ``record_checks`` for every version that has metrics."""
    paired = registry.with_predecessor(registry.scored_versions(versions))
    return record_checks(paired, output, settings)


def roll_back(models: ModelRegistry, settings: Settings = DEFAULTS) -> DataFrame:
    """Roll back each degraded model to its better predecessor and return the decisions.

    The job is idempotent: its own promotions are excluded from evaluation, so a rerun reaches the
    same decisions without rolling back further. No version or promotion is deleted.
    """
    versions = models.versions()
    promotions = models.promotions()
    is_rollback = F.col("origin") == _ROLLBACK
    decisions = materialize(
        degradation.rollback_decisions(
            versions, promotions.filter(~is_rollback), settings.degradation_threshold
        )
    )
    targets = materialize(
        decisions.filter("rolled_back")
        .selectExpr("model_name", "serving_version AS model_version")
        .join(
            registry.latest_promotions(promotions).filter(is_rollback),
            "model_name",
            "left_anti",
        )
    )
    if not targets.isEmpty():
        promote_verified(models, targets, _ROLLBACK)
    return decisions


def promote_verified(models: ModelRegistry, targets: DataFrame, origin: str) -> None:
    """Promote ``targets`` only if every version loads and produces a finite prediction."""
    zeros = F.expr(
        "map_from_entries(transform(array_distinct(feature_columns), f -> (f, 0D)))"
    )
    test_prediction = predict(F.col("artifact"), zeros)
    candidates = targets.join(
        registry.filter_loadable(models.versions()), VERSION_KEY, "left"
    )
    invalid = candidates.filter(
        ~(F.abs(test_prediction) < float("inf")).eqNullSafe(True)
    )
    require_no_violations(
        invalid.select(*VERSION_KEY),
        "No pointer was moved, as some versions do not load",
    )
    models.promote(targets, origin)


class PointerAudit:
    """Audit tables for the ``history`` of serving versions and each model's ``current`` pointer."""

    def __init__(self, spark: SparkSession, folder: str):
        self.history = Table(
            spark,
            f"{folder}/pointer_history",
            "promotion_id BIGINT, model_name STRING, model_version STRING, valid_from TIMESTAMP, "
            "valid_to TIMESTAMP, replaced_version STRING, is_rollback BOOLEAN",
            key=["promotion_id"],
        )
        self.current = Table(
            spark,
            f"{folder}/current_pointers",
            "model_name STRING, model_version STRING, promotion_id BIGINT, valid_from TIMESTAMP",
            key=["model_name"],
        )

    def merge(self, promotions: DataFrame) -> DataFrame:
        """Merge new promotions, including late-arriving ones, and return the full history.

        Only new, closed or changed intervals are upserted. The history is written last because it
        determines which promotions are new: after an interruption, the next merge redoes both writes.
        """
        stored = self.history.read()
        columns = ["promotion_id", *VERSION_KEY, "promoted_at"]
        new = materialize(
            promotions.select(*columns).join(stored, "promotion_id", "left_anti")
        )
        affected_models = new.select("model_name").distinct()
        affected_history = lookup_join(
            stored, affected_models, ["model_name"], ["promotion_id"]
        )
        known = affected_history.withColumnRenamed("valid_from", "promoted_at").select(
            *columns
        )
        upserts = materialize(
            registry.pointer_intervals(known.unionByName(new)).exceptAll(stored)
        )
        self.current.write(upserts.filter("valid_to IS NULL"))
        self.history.write(upserts)
        return self.history.read()
