"""Append-only tables for the model registry and the drift references.

Both stores can be layered over base tables in a data folder. Base tables are read in place and
never modified; new rows are appended to the store's own folder.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.operators import registry
from tocsin.operators.registry import VERSION_KEY
from tocsin.session import materialize
from tocsin.sinks.tables import Table
from tocsin.sources.tables import SCHEMAS, read_table

_VERSION_SECOND = "%Y%m%dT%H%M%S"
_VERSION = f"{_VERSION_SECOND}.%fZ"


class _AppendLog:
    """The union of an optional read-only base table and the rows appended since."""

    def __init__(
        self, spark: SparkSession, folder: str, data_dir: str | None, name: str
    ):
        self.added = Table(spark, f"{folder}/{name}", SCHEMAS[name])
        self._spark = spark
        self._data_dir = data_dir
        self._name = name

    def read(self) -> DataFrame:
        appended = self.added.read()
        if self._data_dir is None:
            return appended
        return read_table(self._spark, self._data_dir, self._name).unionByName(appended)


class ModelRegistry:
    """Stores model versions and the promotions that determine which versions are serving."""

    def __init__(self, spark: SparkSession, folder: str, data_dir: str | None = None):
        self._versions = _AppendLog(spark, folder, data_dir, "model_versions")
        self._promotions = _AppendLog(spark, folder, data_dir, "model_promotions")

    def versions(self) -> DataFrame:
        """Return all registered model versions."""
        return self._versions.read()

    def promotions(self) -> DataFrame:
        """Return the full promotion history."""
        return self._promotions.read()

    def serving(self, model_name: str | None = None) -> DataFrame:
        """Return the currently serving versions, optionally filtered by ``model_name``."""
        active = registry.serving_models(self.versions(), self.promotions())
        return (
            active
            if model_name is None
            else active.filter(F.col("model_name") == model_name)
        )

    def register(self, models: DataFrame) -> str:
        """Save each model as a new version, then promote it. Return the version ID.

        ``models`` has the columns ``model_name``, ``mae``, ``rmse``, ``mape``, ``feature_columns``,
        ``run_info`` and ``artifact``. Each write is atomic, so every pointer references a fully
        written version even if the job is interrupted.
        """
        models = materialize(models)
        version = self._next_version(models)
        commit = self._versions.added.write(
            models.withColumns(
                {
                    "model_version": F.lit(version),
                    "created_at": F.current_timestamp(),
                    "metrics": F.expr("(mae, rmse, mape, NULL, NULL, NULL)"),
                }
            )
        )
        self.promote(self._versions.added.read_commit(commit), "retrain")
        return version

    def promote(self, targets: DataFrame, origin: str) -> None:
        """Append a promotion for each version in ``targets``, ordered after all existing ones."""
        latest = self.promotions().selectExpr(
            "max(promotion_id)", "max(unix_micros(promoted_at))"
        )
        last_id, last_micros = latest.first()
        promoted_at = F.greatest(
            F.current_timestamp(), F.timestamp_micros(F.lit(last_micros or 0))
        )
        self._promotions.added.write(
            targets.select(
                (F.monotonically_increasing_id() + (last_id or 0) + 1).alias(
                    "promotion_id"
                ),
                *VERSION_KEY,
                promoted_at.alias("promoted_at"),
                F.lit(origin).alias("origin"),
            )
        )

    def _next_version(self, models: DataFrame) -> str:
        """Return a version ID based on the current UTC time.

        The ID is advanced if necessary to sort after all stored versions of ``models``.
        """
        latest = (
            self.versions()
            .selectExpr(*VERSION_KEY, "false AS is_new")
            .union(models.selectExpr("model_name", "NULL", "true"))
            .groupBy("model_name")
            .agg(
                F.max("model_version").alias("version"), F.max("is_new").alias("is_new")
            )
            .filter("is_new")
            .orderBy(F.desc("version"))
            .first()
        )
        latest_version = latest.version if latest else None
        now = datetime.now(UTC).strftime(_VERSION)
        if latest_version is None or latest_version < now:
            return now
        try:
            latest_time = datetime.strptime(latest_version[:15], _VERSION_SECOND)
        except ValueError:
            # The version was named manually; append a suffix so the new ID sorts after it.
            return f"{latest_version}+{now}"
        return (latest_time + timedelta(seconds=1)).strftime(_VERSION)


class DriftReferences:
    """Stores baseline feature means for drift detection. The latest row per series is used."""

    def __init__(self, spark: SparkSession, folder: str, data_dir: str | None = None):
        self._references = _AppendLog(spark, folder, data_dir, "drift_references")

    def read(self) -> DataFrame:
        """Return the full history of drift references."""
        return self._references.read()

    def save(self, stats: DataFrame) -> None:
        """Append ``reference_stats`` as the latest for their series; other series are unchanged."""
        next_time = (
            self.read().selectExpr("max(generated_at) + INTERVAL 1 SECOND").scalar()
        )
        generated_at = F.greatest(F.current_timestamp(), next_time)
        self._references.added.write(stats.withColumn("generated_at", generated_at))
