"""Streaming jobs that serve and monitor registered models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.functions.metrics import METRICS
from tocsin.operators import degradation, registry, scoring
from tocsin.plans.stores import ModelRegistry
from tocsin.settings import DEFAULTS, Settings
from tocsin.sources.forecast_requests import parse_requests
from tocsin.streaming.job import StreamJob


class Scorer(StreamJob):
    """Append one row per forecast request to ``responses``, with an error status if it is invalid.

    The registry is reloaded for each batch, so a promotion takes effect without a restart.
    """

    SOURCE = "scoring_requests"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        models: ModelRegistry,
        settings: Settings = DEFAULTS,
    ):
        super().__init__(spark, folder, settings)
        self._models = models
        schema = (
            "scoring_id BIGINT, received_at TIMESTAMP, status_code INT, model_version STRING, "
            "predictions ARRAY<DOUBLE>"
        )
        self.responses = self._table("responses", schema, time="received_at")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        stored_responses = self.responses.read(
            batch_id, near=batch_df, on=["scoring_id"]
        )
        unseen = batch_df.join(stored_responses, "scoring_id", "left_anti")
        parsed = parse_requests(unseen, self.settings.production_model)
        versions = self._models.versions()
        validated = scoring.validate_requests(
            parsed, versions, self._models.promotions()
        )
        accepted = scoring.score_accepted(validated, versions).withColumn(
            "status_code", F.lit(200)
        )
        rejected = validated.filter("verdict != 'ok'").drop("model_version")
        responses = accepted.unionByName(rejected, allowMissingColumns=True)
        self.responses.write(responses, batch_id)

    def result(self) -> DataFrame:
        return self.responses.read().drop("received_at")


class DegradationMonitor(StreamJob):
    """Maintain one ``status`` row per model: its two latest scored versions and degraded metrics.

    Those two versions are the only state required, even when versions arrive out of order.
    """

    SOURCE = "model_versions"

    def __init__(self, spark: SparkSession, folder: str, settings: Settings = DEFAULTS):
        super().__init__(spark, folder, settings)
        version_type = (
            "STRUCT<model_version: STRING, mae: DOUBLE, rmse: DOUBLE, mape: DOUBLE>"
        )
        schema = (
            f"model_name STRING, latest {version_type}, previous {version_type}, "
            "degraded_metrics ARRAY<STRING>"
        )
        self.status = self._table("status", schema, ["model_name"])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return registry.scored_versions(stream_df)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        stored_versions = (
            self.status.read(batch_id)
            .join(batch_df.select("model_name").distinct(), "model_name", "left_semi")
            .selectExpr("model_name", "inline(array_compact(array(latest, previous)))")
        )
        paired = registry.latest_with_predecessor(
            batch_df.unionByName(stored_versions).distinct()
        )
        upserts = degradation.with_alerts(
            paired, self.settings.degradation_threshold
        ).selectExpr(
            "model_name",
            f"(model_version, {', '.join(METRICS)}) AS latest",
            "previous",
            "alerts.metric AS degraded_metrics",
        )
        self.status.write(upserts, batch_id)

    def result(self) -> DataFrame:
        return self.status.read().selectExpr(
            "model_name",
            "latest.model_version AS current_version",
            "previous.model_version AS previous_version",
            "degraded_metrics",
        )
