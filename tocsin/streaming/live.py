"""Live latency histogram, backed by Spark's state store and a watermark.

A dashboard needs only the last few hours, so rows that arrive days late can be left out. Bounding
lateness keeps the state bounded and means batches do not have to read historical data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.functions.clock import DAY
from tocsin.operators.traffic import (
    ENDPOINT,
    RATE_WINDOW,
    cumulative_buckets,
    histogram_quantile,
)
from tocsin.session import run_concurrently, materialize
from tocsin.settings import DEFAULTS, Settings
from tocsin.streaming.job import StreamJob

# Streaming deduplication has no partial aggregation, so a salted pass runs first to reduce skew
# from heavily duplicated keys.
_NUM_SALT_BUCKETS = 256


class LatencyHistogram(StreamJob):
    """Maintain each endpoint's five-minute latency ``histograms`` and their p95.

    The watermark trails the latest event time of earlier batches by ``max_lateness_seconds``. Rows
    behind it are excluded from the counts and appended to ``late_rows`` without deduplication.
    """

    SOURCE = "request_log"
    OUTPUT_MODE = "update"
    REREADS_BATCH = False

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: Settings = DEFAULTS,
        max_lateness_seconds: int = DAY,
    ):
        super().__init__(spark, folder, settings)
        self._lateness = max_lateness_seconds
        schema = (
            "window_start TIMESTAMP, http_method STRING, url_path STRING, requests BIGINT, "
            "cumulative_counts ARRAY<BIGINT>, p95_s DOUBLE"
        )
        keys = ["window_start", *ENDPOINT]
        self.histograms = self._table("histograms", schema, keys, "window_start")
        schema = (
            "request_id BIGINT, requested_at TIMESTAMP, http_method STRING, url_path STRING, "
            "duration_s DOUBLE"
        )
        self.late_rows = self._table("late_rows", schema)
        self._watermarks = self._table("watermarks", "in_force BIGINT, upcoming BIGINT")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        requests = stream_df.select(
            "request_id", "requested_at", *ENDPOINT, "duration_s"
        )
        histograms = (
            requests.withWatermark("requested_at", f"{self._lateness} seconds")
            .withColumn("salt", F.spark_partition_id() % _NUM_SALT_BUCKETS)
            .dropDuplicates(["request_id", "requested_at", "salt"])
            .dropDuplicates(["request_id", "requested_at"])
            .groupBy(F.window("requested_at", f"{RATE_WINDOW} seconds"), *ENDPOINT)
            .agg(
                F.count("*").alias("requests"),
                F.array(*cumulative_buckets()).alias("counts"),
                F.max(F.unix_millis("requested_at") - 1000 * self._lateness).alias(
                    "watermark"
                ),
            )
            .selectExpr(
                "*", "window.start AS window_start", "counts AS cumulative_counts"
            )
            .withColumn("p95_s", histogram_quantile("counts", 0.95))
        )
        # Spark does not expose the late rows it drops, so union in the raw requests to capture them.
        return histograms.unionByName(requests, allowMissingColumns=True)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        # A batch's event times advance the late-row watermark two batches later.
        watermark_ms, next_watermark_ms = self._watermarks.read(batch_id).first() or (
            0,
            0,
        )
        is_histogram = F.isnotnull("window_start")
        is_late = F.col("requested_at") <= F.timestamp_millis(F.lit(watermark_ms))
        # A replayed batch must be computed to commit its state, even if its writes are skipped.
        output = materialize(batch_df.filter(is_histogram | is_late))
        watermarks = output.selectExpr(
            f"{next_watermark_ms} AS in_force",
            f"greatest(max(watermark), {next_watermark_ms}) AS upcoming",
        )
        run_concurrently(
            self.spark,
            lambda: self.histograms.write(output.filter(is_histogram), batch_id),
            lambda: self.late_rows.write(output.filter(~is_histogram), batch_id),
            lambda: self._watermarks.replace(watermarks, batch_id),
        )

    def result(self) -> DataFrame:
        return self.histograms.read()
