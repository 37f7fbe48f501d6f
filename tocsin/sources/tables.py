"""Batch and streaming readers for the Parquet tables in a data directory, with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tocsin.functions.prediction import ARTIFACT_TYPE

SCHEMAS = {
    "alert_events": "started_at TIMESTAMP, region STRING, source_type STRING, loaded_at TIMESTAMP",
    "alert_csv_lines": "file_id BIGINT, line_no INT, source_type STRING, line_text STRING",
    "feed_payloads": (
        "payload_id BIGINT, fetched_at TIMESTAMP, endpoint STRING, region_uid BIGINT, "
        "http_status INT, body STRING"
    ),
    "feed_regions": "region_uid BIGINT, region STRING",
    "model_versions": (
        "model_name STRING, model_version STRING, created_at TIMESTAMP, "
        "metrics STRUCT<mae: DOUBLE, rmse: DOUBLE, mape: DOUBLE, "
        "best_mae: DOUBLE, best_rmse: DOUBLE, best_mape: DOUBLE>, "
        f"feature_columns ARRAY<STRING>, run_info STRING, artifact {ARTIFACT_TYPE}"
    ),
    "model_promotions": (
        "promotion_id BIGINT, model_name STRING, model_version STRING, promoted_at TIMESTAMP, "
        "origin STRING"
    ),
    "drift_references": (
        "series_name STRING, generated_at TIMESTAMP, reference_stats "
        "STRUCT<alert_count: DOUBLE, hour: DOUBLE, day_of_week: DOUBLE, is_weekend: DOUBLE>"
    ),
    "scoring_requests": "scoring_id BIGINT, received_at TIMESTAMP, is_batch BOOLEAN, body STRING",
    "request_log": (
        "request_id BIGINT, requested_at TIMESTAMP, http_method STRING, url_path STRING, "
        "status_code INT, duration_s DOUBLE, forwarded_for STRING, client_host STRING, "
        "model_name STRING, prediction_count INT"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name``, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def is_table(location: str) -> bool:
    """Return whether ``location`` refers to a Parquet table rather than raw files."""
    return location.rstrip("/").endswith(".parquet")


def read_table_from_path(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read the Parquet data at ``location`` using the schema of table ``name``."""
    return spark.read.schema(SCHEMAS[name]).parquet(location)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``, raising if it does not exist."""
    return read_table_from_path(spark, table_path(data_dir, name), name)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Stream table ``name``, oldest file first. By default, each micro-batch reads all new files."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    # The file stream source rejects a single-file path but accepts a glob that matches it.
    # A glob can also match nothing, so use the batch reader to check that the table exists.
    read_table(spark, data_dir, name)
    return reader.parquet(table_path(data_dir, f"{{{name}}}"))
