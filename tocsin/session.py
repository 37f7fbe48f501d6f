"""Spark session setup, shared scratch storage and execution helpers."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any
from urllib.parse import urlsplit

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this type has Parquet statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Lets the rate limiter prune request bursts before the shuffle for every allowed limit.
    "spark.sql.optimizer.windowGroupLimitThreshold": "20000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "tocsin", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Start or join a session. Master, sizes and ``spark.checkpoint.dir`` are the cluster's."""
    options = {**_SESSION_DEFAULTS, **(conf or {})}
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and urlsplit(configured_dir).path.rstrip("/") + "/" not in (
        current_dir or ""
    ):
        sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tocsin-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def temporary_folder(spark: SparkSession, prefix: str) -> str:
    """Create a ``scratch_folder`` that is deleted when the application exits."""
    folder = scratch_folder(spark, prefix)
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the result survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_columnar(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet for compression, column pruning and predicate pushdown."""
    spark = rows.sparkSession
    path = f"{temporary_folder(spark, 'table')}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def repartition_for_compute(
    rows: DataFrame, *keys: str, at_least: int = 1
) -> DataFrame:
    """Repartition by ``keys`` across the cluster before a compute-intensive stage.

    Adaptive query execution sizes partitions by bytes, so it would coalesce a small input into
    one task even when each row expands into a long series or triggers a model fit. Callers that
    know the workload size can set a minimum partition count with ``at_least``.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(max(shuffle_partitions, parallelism, at_least), *keys)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently; return results in order or raise on failure."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
