"""Intermediate tables in the scratch directory shared by all executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tocsin.session import materialize_columnar

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a Parquet table that survives executor loss, and read it back.

    Upstream shuffle files are cleaned up immediately, so an iterative job only needs disk space for
    one step. The table itself is deleted when the application ends.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize_columnar(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
