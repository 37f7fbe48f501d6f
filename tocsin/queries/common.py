"""Input and output helpers shared by the queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tocsin.operators.validation import deduplicate_events
from tocsin.session import scratch_folder
from tocsin.sources.tables import read_table


def read_archive_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid, deduplicated alerts from the archive."""
    return deduplicate_events(read_table(spark, data_dir, "alert_events"))


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if given, otherwise a new scratch folder."""
    return output or scratch_folder(spark, "output")


def rename_series_to_region(df: DataFrame) -> DataFrame:
    """Rename ``series_name`` to ``region`` in a DataFrame that contains only regional series."""
    return df.withColumnRenamed("series_name", "region")
