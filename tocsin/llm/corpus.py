"""Helpers for reading a corpus and preserving input columns through an operator."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.sources.tables import table_path

# Compact join key used in place of the full text, which is too large to shuffle.
TEXT_KEY = ["text_hash", "n_bytes"]
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 << 20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table: doc_id, text, source and any additional columns."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``labels`` table: doc_id and toxic (0 or 1)."""
    return spark.read.parquet(table_path(data_dir, "labels"))


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 2 MB unless the session already configures a size.

    Texts fill Spark's default 64 MB batch, and each task holds several off-heap copies of a batch.
    The setting is read at execution time, so it is not restored. It does not affect results.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, _BATCH_BYTES)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def text_key() -> dict[str, Column]:
    """Return the ``TEXT_KEY`` columns. Unlike ``doc_id``, they are never null and may repeat."""
    return {
        "text_hash": F.xxhash64(text_or_empty()),
        "n_bytes": F.octet_length(text_or_empty()),
    }


def pack_rows(docs: DataFrame, **extra_cols: Column) -> DataFrame:
    """Pack all input columns into a ``row`` struct, alongside ``doc_id`` and ``extra_cols``."""
    aliased_cols = (column.alias(name) for name, column in extra_cols.items())
    return docs.select(F.struct("*").alias("row"), "doc_id", *aliased_cols)


def unpack_rows(df: DataFrame, **result_cols: Column) -> DataFrame:
    """Restore the columns packed by ``pack_rows``, adding or replacing ``result_cols`` by name."""
    columns = {
        name.lower(): df["row"][name].alias(name) for name in df.select("row.*").columns
    }
    columns |= {name: column.alias(name) for name, column in result_cols.items()}
    return df.select(*columns.values())
