"""Joins that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tocsin.session import materialize

ROWS_PER_SHARD = 500_000
MAX_BROADCAST_BYTES = 32 << 20
# Estimated overhead per broadcast row, on top of the size of its values as strings.
_ROW_OVERHEAD_BYTES = 64
KEY_BUCKETS = MAX_BROADCAST_BYTES // _ROW_OVERHEAD_BYTES


def can_broadcast(rows: DataFrame) -> bool:
    """Scan ``rows`` and return whether their estimated size is within the broadcast limit."""
    size_expr = f"sum(octet_length(string(struct(*))) + {_ROW_OVERHEAD_BYTES})"
    return (rows.selectExpr(size_expr).first()[0] or 0) <= MAX_BROADCAST_BYTES


def prefilter_by_keys(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``rows``, without shuffling them, to those whose ``keys`` may be in ``keys_df``.

    Only the hash bucket IDs of ``keys_df`` are broadcast: at most ``KEY_BUCKETS``, regardless of
    either table's size. All matching rows are kept, but bucket collisions cause false positives.
    """
    key_hash = F.xxhash64(*(F.col(key).cast(rows.schema[key].dataType) for key in keys))
    bucket = F.pmod(key_hash, F.lit(KEY_BUCKETS))
    key_buckets = keys_df.select(bucket.alias("_bucket")).distinct()
    return rows.join(F.broadcast(key_buckets), bucket == F.col("_bucket"), "left_semi")


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join potentially skewed ``rows`` to a ``lookup`` of any size (inner or left equi-join).

    The lookup is materialized and its size estimated. A small lookup is broadcast to avoid
    shuffling ``rows``. Otherwise this falls back to ``salted_join``.
    """
    lookup = materialize(lookup)
    if can_broadcast(lookup):
        return rows.join(F.broadcast(lookup), list(keys), how)
    return salted_join(rows, lookup, keys, salt, how)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt: Sequence[str],
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join with hot keys salted. Pass ``sizes`` to skip counting rows per key."""
    sizes = rows.groupBy(*keys).count() if sizes is None else sizes
    salted_rows, replicated_lookup = with_shards(
        rows, lookup, sizes, keys, salt, ROWS_PER_SHARD
    )
    return salted_rows.join(replicated_lookup, [*keys, "_shard"], how).drop("_shard")


def with_shards(
    rows: DataFrame,
    lookup: DataFrame,
    sizes: DataFrame,
    keys: Sequence[str],
    salt: Sequence[str],
    per_shard: int,
) -> tuple[DataFrame, DataFrame]:
    """Add a ``_shard`` column to both sides, targeting at most ``per_shard`` rows per shard.

    A key is hot if its ``count`` in ``sizes`` exceeds ``per_shard``. Its rows are distributed
    across shards by a hash of the ``salt`` columns, and its lookup rows are replicated to every
    shard. Other keys have a single shard and are not replicated.
    """
    # Hashing keeps the hot key table small. Cast first, as the hash depends on the data type.
    key_hash = F.xxhash64(*(F.col(key).cast(rows.schema[key].dataType) for key in keys))
    hot_keys = materialize(
        sizes.filter(F.col("count") > per_shard)
        .groupBy(key_hash.alias("_key"))
        .agg(F.ceil(F.max("count") / per_shard).alias("_shards"))
    )
    if hot_keys.isEmpty():
        return rows.withColumn("_shard", F.lit(0)), lookup.withColumn(
            "_shard", F.lit(0)
        )
    if can_broadcast(hot_keys):
        hot_keys = F.broadcast(hot_keys)

    def add_shard_column(df: DataFrame, shard: Column) -> DataFrame:
        joined = df.withColumn("_key", key_hash).join(hot_keys, "_key", "left")
        return joined.select(*df.columns, shard.alias("_shard"))

    num_shards = F.coalesce("_shards", F.lit(1))
    return (
        add_shard_column(rows, F.pmod(F.xxhash64(*salt), num_shards)),
        add_shard_column(lookup, F.explode(F.sequence(F.lit(0), num_shards - 1))),
    )
