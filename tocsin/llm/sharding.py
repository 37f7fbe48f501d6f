"""Byte-balanced sharding with histogram sort, using only built-in functions.

Documents are sorted by a seeded hash, which randomizes their order for training. Split points are
not sampled: each iteration counts the exact bytes below a set of probe keys, then refines the
ranges where a split point is still too far from its target. These iterations read only keys and
sizes. The documents themselves go through a single shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tocsin.llm.corpus import pack_rows, unpack_rows, text_or_empty
from tocsin.llm.scratch import stored
from tocsin.operators.ordering import with_prefix_length

ROW_OVERHEAD_BYTES = 16
_TEXT_BITS, _ID_BITS = 40, 22
_MAX_PARTS = 1 << 16
_MAX_PROBES = 1 << 20
_MAX_PROBES_PER_SPLITTER = 256


@dataclass(frozen=True)
class Layout:
    """Sharding configuration.

    A boundary may deviate from its target by ``tolerance`` times the shard size in bytes. Shards
    larger than ``bytes_per_task`` are split further into partitions that are sorted in parallel.
    """

    n_shards: int
    tolerance: float = 0.001
    bytes_per_task: int = 256 << 20
    seed: int = 42

    def __post_init__(self) -> None:
        if min(self.n_shards, self.bytes_per_task) < 1 or self.tolerance < 0:
            raise ValueError(
                "n_shards and bytes_per_task must be positive, tolerance not negative"
            )


class _KeyRange(NamedTuple):
    """Inclusive key range containing a split point, with the byte and row counts below the range."""

    low: int
    high: int
    bytes_below: int
    rows_below: int


def assign_shards(docs: DataFrame, layout: Layout) -> DataFrame:
    """Add ``size``, a zero-based ``shard``, and ``slot``, the zero-based row number in the shard.

    A row's size is its text's UTF-8 length (0 for null) plus ``ROW_OVERHEAD_BYTES``. Each boundary
    is within either the tolerance or half the largest document's size of its target. Shards can be
    empty if documents are few or very large. Identical texts are adjacent and are split only if
    their total size exceeds the largest document. Rows with the same id and text share a shard.
    """
    seed = F.lit(layout.seed)
    text_hash = F.shiftrightunsigned(F.xxhash64(seed, text_or_empty()), 64 - _TEXT_BITS)
    id_hash = F.shiftrightunsigned(F.xxhash64(seed, "doc_id"), 64 - _ID_BITS)
    packed_docs = pack_rows(
        docs,
        key=F.shiftleft(text_hash, _ID_BITS) + id_hash,
        size=F.octet_length(text_or_empty()).cast("long") + ROW_OVERHEAD_BYTES,
    )
    split_points = _find_split_points(stored(packed_docs.select("key", "size")), layout)
    parts_per_shard = len(split_points) // layout.n_shards
    lower_bounds, rows_below = zip(*split_points)
    slot_offsets = [
        n_rows - rows_below[i - i % parts_per_shard]
        for i, n_rows in enumerate(rows_below)
    ]

    partitioned_docs = _with_range_index(
        packed_docs, "part", lower_bounds
    ).repartitionById(len(split_points), "part")
    row_index = (
        F.row_number().over(Window.partitionBy("part").orderBy("key", "doc_id")) - 1
    )
    return unpack_rows(
        partitioned_docs.withColumn(
            "slot", _long_array_literal(slot_offsets)[F.col("part")] + row_index
        ),
        size=F.col("size"),
        shard=F.floor(F.col("part") / parts_per_shard).cast("int"),
        slot=F.col("slot"),
    )


def write_shards(docs: DataFrame, layout: Layout, path: str) -> None:
    """Write Parquet partitioned by shard (``shard=0``, ``shard=1``, ...) to a new ``path``."""
    sharded = assign_shards(docs, layout).sortWithinPartitions("shard", "slot")
    sharded.write.partitionBy("shard").parquet(path)


def _find_split_points(sizes: DataFrame, layout: Layout) -> list[tuple[int, int]]:
    """Return (lower bound, rows below it) per partition. All shards have the same partition count."""
    total_bytes, max_row_bytes = (
        value or 0 for value in sizes.agg(F.sum("size"), F.max("size")).first()
    )
    parts_per_shard = math.ceil(total_bytes / layout.n_shards / layout.bytes_per_task)
    n_parts = layout.n_shards * max(
        min(parts_per_shard, _MAX_PARTS // layout.n_shards), 1
    )
    if not total_bytes:
        return [(0, 0)] * n_parts

    tolerance_bytes = layout.tolerance * total_bytes / n_parts
    full_range = _KeyRange(0, (1 << _TEXT_BITS + _ID_BITS) - 1, 0, 0)
    split_points = [(0, 0)]
    pending = [(total_bytes * part / n_parts, full_range) for part in range(1, n_parts)]
    while pending:
        key_ranges = sorted({key_range for _, key_range in pending})
        n_probes = min(_MAX_PROBES, _MAX_PROBES_PER_SPLITTER * len(pending)) // len(
            key_ranges
        )
        histograms = _compute_histograms(sizes, key_ranges, max(n_probes, 2))
        targets, pending = pending, []
        for target, key_range in targets:
            lows, highs, bytes_below, rows_below = histograms[key_range]
            bucket = np.searchsorted(bytes_below, target) - 1
            undershoot = target - bytes_below[bucket]
            overshoot = bytes_below[bucket + 1] - target
            low, high = int(lows[bucket]), int(highs[bucket])
            is_small_group = (
                low >> _ID_BITS == high >> _ID_BITS
                and undershoot + overshoot <= max_row_bytes
            )
            if (
                min(undershoot, overshoot) > tolerance_bytes
                and low < high
                and not is_small_group
            ):
                pending.append(
                    (
                        target,
                        _KeyRange(low, high, bytes_below[bucket], rows_below[bucket]),
                    )
                )
            elif undershoot <= overshoot:
                split_points.append((low, int(rows_below[bucket])))
            else:
                split_points.append((high + 1, int(rows_below[bucket + 1])))
    return sorted(split_points)


def _compute_histograms(
    sizes: DataFrame, key_ranges: list[_KeyRange], n_probes: int
) -> dict[_KeyRange, tuple[np.ndarray, ...]]:
    """Split each key range into equal-width buckets and aggregate the non-empty ones.

    Returns each bucket's min and max key, plus the cumulative byte and row counts before each
    bucket and after the last one.
    """
    range_index = F.col("bracket")
    low = _long_array_literal([key_range.low for key_range in key_ranges])[range_index]
    high = _long_array_literal([key_range.high for key_range in key_ranges])[
        range_index
    ]
    width = _long_array_literal(
        [(key_range.high - key_range.low) // n_probes + 1 for key_range in key_ranges]
    )[range_index]
    buckets = (
        _with_range_index(sizes, "bracket", [key_range.low for key_range in key_ranges])
        .filter(F.col("key").between(low, high))
        .groupBy(
            "bracket", F.call_function("div", F.col("key") - low, width).alias("cell")
        )
        .agg(F.min("key").alias("low"), F.max("key"), F.sum("size"), F.count("*"))
        .drop("cell")
        .toArrow()
        .sort_by("low")
    )
    range_indices, *columns = (column.to_numpy() for column in buckets.columns)
    columns_by_range = (
        np.split(column, np.flatnonzero(np.diff(range_indices)) + 1)
        for column in columns
    )
    return {
        key_range: (
            lows,
            highs,
            np.cumsum(np.append(key_range.bytes_below, n_bytes)),
            np.cumsum(np.append(key_range.rows_below, n_rows)),
        )
        for key_range, lows, highs, n_bytes, n_rows in zip(
            key_ranges, *columns_by_range, strict=True
        )
    }


def _with_range_index(
    df: DataFrame, output_col: str, lower_bounds: list[int]
) -> DataFrame:
    """Add the index of the last range whose lower bound is at most ``key``, or 0 if none is."""
    df = df.withColumn("borders", _long_array_literal(lower_bounds[1:]))
    return with_prefix_length(
        df, output_col, "borders", "{} <= key", len(lower_bounds)
    ).drop("borders")


def _long_array_literal(values: list[int]) -> Column:
    """Build an array literal, passed as a single string to avoid one JVM call per element."""
    serialized = F.lit(" ".join(map(str, values)))
    return F.regexp_extract_all(serialized, F.lit(r"\d+"), 0).cast("array<long>")
