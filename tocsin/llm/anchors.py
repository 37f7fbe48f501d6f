"""Content-defined suffix sampling (minimizers) for a sparse suffix array.

Every window of ``window_size`` bytes is assigned an anchor: the position in its first half whose
next eight bytes have the smallest hash. Identical windows therefore have anchors at the same
offset, wherever they occur. Runs of consecutive windows share an anchor, and all of them contain
its core: the half window that starts at the anchor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tocsin.llm.corpus import TEXT_KEY, text_key

MIN_WINDOW = 16
_SCHEMA = "text_hash LONG, n_bytes INT, at INT, first INT, n_windows INT, core LONG"
_POSITION_BITS = 24
_POSITION_MASK = np.uint64((1 << _POSITION_BITS) - 1)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WINDOWS_PER_BATCH = 1 << 15


def core_length(window_size: int) -> int:
    """Return the number of bytes, starting at an anchor, shared by all its possible windows."""
    return window_size - window_size // 2 + 1


def find_anchors(docs_df: DataFrame, window_size: int) -> DataFrame:
    """Return one row per anchor for each document of at least ``window_size`` bytes.

    Each row has the text key, the anchor's byte offset ``at``, the offset of its ``first`` window,
    ``n_windows``, and the XXH64 hash of its ``core``.
    """

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["data"].cast(pa.large_binary())
            _, offsets_buffer, data_buffer = texts.buffers()
            offsets = np.frombuffer(offsets_buffer, np.int64)[texts.offset :][
                : len(texts) + 1
            ]
            text_bytes = memoryview(data_buffer)[offsets[0] : offsets[-1]]
            row_indices, columns = _find_batch_anchors(
                text_bytes, offsets - offsets[0], window_size
            )
            yield pa.record_batch(
                {key: batch[key].take(row_indices) for key in TEXT_KEY} | columns
            )

    keyed_df = (
        docs_df.select("text")
        .withColumns(text_key())
        .filter(F.col("n_bytes") >= window_size)
    )
    binary_df = keyed_df.select(*TEXT_KEY, F.col("text").cast("binary").alias("data"))
    return binary_df.mapInArrow(process_batches, _SCHEMA)


def _find_batch_anchors(
    data: memoryview, text_offsets: np.ndarray, window_size: int
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Return each anchor's text index and output columns for the texts concatenated in ``data``."""
    run_starts, run_anchors = _find_anchor_runs(data, window_size)
    # Trim the runs to exclude windows that cross a text boundary.
    window_ends = text_offsets[1:] - window_size + 1
    split_points = np.union1d(run_starts, np.concatenate([text_offsets, window_ends]))
    row_indices = np.searchsorted(text_offsets, split_points[:-1], "right") - 1
    in_bounds = split_points[:-1] < window_ends[row_indices]
    row_indices = row_indices[in_bounds]
    first_windows = split_points[:-1][in_bounds]
    anchor_offsets = run_anchors[
        np.searchsorted(run_starts, first_windows, "right") - 1
    ]
    core_size = core_length(window_size)
    core_hashes = (
        xxhash.xxh64_intdigest(data[start : start + core_size])
        for start in anchor_offsets.tolist()
    )
    return row_indices, {
        "at": (anchor_offsets - text_offsets[row_indices]).astype(np.int32),
        "first": (first_windows - text_offsets[row_indices]).astype(np.int32),
        "n_windows": np.diff(split_points)[in_bounds].astype(np.int32),
        "core": np.fromiter(core_hashes, np.uint64, len(anchor_offsets)).view(np.int64),
    }


def _find_anchor_runs(
    data: memoryview, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and anchor offsets of each run of windows that share an anchor."""
    n_candidates = window_size // 2
    n_windows = len(data) - window_size + 1
    shingles = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    run_starts = []
    run_anchors = []
    previous_anchor = -1
    for batch_start in range(0, n_windows, _WINDOWS_PER_BATCH):
        batch_size = min(_WINDOWS_PER_BATCH, n_windows - batch_start)
        # Pack the position into the low bits so the minimum hash also gives its leftmost position.
        min_hashes = (
            shingles[batch_start : batch_start + batch_size + n_candidates - 1]
            * _HASH_MULTIPLIER
            & ~_POSITION_MASK
        )
        min_hashes |= np.arange(len(min_hashes), dtype=np.uint64)
        span = 1
        while step := min(span, n_candidates - span):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            span += step
        anchor_offsets = (min_hashes & _POSITION_MASK).view(np.int64) + batch_start
        change_indices = np.flatnonzero(
            np.diff(anchor_offsets, prepend=previous_anchor)
        )
        run_starts.append(batch_start + change_indices)
        run_anchors.append(anchor_offsets[change_indices])
        previous_anchor = anchor_offsets[-1]
    return np.concatenate(run_starts), np.concatenate(run_anchors)
