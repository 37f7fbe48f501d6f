"""Column expressions whose cost is linear in the text length."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_BLOCK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` reuses it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def index_range(count: Column) -> Column:
    """Return the array ``[0, ..., count - 1]``, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def running_totals(values: Column) -> Column:
    """Return the running totals of an integer array.

    The array is processed in blocks because ``aggregate`` copies its accumulator on every append.
    """

    def prefix_sums(offset: Column, numbers: Column) -> Column:
        return F.aggregate(
            numbers,
            F.array(offset),
            lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x),
        )

    def split_into_blocks(numbers: Column) -> Column:
        n_blocks = F.ceil(F.size(numbers) / _BLOCK_SIZE).cast("int")
        return F.transform(
            index_range(n_blocks),
            lambda i: F.slice(numbers, i * _BLOCK_SIZE + 1, _BLOCK_SIZE),
        )

    def accumulate_blocks(blocks: Column) -> Column:
        sums = F.transform(
            blocks, lambda block: F.aggregate(block, F.lit(0), lambda a, b: a + b)
        )
        offsets = F.slice(prefix_sums(F.lit(0), sums), 1, F.size(blocks))
        return F.zip_with(
            offsets,
            blocks,
            lambda offset, block: F.slice(prefix_sums(offset, block), 2, _BLOCK_SIZE),
        )

    return F.flatten(let(let(values, split_into_blocks), accumulate_blocks))


def split_around_spans(data: Column, spans: Column) -> Column:
    """Return the segments of binary ``data`` before, between and after sorted, disjoint ``spans``.

    Each span is a struct with a ``start`` and an exclusive ``end``. N spans yield N + 1 segments.
    """

    def extract_segments(binary: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), spans["end"])
        ends = F.concat(spans["start"], F.array(F.length(binary)))
        return F.zip_with(
            starts, ends, lambda start, end: binary.substr(start + 1, end - start)
        )

    return let(data, extract_segments)
