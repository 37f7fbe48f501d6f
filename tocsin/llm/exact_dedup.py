"""Exact duplicates, found in two passes with a Bloom filter. Built-in functions only.

The first pass adds every text's hash to a counting Bloom filter, whose cells that were hit twice
become a filter of possibly repeated hashes. In the second pass only the rows that this filter flags
are shuffled and compared by SHA-256. All others are certainly unique and pass straight through.

A hash counts in three 3-bit cells of one 64-bit word, so a plain ``sum`` per word builds the
filter, and any number of copies is combined before it leaves its task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tocsin.llm.corpus import pack_rows, unpack_rows, text_or_empty
from tocsin.llm.scratch import stored
from tocsin.operators.joins import lookup_join

MAX_FILTER_WORDS = 1 << 21
_PROBES, _CELLS_PER_PROBE, _CELL_BITS = 3, 7, 3
_LOWEST_BITS = sum(1 << _CELL_BITS * cell for cell in range(_PROBES * _CELLS_PER_PROBE))


def exact_duplicates(
    docs: DataFrame, max_filter_words: int = MAX_FILTER_WORDS
) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept and text_sha256.

    Whole texts are compared as they are, null as empty, and of equal ones the largest doc_id stays.
    A null id ranks below all others. Rows that repeat both id and text get the same verdict.

    The broadcast filter has at most ``max_filter_words`` rows of 16 bytes; allow a word per five
    texts that have copies. A smaller filter gives the same result and shuffles more rows.
    """
    digests = stored(docs.select("doc_id", _text_digest().alias("digest")))
    unique, suspects = split_by_filter(digests, max_filter_words)
    groups = (
        suspects.groupBy("digest")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .filter("group_size > 1")
    )
    grouped = lookup_join(suspects, groups, ["digest"], salt=["doc_id"], how="left")
    keep_id = F.coalesce("keep_id", "doc_id")
    return unique.unionByName(grouped, allowMissingColumns=True).select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame, max_filter_words: int = MAX_FILTER_WORDS
) -> DataFrame:
    """One unchanged row of each text, chosen as by ``exact_duplicates``."""
    unique, suspects = split_by_filter(
        pack_rows(docs, digest=_text_digest()), max_filter_words
    )
    chosen = suspects.groupBy("digest").agg(
        F.max_by("row", F.struct("doc_id")).alias("row")
    )
    return unpack_rows(unique.select("row").union(chosen.select("row")))


def split_by_filter(
    rows: DataFrame, max_filter_words: int
) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``digest`` is certainly unique, and those whose ``digest`` may repeat."""
    word = F.pmod(F.xxhash64("digest"), F.lit(max(rows.count(), 1)))
    cells = sum(_probe_cell_mask(probe) for probe in range(_PROBES))
    counters = rows.groupBy(word.alias("word")).agg(
        F.try_sum(cells).alias("counts"),
        F.count("*").alias("hits"),
        F.bit_or(cells).alias("once"),
    )
    above_one = F.expr(f"(counts >> 1 | counts >> 2) & {_LOWEST_BITS}")
    # In a crowded word a counter may have overflowed, so all its used cells count as hit twice.
    twice = F.when(F.col("hits") < 1 << _CELL_BITS, above_one).otherwise(F.col("once"))

    def folded(word: Column, cells: Column) -> tuple[Column, Column]:
        """A flag needs one bit of a cell, so three words interleave; further ones are overlaid."""
        place = F.pmod(word, F.lit(_CELL_BITS * max_filter_words))
        return F.floor(place / _CELL_BITS), _shift_left(cells, place % _CELL_BITS)

    slot, flags = folded(F.col("word"), twice)
    repeated = stored(
        counters.filter(F.bit_count(twice) >= _PROBES)
        .groupBy(slot.alias("slot"))
        .agg(F.bit_or(flags).alias("flags"))
    )
    slot, wanted = folded(word, cells)
    probed = rows.withColumn("slot", slot).join(F.broadcast(repeated), "slot", "left")
    may_repeat = F.col("flags").bitwiseAND(wanted).eqNullSafe(wanted)
    return (
        probed.filter(~may_repeat)[rows.columns],
        probed.filter(may_repeat)[rows.columns],
    )


def _text_digest() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256))


def _probe_cell_mask(probe: int) -> Column:
    """A one in the counter that ``probe`` picks from its own part of the word."""
    picked = F.pmod(F.xxhash64("digest", F.lit(probe)), F.lit(_CELLS_PER_PROBE))
    return _shift_left(
        F.lit(1).cast("long"), _CELL_BITS * (probe * _CELLS_PER_PROBE + picked)
    )


def _shift_left(value: Column, bits: Column) -> Column:
    return F.call_function("shiftleft", value, bits.cast("int"))
