"""Substring deduplication using a distributed sparse suffix array built by prefix doubling.

Suffixes that start at anchors (see ``find_anchors``) are first ranked by their cores. Each iteration
then pairs a suffix's rank with the rank 1, 2, 4, ... anchors ahead, sorts the pairs and reranks
them. A suffix is done once it is unique, or once it is still tied at the length threshold, which
confirms that its bytes are duplicated. This covers the interior of every repeated passage.

That leaves the windows at passage edges, whose anchors are tied but which extend beyond the
confirmed spans. Each is compared with all windows that share its core, so the result matches that
of a full suffix array while using about 2% of the rows. Byte strings are compared by their 64-bit
hashes.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tocsin.llm.anchors import MIN_WINDOW, find_anchors, core_length
from tocsin.llm.corpus import TEXT_KEY, pack_rows, text_key, unpack_rows, text_or_empty
from tocsin.llm.expressions import split_around_spans, let, index_range
from tocsin.llm.scratch import stored
from tocsin.operators.joins import lookup_join

MIN_LENGTH = 200
# To avoid skew, windows of cores with more occurrences than this are compared across all tasks.
HOT_CORE_THRESHOLD = 100
_MAX_BYTES_PER_CHAR = 4


def remove_repeats(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Remove every byte covered by a ``min_length``-byte substring that occurs more than once.

    Adds ``removed``, the maximal removed spans as byte offsets (start, exclusive end), and
    ``kept_bytes``, the remaining UTF-8 bytes; a span boundary may split a character. All occurrences
    are removed, including overlapping ones within a text and those in duplicate rows. Matches never
    cross documents. Null is treated as empty, and text shorter than ``min_length`` is unchanged.
    """
    removed = F.col("removed")
    kept_bytes = _remove_spans(
        F.coalesce("row.text", F.lit("")).cast("binary"), removed
    ).cast("binary")
    return unpack_rows(
        _with_removed_spans(docs, min_length), removed=removed, kept_bytes=kept_bytes
    )


def strip_repeats(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Like ``remove_repeats``, but rewrite ``text`` as valid UTF-8 instead of adding columns.

    A character is removed if any of its bytes is. Null text stays null, and every row is returned,
    even if its text ends up empty.
    """

    def strip_spans(data: Column) -> Column:
        def is_char_boundary(offset: Column) -> Column:
            return ~data.substr(offset + 1, F.lit(1)).between(
                F.lit(b"\x80"), F.lit(b"\xbf")
            )

        def align_offset(span: Column, field: str, step: int) -> Column:
            candidates = F.sequence(
                span[field], span[field] + step * (_MAX_BYTES_PER_CHAR - 1)
            )
            return F.coalesce(
                F.get(F.filter(candidates, is_char_boundary), 0), span[field]
            ).alias(field)

        def expand_to_char_boundaries(span: Column) -> Column:
            return F.struct(
                align_offset(span, "start", -1), align_offset(span, "end", 1)
            )

        return _remove_spans(data, F.transform("removed", expand_to_char_boundaries))

    text = let(F.col("row.text").cast("binary"), strip_spans)
    return unpack_rows(
        _with_removed_spans(docs, min_length),
        text=F.when(F.isnotnull("row.text"), text),
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    return F.array_join(split_around_spans(data, spans).cast("array<string>"), "")


def _with_removed_spans(docs: DataFrame, min_length: int) -> DataFrame:
    """Pack the documents with ``pack_rows`` and add their ``removed`` spans."""
    if min_length < MIN_WINDOW:
        raise ValueError(f"min_length must be at least {MIN_WINDOW}")
    repeated_anchors = _find_repeated_anchors(docs, min_length)
    confirmed_spans = stored(
        _merge_spans(_find_spans_by_prefix_doubling(repeated_anchors, min_length))
    )
    edge_spans = _find_edge_spans(
        docs, _with_edge_flag(repeated_anchors, confirmed_spans, min_length), min_length
    )
    spans_by_text = stored(
        _merge_spans(confirmed_spans.unionByName(edge_spans))
        .groupBy(*TEXT_KEY)
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("removed"))
    )
    docs_with_spans = lookup_join(
        pack_rows(docs, **text_key()), spans_by_text, TEXT_KEY, ["doc_id"], "left"
    )
    return docs_with_spans.withColumn("removed", F.coalesce("removed", F.array()))


def _find_repeated_anchors(docs: DataFrame, min_length: int) -> DataFrame:
    """Rank anchors whose core is repeated. Identical texts share rows, counted in ``copies``."""
    anchors = stored(find_anchors(docs, min_length)).withColumn("copies", F.lit(1))
    return stored(
        _rerank_suffixes(anchors, ["core"])
        .groupBy(*TEXT_KEY, "at", "first", "n_windows", "rank", "ties")
        .agg(F.count("*").alias("copies"))
    )


def _rerank_suffixes(suffixes: DataFrame, sort_cols: list[str]) -> DataFrame:
    """Replace ``sort_cols`` with their ``rank`` in sort order, and drop suffixes without ``ties``.

    Equal suffixes are pre-aggregated before the shuffle, and only distinct values are sorted. Ranks
    are joined back with a plain join so that AQE can split partitions skewed by a common passage.
    """
    ranks = (
        suffixes.groupBy(*sort_cols)
        .agg(F.sum("copies").alias("ties"))
        .filter("ties > 1")
        .orderBy(*sort_cols)
        .withColumn("new_rank", F.monotonically_increasing_id())
    )
    ranked = suffixes.join(ranks.hint("shuffle_hash"), sort_cols)
    return ranked.drop(*sort_cols).withColumnRenamed("new_rank", "rank")


def _find_spans_by_prefix_doubling(
    repeated_anchors: DataFrame, min_length: int
) -> DataFrame:
    """Return the spans of suffix prefixes that are still tied once they reach ``min_length``.

    A rank pair represents the bytes from the start of the first suffix to the end of the second's
    prefix, provided the prefixes touch or overlap. Otherwise a suffix between them has already been
    dropped, so the first is dropped too.
    """
    suffixes = repeated_anchors.select(
        *TEXT_KEY,
        "at",
        "copies",
        "rank",
        F.lit(core_length(min_length)).alias("length"),
    )
    text_window = Window.partitionBy(*TEXT_KEY).orderBy("at")
    is_short = F.col("length") < min_length
    confirmed_dfs, offset = [], 1
    while True:
        lead_cols = {
            name: F.lead(name, offset).over(text_window)
            for name in ("at", "rank", "length")
        }
        pairs = (
            suffixes.select(
                "*",
                (lead_cols["at"] - F.col("at")).alias("gap"),
                lead_cols["rank"].alias("next_rank"),
                lead_cols["length"].alias("next_length"),
            )
            .filter(is_short & (F.col("gap") <= F.col("length")))
            .withColumn("length", F.expr("greatest(length, gap + next_length)"))
            .drop("next_length")
        )
        suffixes = stored(
            _rerank_suffixes(pairs, ["rank", "gap", "next_rank"]).drop("ties")
        )
        confirmed_dfs.append(suffixes.filter(~is_short))
        if suffixes.filter(is_short).isEmpty():
            spans = reduce(DataFrame.unionByName, confirmed_dfs)
            return spans.selectExpr(*TEXT_KEY, "at AS start", "at + length AS end")
        offset *= 2


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping spans within each text."""
    text_window = Window.partitionBy(*TEXT_KEY).orderBy("start", "end")
    previous_max_end = F.max("end").over(
        text_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    run_id = F.sum("opens").over(
        text_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        spans.withColumn(
            "opens", F.when(F.col("start") <= previous_max_end, 0).otherwise(1)
        )
        .withColumn("run", run_id)
        .groupBy(*TEXT_KEY, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("run")
    )


def _with_edge_flag(
    repeated_anchors: DataFrame, confirmed_spans: DataFrame, min_length: int
) -> DataFrame:
    """Add ``at_edge``, which is true if an anchor's windows extend beyond the confirmed spans."""
    cumulative_window = (
        Window.partitionBy(*TEXT_KEY)
        .orderBy("first", F.desc_nulls_last("end"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    confirmed_end = F.coalesce(F.max("end").over(cumulative_window), F.lit(0))
    return stored(
        repeated_anchors.unionByName(
            confirmed_spans.withColumnRenamed("start", "first"),
            allowMissingColumns=True,
        )
        .withColumn(
            "at_edge",
            confirmed_end < F.col("first") + F.col("n_windows") - 1 + min_length,
        )
        .filter("end IS NULL")
        .drop("end", "copies")
    )


def _find_edge_spans(
    docs: DataFrame, repeated_anchors: DataFrame, min_length: int
) -> DataFrame:
    """Return the span from the first to the last repeated window of each edge anchor."""
    edge_ranks = stored(repeated_anchors.filter("at_edge").select("rank").distinct())
    anchor_contexts = _with_context_bytes(
        docs, repeated_anchors.join(edge_ranks, "rank", "left_semi"), min_length
    )
    is_hot = F.col("ties") > HOT_CORE_THRESHOLD
    context_length = min_length - core_length(min_length)
    unique_windows = _find_unique_windows(
        anchor_contexts.filter(~is_hot).repartition("rank"), context_length
    ).union(_find_unique_windows(anchor_contexts.filter(is_hot), context_length))
    # Encode each anchor's unique windows as a bitmask so they pre-aggregate before the shuffle.
    mask_words = [
        F.expr(f"bit_or(if(number DIV 64 = {word_index}, shiftleft(1L, number), 0L))")
        for word_index in range(math.ceil((context_length + 1) / 64))
    ]
    masks = unique_windows.groupBy(*TEXT_KEY, "first").agg(
        F.array(*mask_words).alias("unique")
    )
    repeated_indices = F.expr(
        "filter(sequence(0, n_windows - 1), "
        "number -> unique IS NULL OR bit_get(unique[number DIV 64], number % 64) = 0)"
    )
    return (
        repeated_anchors.filter("at_edge")
        .join(masks, [*TEXT_KEY, "first"], "left")
        .withColumn("repeated", repeated_indices)
        .filter("size(repeated) > 0")
        .selectExpr(
            *TEXT_KEY,
            "first + array_min(repeated) AS start",
            f"first + array_max(repeated) + {min_length} AS end",
        )
    )


def _with_context_bytes(
    docs: DataFrame, anchors: DataFrame, min_length: int
) -> DataFrame:
    """Add the bytes of each anchor's windows, excluding the core, for every copy of its text."""
    fields = F.struct("at", "first", "n_windows", "rank", "ties", "at_edge")
    anchors_by_text = stored(
        anchors.groupBy(*TEXT_KEY).agg(F.collect_list(fields).alias("wanted"))
    )
    texts = pack_rows(docs, data=text_or_empty().cast("binary"), **text_key()).drop(
        "row"
    )

    def add_context(data: Column, anchor: Column) -> Column:
        core_end = anchor["at"] + core_length(min_length)
        end = anchor["first"] + anchor["n_windows"] - 1 + min_length
        left_context = data.substr(anchor["first"] + 1, anchor["at"] - anchor["first"])
        return anchor.withField(
            "flanks", F.concat(left_context, data.substr(core_end + 1, end - core_end))
        )

    anchor_contexts = let(
        F.col("data"),
        lambda data: F.transform("wanted", lambda anchor: add_context(data, anchor)),
    )
    return stored(
        texts.join(anchors_by_text, TEXT_KEY).select(
            *TEXT_KEY, F.inline(anchor_contexts)
        )
    )


def _find_unique_windows(anchor_contexts: DataFrame, context_length: int) -> DataFrame:
    """Return edge windows that occur only once, keyed by anchor ``first`` and window ``number``.

    Windows are equal if they have the same core at the same offset and the same ``context_length``
    surrounding bytes. A unique window is a single-row group, so any aggregate returns its location.
    """
    location_aggs = [
        F.max(name).alias(name) for name in (*TEXT_KEY, "first", "at_edge")
    ]
    distinct_contexts = anchor_contexts.groupBy(
        "rank", F.expr("at - first AS offset"), "n_windows", "flanks"
    ).agg(F.count("*").alias("copies"), *location_aggs)
    context_hash = F.expr(
        f"xxhash64(offset - number, substring(flanks, number + 1, {context_length}))"
    )
    return (
        distinct_contexts.withColumn(
            "number", F.explode(index_range(F.col("n_windows")))
        )
        .groupBy("rank", context_hash)
        .agg(
            F.sum("copies").alias("copies"),
            F.max("number").alias("number"),
            *location_aggs,
        )
        .filter("copies = 1 AND at_edge")
        .select(*TEXT_KEY, "first", "number")
    )
