"""Document fingerprints as scaled MinHash (FracMinHash) sketches, using only built-in functions.

A sketch keeps every shingle hash in the lowest ``1 / scale`` of the hash space. Its size grows with
the text, and all texts share the same threshold, so sketches merge by union. Unlike fixed-size
sketches, they can estimate the containment of a short text in a much longer one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tocsin.llm.corpus import TEXT_KEY, pack_rows, text_key, unpack_rows, text_or_empty
from tocsin.llm.expressions import WORD_PATTERN, let, index_range
from tocsin.operators.joins import lookup_join

_MAX_HASH = (1 << 63) - 1


@dataclass(frozen=True)
class Sketcher:
    """Column functions for word-shingle sketches, comparable only under identical settings."""

    shingle_words: int = 5
    scale: int = 8

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.scale) < 1:
            raise ValueError("shingle_words and scale must be at least 1")

    def sketch(self, text: Column) -> Column:
        """Return the sorted sketch of the full text, ignoring case and whitespace.

        A text shorter than a shingle is treated as one shingle. If no hash is under the threshold,
        the minimum is kept so short texts remain distinguishable. Only null or blank text produces
        an empty sketch.
        """

        def hash_shingles(words: Column) -> Column:
            n_words = F.size(words)
            n_shingles = F.greatest(
                n_words - self.shingle_words + 1, F.least(n_words, F.lit(1))
            )

            def hash_shingle_at(start: Column) -> Column:
                shingle = (F.get(words, start + i) for i in range(self.shingle_words))
                return F.shiftrightunsigned(F.xxhash64(*shingle), 1)

            return F.transform(index_range(n_shingles), hash_shingle_at)

        words = F.regexp_extract_all(
            F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD_PATTERN), 0
        )
        word_hashes = F.transform(words, lambda word: F.xxhash64(word))
        return self._retained(let(word_hashes, hash_shingles))

    def merge(self, *sketches: Column) -> Column:
        """Merge sketches into one that represents the union of their texts' shingles."""
        return self._retained(F.concat(*sketches))

    def containment(self, query: Column, reference: Column) -> Column:
        """Estimate the fraction of ``query`` shingles in ``reference``; null if none is sampled."""
        sampled = self.sampled(query)
        return F.try_divide(
            F.size(F.array_intersect(sampled, reference)), F.size(sampled)
        )

    def sampled(self, hashes: Column) -> Column:
        """Return the hashes at or below the sampling threshold."""
        return F.filter(hashes, lambda value: value <= _MAX_HASH // self.scale)

    def _retained(self, hashes: Column) -> Column:
        def apply_threshold(values: Column) -> Column:
            threshold = F.greatest(F.array_min(values), F.lit(_MAX_HASH // self.scale))
            return let(
                threshold, lambda bound: F.filter(values, lambda value: value <= bound)
            )

        return F.sort_array(F.array_distinct(let(hashes, apply_threshold)))


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate Jaccard similarity from two sketches, returning 1 if both are empty."""
    n_shared = F.size(F.array_intersect(left, right))
    return F.coalesce(
        F.try_divide(n_shared, F.size(left) + F.size(right) - n_shared), F.lit(1.0)
    )


def format_sketch(sketch: Column) -> Column:
    """Format a sketch as comma-separated hexadecimal numbers."""
    return F.lower(F.array_join(F.transform(sketch, lambda value: F.hex(value)), ","))


def sketch_documents(docs: DataFrame, sketcher: Sketcher = Sketcher()) -> DataFrame:
    """Add a ``sketch`` column without a shuffle. Identical texts produce identical sketches."""
    return docs.withColumn("sketch", sketcher.sketch(F.col("text")))


def with_containment(
    docs: DataFrame, corpus: DataFrame, sketcher: Sketcher = Sketcher()
) -> DataFrame:
    """Add ``containment``, the estimated fraction of each text's shingles found in ``corpus``.

    The value is null for texts with no sampled shingles. The merged corpus sketch stays a DataFrame.
    """
    sampled_hash = F.explode(sketcher.sampled(sketcher.sketch(text_or_empty()))).alias(
        "hash"
    )
    corpus_hashes = (
        corpus.select(sampled_hash).distinct().withColumn("found", F.lit(True))
    )
    keyed_docs = docs.select("doc_id", "text").withColumns(text_key())
    doc_hashes = keyed_docs.select("doc_id", *TEXT_KEY, sampled_hash)
    scores = (
        lookup_join(
            doc_hashes, corpus_hashes, ["hash"], salt=["doc_id", *TEXT_KEY], how="left"
        )
        .groupBy(*TEXT_KEY)
        .agg((F.count("found") / F.count("*")).alias("share"))
    )
    scored_docs = lookup_join(
        pack_rows(docs, **text_key()), scores, TEXT_KEY, ["doc_id"], "left"
    )
    return unpack_rows(scored_docs, containment=F.col("share"))
