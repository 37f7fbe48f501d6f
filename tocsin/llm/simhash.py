"""Near-duplicate detection based on the Hamming distance between 64-bit SimHash fingerprints.

Texts are fingerprinted without being shuffled. Fingerprints are deduplicated before the search,
so any number of copies adds only one entry to the index.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tocsin.llm.components import connected_components
from tocsin.llm.corpus import (
    TEXT_KEY,
    pack_rows,
    text_key,
    unpack_rows,
    use_small_batches,
)
from tocsin.llm.gray_index import GrayIndex
from tocsin.llm.scratch import stored
from tocsin.operators.joins import lookup_join

SHINGLE_WORDS = 3
_SEED = 42
_SHINGLES_PER_BATCH = 1 << 16


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of a full text: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, A to Z are lowercased, and repeated shingles count each
    time. Text shorter than a shingle is treated as one shingle. Null or blank text hashes to 0.
    """

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        fingerprints = (
            _compute_simhash(data.as_py() or b"", shingle_words) for data in texts
        )
        return pa.array(fingerprints, pa.int64())

    return fingerprint(text.cast("binary"))


def near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, index: GrayIndex = GrayIndex()
) -> DataFrame:
    """Return one row per document with doc_id, fingerprint (16 hex digits) and component_id.

    Documents are linked if their fingerprints are within the index's ``max_distance``. component_id
    is the smallest doc_id in the connected component, and is null only if all its ids are null.
    Null, blank and duplicate texts are linked like any others, and duplicate rows are preserved.
    """
    fingerprints = _fingerprint_documents(docs, shingle_words)
    with_components = lookup_join(
        fingerprints,
        _find_duplicate_groups(fingerprints, index),
        ["fingerprint"],
        ["doc_id"],
        "left",
    )
    return with_components.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, index: GrayIndex = GrayIndex()
) -> DataFrame:
    """Keep one unmodified row per ``near_duplicates`` component, choosing the smallest doc_id."""
    fingerprints = _fingerprint_documents(docs, shingle_words)
    text_components = (
        lookup_join(
            fingerprints,
            _find_duplicate_groups(fingerprints, index),
            ["fingerprint"],
            salt=["doc_id"],
        )
        .select(*TEXT_KEY, "root", "component_id")
        .distinct()
    )
    packed_docs = lookup_join(
        pack_rows(docs, **text_key()), text_components, TEXT_KEY, ["doc_id"], "left"
    )
    representatives = (
        packed_docs.filter("root IS NOT NULL AND doc_id <=> component_id")
        .groupBy("root")
        .agg(F.min_by("row", "text_hash").alias("row"))
    )
    return unpack_rows(
        packed_docs.filter("root IS NULL")
        .select("row")
        .union(representatives.select("row"))
    )


def _fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    use_small_batches(docs.sparkSession)
    fingerprint = simhash(F.col("text"), shingle_words)
    return stored(pack_rows(docs, fingerprint=fingerprint, **text_key()).drop("row"))


def _find_duplicate_groups(fingerprints: DataFrame, index: GrayIndex) -> DataFrame:
    """Return the fingerprints in multi-row components, with their ``root`` and ``component_id``."""
    aggregations = F.min("doc_id").alias("first"), F.count("*").alias("rows")
    distinct_fingerprints = stored(
        fingerprints.groupBy("fingerprint").agg(*aggregations)
    )
    roots = connected_components(index.links(distinct_fingerprints)).withColumnRenamed(
        "node", "fingerprint"
    )
    linked_fingerprints = roots.union(roots.select("root", "root").distinct())
    members = stored(
        distinct_fingerprints.join(linked_fingerprints, "fingerprint", "left")
        .filter("root IS NOT NULL OR rows > 1")
        .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    )
    component_ids = members.groupBy("root").agg(F.min("first").alias("component_id"))
    return lookup_join(
        members.drop("first"), component_ids, ["root"], salt=["fingerprint"]
    )


def _compute_simhash(data: bytes, shingle_words: int) -> int:
    words = data.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(width))))
    hashes = map(xxhash.xxh64_digest, shingles, repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    while digests := b"".join(islice(hashes, _SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    majority_bits = 2 * bit_counts > len(words) - width + 1
    return int.from_bytes(np.packbits(majority_bits).tobytes(), signed=True)
