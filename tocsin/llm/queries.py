"""Queries that run each operator on a data directory's ``documents`` with production settings.

Each query takes ``(spark, data_dir)`` and returns one row per document. When an operator's output
is as large as the corpus, the query returns digests instead, which can be used to compare runs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.llm import (
    bpe,
    exact_dedup,
    line_dedup,
    mixing,
    pii,
    sharding,
    simhash,
    suffix_dedup,
    toxicity,
)
from tocsin.llm.corpus import read_documents, read_labels, text_or_empty

TRAINING_MIX = mixing.Recipe(weights=(3, 1, 2), volume=1.5, max_epochs=2)
TRAINING_SHARDS = sharding.Layout(n_shards=40)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's token count, with digests of its token ids and decoded bytes."""
    return round_trip_report(read_documents(spark, data_dir))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and connected component, linking at Hamming distance <= 3."""
    return simhash.near_duplicates(read_documents(spark, data_dir))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of exact copies of each text and which copy is kept."""
    return exact_dedup.exact_duplicates(read_documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether it is in the third held out from training."""
    docs = read_documents(spark, data_dir)
    scored = toxicity.score_toxicity(
        docs, toxicity_model(docs, read_labels(spark, data_dir))
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    mix_plan = mixing.plan_mix(read_documents(spark, data_dir), TRAINING_MIX)
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", "taken", "repeats"
    )


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in five or more sources from each text."""
    cleaned = line_dedup.remove_boilerplate(read_documents(spark, data_dir))
    return cleaned.select("doc_id", "n_lines", "n_removed", "text")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's PII spans, with counts and a digest for the four base kinds."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("pii", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    base_kinds = [recognizer.kind for recognizer in pii.BASE_RECOGNIZERS]
    return pii.find_pii(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("pii")).alias("spans"),
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each text's bytes in repeated 200-byte substrings and hash the remaining bytes."""
    n_bytes = F.octet_length(text_or_empty()).cast("long")
    return suffix_dedup.remove_repeats(read_documents(spark, data_dir)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot across 40 shards of roughly equal byte size.

    Balancing by bytes makes no stability guarantee when a shard is added, so ``grown_shard`` is null.
    """
    checksum = F.crc32(text_or_empty().cast("binary"))
    docs = read_documents(spark, data_dir).withColumn("text_crc32", checksum)
    return sharding.assign_shards(docs, TRAINING_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Fit a toxicity model, excluding the held-out labels."""
    return toxicity.fit_toxicity(docs, labels.filter(~_is_held_out()))


def round_trip_report(docs: DataFrame, with_ids: bool = False) -> DataFrame:
    """Encode and decode every text, returning doc_id, n_tokens, ids_sha256 and decoded_sha256.

    Also returns token_ids if ``with_ids`` is set. The ids are hashed as little-endian 32-bit
    integers on the worker that produced them.
    """
    tokenizer = bpe.Tokenizer(docs.sparkSession, bpe.read_ranks())
    schema = "n_tokens LONG, ids_sha256 STRING, decoded_sha256 STRING"

    @F.arrow_udf(f"{schema}, token_ids ARRAY<INT>" if with_ids else schema)
    def compute_digests(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = bpe.Decoder(tokenizer.ranks.value)
        for id_lists in batches:
            id_bytes = (
                ids.values.to_numpy().astype("<u4").tobytes() for ids in id_lists
            )
            columns = {
                "n_tokens": id_lists.value_lengths().cast(pa.int64()),
                "ids_sha256": [_sha256(data) for data in id_bytes],
                "decoded_sha256": [
                    _sha256(data.as_py()) for data in decoder.decode(id_lists)
                ],
            } | ({"token_ids": id_lists} if with_ids else {})
            yield pa.record_batch(columns).to_struct_array()

    report = docs.select(
        "doc_id", compute_digests(tokenizer.encode("text")).alias("report")
    )
    return report.select("doc_id", "report.*")


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)


def _sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()
