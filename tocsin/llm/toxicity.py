"""Toxicity scoring with a factorization machine over hashed terms.

The model learns pairwise interactions as well as per-term weights, so it can learn that an insult
is toxic alongside the mention of a group and harmless elsewhere. Spark runs term hashing and
feature selection on a bounded sample of labelled documents, a small model is fitted on the selected
terms, and all documents are scored in one pass without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.llm.corpus import use_small_batches, text_or_empty
from tocsin.llm.expressions import let
from tocsin.llm.factorization import FactorizationMachine, TrainingConfig
from tocsin.llm.scratch import stored

THRESHOLD = 0.7
MAX_EXAMPLES = 40_000
_TERM_BITS = 24
_STEM_LENGTHS = (4, 6)
# Critical value of the G-test at p = 0.001.
_MIN_G_STATISTIC = 10.83
_ROWS_PER_BATCH = 256


@dataclass(frozen=True)
class ToxicityModel:
    """A factorization machine whose features index into ``terms``, a vocabulary of term hashes."""

    terms: np.ndarray
    machine: FactorizationMachine

    def score(self, text: Column) -> Column:
        """Return the probability that ``text`` is toxic."""
        machine = self.machine

        @F.arrow_udf("double")
        def toxicity(features: pa.Array) -> pa.Array:
            scores = np.empty(len(features))
            for start in range(0, len(features), _ROWS_PER_BATCH):
                batch = slice(start, start + _ROWS_PER_BATCH)
                scores[batch] = machine.probabilities(_as_numpy_rows(features[batch]))
            return pa.array(scores)

        return toxicity(_feature_indices(hash_terms(text), self.terms))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a single-row Parquet table. ``path`` must not already exist."""
        arrays = {"terms": self.terms, **vars(self.machine)}
        row = {name: [values.ravel()] for name, values in arrays.items()}
        table = pa.table(row | {"rank": [self.machine.factors.shape[1]]})
        spark.createDataFrame(table).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        """Load the model that ``save`` wrote to ``path``."""
        row = spark.read.parquet(path).first()
        factors = np.reshape(row.factors, (len(row.terms), row.rank))
        machine = FactorizationMachine(
            np.array(row.bias), np.array(row.weights), factors
        )
        return cls(np.array(row.terms, np.int32), machine)


def hash_terms(text: Column) -> Column:
    """Return the distinct hashes of a text's lower-cased words and their prefix stems.

    The stems let the model generalize to unseen word forms.
    """

    def hash_term(*parts: Column) -> Column:
        return F.shiftrightunsigned(F.hash(*parts), 32 - _TERM_BITS)

    def hash_stems(words: Column, length: int) -> Column:
        return F.transform(
            words, lambda w: hash_term(F.substring(w, 1, length), F.lit(length))
        )

    def hash_words_and_stems(words: Column) -> Column:
        word_hashes = F.transform(words, lambda w: hash_term(w))
        return F.concat(
            word_hashes, *(hash_stems(words, length) for length in _STEM_LENGTHS)
        )

    words = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return F.array_distinct(let(F.array_distinct(words), hash_words_and_stems))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = 16_384,
    fitting: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train a model on at most ``max_examples`` documents, using ``labels`` (doc_id, toxic).

    Sampling is seeded and texts are not truncated. The model keeps the ``max_terms`` terms most
    informative about the label. Labels with a null or no matching document are ignored. Texts are
    deduplicated and count as toxic if any duplicate is labelled toxic. With no training examples,
    every text scores 0.5.
    """
    use_small_batches(docs.sparkSession)
    sort_keys = [F.xxhash64("doc_id", F.lit(fitting.seed)), "doc_id"]
    sampled_labels = (
        labels.select("doc_id", F.col("toxic").cast("int"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(*sort_keys)
        .limit(max_examples)
    )
    examples = stored(
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
        .withColumns({"draw": F.xxhash64("text"), "terms": hash_terms(F.col("text"))})
        .drop("text")
    )
    terms = _select_informative_terms(examples, max_terms)
    # Reapply the limit: a doc_id shared by many texts can fan out in the join.
    table = (
        examples.select(
            "draw", "toxic", _feature_indices(F.col("terms"), terms).alias("features")
        )
        .orderBy("draw")
        .limit(max_examples)
        .toArrow()
    )
    rows = _as_numpy_rows(table["features"].combine_chunks())
    machine = FactorizationMachine.fit(
        rows, table["toxic"].to_numpy(), len(terms), fitting
    )
    return ToxicityModel(terms, machine)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add a toxicity ``score`` and a ``predicted`` label: 1 if ``score >= threshold``, else 0.

    The full text is the only input. Null or empty text scores the same as text with no known terms.
    """
    use_small_batches(docs.sparkSession)
    scored = docs.withColumn("score", model.score(text_or_empty()))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the documents that score below ``threshold``, unchanged."""
    use_small_batches(docs.sparkSession)
    return docs.filter(model.score(text_or_empty()) < threshold)


def _select_informative_terms(examples: DataFrame, max_terms: int) -> np.ndarray:
    """Select the terms most associated with the label, using a likelihood-ratio test (G-test)."""

    def n_log_n(count: Column) -> Column:
        return count * F.log(F.greatest(count, F.lit(1)))

    def log_likelihood(toxic_count: Column, count: Column) -> Column:
        return n_log_n(toxic_count) + n_log_n(count - toxic_count) - n_log_n(count)

    totals = examples.agg(F.count_if(F.col("toxic") == 1), F.count("*")).first()
    total_toxic, total_count = map(F.lit, totals)
    toxic_count = F.col("toxic")
    count = F.col("count")
    g_statistic = 2 * (
        log_likelihood(toxic_count, count)
        + log_likelihood(total_toxic - toxic_count, total_count - count)
        - log_likelihood(total_toxic, total_count)
    )
    top_terms = (
        examples.select("toxic", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.count("*").alias("count"))
        .select("term", g_statistic.alias("evidence"))
        .filter(F.col("evidence") >= _MIN_G_STATISTIC)
        .orderBy(F.desc("evidence"), "term")
        .limit(max_terms)
    )
    return top_terms.toArrow()["term"].to_numpy()


def _feature_indices(hashes: Column, terms: np.ndarray) -> Column:
    """Map ``hashes`` to their indices in ``terms``, dropping out-of-vocabulary hashes."""

    @F.arrow_udf("array<int>")
    def known_terms(hash_lists: pa.Array) -> pa.Array:
        indices = pc.index_in(hash_lists.values, pa.array(terms, pa.int32())).fill_null(
            -1
        )
        index_rows = _as_numpy_rows(
            pa.ListArray.from_arrays(hash_lists.offsets, indices)
        )
        return pa.array([row[row >= 0] for row in index_rows], pa.list_(pa.int32()))

    return known_terms(hashes)


def _as_numpy_rows(lists: pa.ListArray) -> list[np.ndarray]:
    end_offsets = np.cumsum(lists.value_lengths().to_numpy())
    return np.split(lists.flatten().to_numpy(), end_offsets)[:-1]
