"""From crawled documents to the token ids of a training mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes
the full output of the previous stage. All stages but the last return the ``documents`` columns.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tocsin.llm import line_dedup, mixing, queries, simhash, toxicity
from tocsin.llm.corpus import read_documents, read_labels
from tocsin.llm.scratch import stored
from tocsin.session import build_session
from tocsin.sinks.commits import OutputFolder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labels in ``sf_dir`` and drop the documents it flags."""
    return toxicity.drop_toxic(
        docs, queries.toxicity_model(docs, read_labels(spark, sf_dir))
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources, drop boilerplate-only documents, and update n_chars."""
    return line_dedup.strip_boilerplate(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster. Null and blank texts form one cluster."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the training mix. Repeated rows keep their original doc_id."""
    return mixing.mix_sources(docs, queries.TRAINING_MIX)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ids per row (no tokens for null text), with hashes of ids and decoded text."""
    return queries.round_trip_report(docs, with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, writing intermediate results to Parquet."""
    docs = read_documents(spark, sf_dir)
    *upstream_stages, (_, final_stage) = STAGES
    for _, stage in upstream_stages:
        docs = stored(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def run_resumable(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Like ``run``, but checkpoint each stage's result to ``<output>/<stage_name>``.

    Stages completed by an earlier run are skipped, so an interrupted job resumes from the first
    incomplete stage. Each corpus therefore needs its own ``output`` directory.
    """
    docs = read_documents(spark, sf_dir)
    for stage_name, stage in STAGES:
        checkpoint = OutputFolder(spark, f"{output}/{stage_name}")
        if not checkpoint.live():
            checkpoint.replace(stage(spark, docs, sf_dir).write.parquet)
        docs = spark.read.parquet(checkpoint.current())
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="the folder of documents and labels"
    )
    parser.add_argument(
        "--output", required=True, help="where the stages keep their results"
    )
    given = parser.parse_args()
    run_resumable(build_session("corpus pipeline"), given.data, given.output)
