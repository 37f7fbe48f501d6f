"""Apply one corpus operator to Parquet documents, and write the result to a new folder.

An output that exists is never replaced: the job fails instead.
"""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tocsin.llm import (
    bpe,
    exact_dedup,
    fingerprints,
    line_dedup,
    mixing,
    pii,
    sharding,
    simhash,
    suffix_dedup,
    toxicity,
)
from tocsin.llm.gray_index import GrayIndex
from tocsin.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command."""
    given = _build_parser().parse_args(argv)
    spark = spark or build_session(f"tocsin {given.command}")
    given.run(spark.read.parquet(given.input), given)


def train_toxicity(docs: DataFrame, given: Namespace) -> None:
    """Fit a toxicity model to labelled documents, and save it."""
    labels = docs.sparkSession.read.parquet(given.labels)
    toxicity.fit_toxicity(docs, labels, given.max_examples).save(
        docs.sparkSession, given.output
    )


def drop_toxic(docs: DataFrame, given: Namespace) -> None:
    """Drop the documents that a saved model rejects."""
    model = toxicity.ToxicityModel.load(docs.sparkSession, given.model)
    toxicity.drop_toxic(docs, model, given.threshold).write.parquet(given.output)


def redact_pii(docs: DataFrame, given: Namespace) -> None:
    """Mask personal data and access keys."""
    pii.redact_pii(docs, min_score=given.min_score).write.parquet(given.output)


def strip_boilerplate(docs: DataFrame, given: Namespace) -> None:
    """Remove the lines that many sites share."""
    line_dedup.strip_boilerplate(docs, given.site, given.min_sites).write.parquet(
        given.output
    )


def drop_exact_duplicates(docs: DataFrame, given: Namespace) -> None:
    """Keep one row of each text."""
    exact_dedup.drop_exact_duplicates(docs, given.filter_words).write.parquet(
        given.output
    )


def drop_near_duplicates(docs: DataFrame, given: Namespace) -> None:
    """Keep one document of each group of near copies."""
    index = GrayIndex(given.max_distance)
    simhash.drop_near_duplicates(docs, given.shingle_words, index).write.parquet(
        given.output
    )


def strip_repeats(docs: DataFrame, given: Namespace) -> None:
    """Remove every occurrence of the passages that repeat."""
    suffix_dedup.strip_repeats(docs, given.min_length).write.parquet(given.output)


def containment(docs: DataFrame, given: Namespace) -> None:
    """Estimate how much of each text another corpus has."""
    corpus = docs.sparkSession.read.parquet(given.corpus)
    sketcher = fingerprints.Sketcher(scale=given.scale)
    fingerprints.with_containment(docs, corpus, sketcher).write.parquet(given.output)


def mix(docs: DataFrame, given: Namespace) -> None:
    """Repeat and sample the sources to their weights; one without a weight is left out."""
    recipe = mixing.Recipe(
        dict(given.weight), given.volume, given.max_epochs, given.seed
    )
    mixing.mix_sources(docs, recipe).write.parquet(given.output)


def tokenize(docs: DataFrame, given: Namespace) -> None:
    """Add each text's token_ids."""
    tokenizer = bpe.Tokenizer(docs.sparkSession, bpe.read_ranks(given.vocabulary))
    docs.withColumn("token_ids", tokenizer.encode("text")).write.parquet(given.output)


def shard(docs: DataFrame, given: Namespace) -> None:
    """Shuffle the documents into shards of near-equal bytes."""
    sharding.write_shards(
        docs, sharding.Layout(given.shards, seed=given.seed), given.output
    )


def source_weight(text: str) -> tuple[str, float]:
    """Parse ``SOURCE=WEIGHT``."""
    source, weight = text.rsplit("=", 1)
    return source, float(weight)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="python -m tocsin.llm", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def command(
        run: Callable[[DataFrame, Namespace], None], **defaults: object
    ) -> ArgumentParser:
        name = run.__name__.replace("_", "-")
        purpose = run.__doc__
        added = commands.add_parser(name, help=purpose, description=purpose)
        added.set_defaults(run=run)
        added.add_argument("input", help="Parquet documents")
        added.add_argument("output", help="a folder that doesn't exist yet")
        for option, default in defaults.items():
            flag = f"--{option.replace('_', '-')}"
            added.add_argument(
                flag, type=type(default), default=default, help=f"({default})"
            )
        return added

    command(train_toxicity, max_examples=toxicity.MAX_EXAMPLES).add_argument(
        "--labels", required=True, help="Parquet rows of doc_id, and toxic as 0 or 1"
    )
    command(drop_toxic, threshold=toxicity.THRESHOLD).add_argument(
        "--model", required=True, help="an output of train-toxicity"
    )
    command(redact_pii, min_score=pii.MIN_SCORE)
    command(strip_boilerplate, site="source", min_sites=line_dedup.MIN_SITES)
    command(drop_exact_duplicates, filter_words=exact_dedup.MAX_FILTER_WORDS)
    command(
        drop_near_duplicates,
        shingle_words=simhash.SHINGLE_WORDS,
        max_distance=GrayIndex.max_distance,
    )
    command(strip_repeats, min_length=suffix_dedup.MIN_LENGTH)
    command(containment, scale=fingerprints.Sketcher.scale).add_argument(
        "--corpus", required=True, help="the Parquet documents to look in"
    )
    recipe = mixing.Recipe
    command(
        mix, volume=recipe.volume, max_epochs=recipe.max_epochs, seed=recipe.seed
    ).add_argument(
        "--weight",
        required=True,
        action="append",
        type=source_weight,
        metavar="SOURCE=WEIGHT",
    )
    command(tokenize).add_argument(
        "--vocabulary", help="a rank file (the one in $TOKENIZER_DIR)"
    )
    command(shard, seed=sharding.Layout.seed).add_argument(
        "--shards", required=True, type=int
    )
    return parser
