"""Mix sources according to target weights, with a cap on the number of epochs per source.

Target sizes are allocated by water-filling. Each source is repeated for as many full epochs as its
target allows, and a seeded sample of its documents fills the fractional epoch. Texts are read
twice, to measure and to repeat them, and are shuffled only if the sources are too many to broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tocsin.llm.corpus import pack_rows, unpack_rows, text_or_empty
from tocsin.llm.expressions import WORD_PATTERN, index_range
from tocsin.llm.scratch import stored
from tocsin.operators.joins import lookup_join
from tocsin.operators.ordering import with_row_number, with_running_total


@dataclass(frozen=True)
class Recipe:
    """Configuration for mixing sources. Sizes are measured in words.

    ``weights`` maps sources to weights, and unlisted sources are excluded. A sequence of weights is
    assigned round-robin to the sources in code point order, nulls last. ``volume`` is the output
    size relative to the corpus. Each source contributes at most ``max_epochs`` times its size.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_epochs: float = 2.0
    seed: int = 42

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.volume, self.max_epochs) < 0:
            raise ValueError(
                "A recipe needs weights, and none of its numbers may be negative"
            )


def plan_mix(docs: DataFrame, config: Recipe) -> DataFrame:
    """Add size, source_size, target (per source), repeats and taken (size * repeats) columns.

    Null text has size 0, and a null source is treated as its own source. Each source's total is
    within half a document of its target, counting rows with the same id and text as one document.
    The result is deterministic for given rows and seed, regardless of row order or partitioning.
    """
    planned = _with_repeats(docs, config).withColumn(
        "taken", F.col("size") * F.col("repeats")
    )
    result_cols = ["size", "source_size", "target", "taken", "repeats"]
    return unpack_rows(planned, **{name: F.col(name) for name in result_cols})


def mix_sources(docs: DataFrame, config: Recipe) -> DataFrame:
    """Return each document, unmodified, repeated the number of times computed by ``plan_mix``."""
    planned = _with_repeats(docs, config)
    return unpack_rows(planned.select("row", F.explode(index_range(F.col("repeats")))))


def _with_repeats(docs: DataFrame, config: Recipe) -> DataFrame:
    source = F.col("source").cast("string")
    packed = pack_rows(
        docs,
        # Non-null join key that preserves the source sort order, nulls last.
        origin=F.coalesce(F.concat(F.lit("0"), source), F.lit("1")),
        size=F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long"),
        draw=F.xxhash64(F.lit(config.seed), "doc_id", text_or_empty()),
    )
    doc_sizes = stored(
        packed.groupBy("origin", "draw").agg(F.sum("size").alias("size"))
    )
    source_sizes = doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    targets = _allocate_by_water_filling(
        stored(_with_weights(source_sizes, config.weights)), config
    )

    # Sample each source's fractional epoch in order of the seeded hash (``draw``).
    running_sizes = with_running_total(
        doc_sizes, "running", F.col("size"), "origin", ["draw"]
    )
    cutoffs = (
        lookup_join(running_sizes, targets, ["origin"], salt=["draw"])
        .filter("running - size / 2 < (epochs - floor(epochs)) * source_size")
        .groupBy("origin")
        .agg(F.max("draw").alias("last_draw"))
    )
    planned = lookup_join(
        packed, targets.join(cutoffs, "origin", "left"), ["origin"], ["draw"]
    )
    return planned.withColumn(
        "repeats", F.expr("int(floor(epochs)) + if(draw <= last_draw, 1, 0)")
    )


def _with_weights(sources: DataFrame, weights: Mapping | Sequence) -> DataFrame:
    if isinstance(weights, Mapping):
        source_keys = ["1" if source is None else f"0{source}" for source in weights]
        weight_map = F.map_from_arrays(
            F.lit(source_keys), _double_array_literal(weights.values())
        )
        return sources.withColumn(
            "weight", F.coalesce(weight_map[F.col("origin")], F.lit(0.0))
        )
    numbered = with_row_number(
        sources.withColumn("all", F.lit(0)), "turn", "all", ["origin"]
    )
    weight = _double_array_literal(weights)[(F.col("turn") - 1) % len(weights)]
    return numbered.select(*sources.columns, weight.alias("weight"))


def _allocate_by_water_filling(sources: DataFrame, config: Recipe) -> DataFrame:
    """Add ``epochs`` and ``target``, increasing words per unit weight until the volume is reached.

    Each iteration clamps the sources that reach their cap and redistributes the remaining volume
    among the others. If all sources are clamped, the output falls short of the requested volume.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    cap = size * float(config.max_epochs)
    level = 0.0
    while True:
        is_clamped = weight * level >= cap
        remaining = F.sum(size) * config.volume - F.sum(
            F.when(is_clamped, cap).otherwise(0)
        )
        (next_level,) = sources.agg(
            F.try_divide(remaining, F.sum(F.when(~is_clamped, weight)))
        ).first()
        if next_level is None or next_level <= level:
            break
        level = next_level
    target = F.least(weight * level, cap)
    epochs = F.coalesce(F.try_divide(target, size), F.lit(0.0))
    return sources.select(
        "origin", size, target.alias("target"), epochs.alias("epochs")
    )


def _double_array_literal(numbers: Sequence[float]) -> Column:
    return F.lit([float(number) for number in numbers])
