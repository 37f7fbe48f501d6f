"""Test that source mixing is reproducible and meets its water-filling targets."""

from collections import Counter, defaultdict
from dataclasses import replace
from fractions import Fraction

import pytest

from tests.llm.samples import EDGE_CASE_ROWS, documents, read_document_rows, split_words
from tests.support import collect_dicts, collect_by_key, collect_tuples
from tocsin.llm import queries
from tocsin.llm.mixing import Recipe, mix_sources, plan_mix


def expected_targets(sizes):
    sources = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (3, 1, 2)[i % 3] for i, name in enumerate(sources)}
    targets, excess = dict.fromkeys(sources, 0), Fraction(3, 2) * sum(sizes.values())
    while excess:
        below_cap = [name for name in sources if targets[name] < 2 * sizes[name]]
        for name in below_cap:
            targets[name] += (
                excess * weights[name] / sum(weights[other] for other in below_cap)
            )
        excess = sum(max(targets[name] - 2 * sizes[name], 0) for name in sources)
        targets = {name: min(targets[name], 2 * sizes[name]) for name in sources}
    return targets


def assert_training_mix(rows):
    by_source = defaultdict(list)
    for row in rows:
        assert row["size"] == len(split_words(row["text"]))
        assert row["taken"] == row["repeats"] * row["size"] <= 2 * row["size"]
        by_source[row["source"]].append(row)
    sizes = {
        source: sum(row["size"] for row in group) for source, group in by_source.items()
    }
    for source, target in expected_targets(sizes).items():
        group = by_source[source]
        assert {row["source_size"] for row in group} == {sizes[source]}
        assert [row["target"] for row in group] == pytest.approx(
            [float(target)] * len(group)
        )
        assert (
            abs(sum(row["taken"] for row in group) - target)
            <= max(row["size"] for row in group) / 2
        )
        assert (
            max(row["repeats"] for row in group) - min(row["repeats"] for row in group)
            <= 1
        )


def test_meets_targets_on_full_corpus(spark, data_dir):
    plan = collect_by_key(queries.source_mix(spark, data_dir), "doc_id")
    rows = read_document_rows(data_dir)
    assert_training_mix(
        [
            plan[doc_id] | {"text": text, "source": source}
            for doc_id, text, source in rows
        ]
    )


def test_meets_targets_with_edge_cases_and_skewed_source(spark, huge_data):
    skewed_rows = [(100 + n, "word " * (3_000 + n), "hot") for n in range(40)]
    rows = [*EDGE_CASE_ROWS, *skewed_rows, (99, "", "wordless")]
    plan = collect_dicts(plan_mix(documents(spark, rows), queries.TRAINING_MIX))
    assert len(plan) == len(rows)
    assert_training_mix(plan)


def test_redistributes_excess_and_is_deterministic_per_seed(spark):
    counts = {"small": 10, None: 40, "large": 200, "unlisted": 50}
    sources = [source for source, count in counts.items() for _ in range(count)]
    docs = documents(spark, [(n, "word", source) for n, source in enumerate(sources)])
    config = Recipe({"small": 4, None: 1, "large": 1}, volume=1, max_epochs=2.5)
    mix = collect_tuples(mix_sources(docs, config))
    assert Counter(row[2] for row in mix) == {"small": 25, None: 100, "large": 175}
    assert collect_tuples(mix_sources(docs.repartition(7), config)) == mix
    assert collect_tuples(mix_sources(docs, replace(config, seed=1))) != mix


def test_unreachable_volume_is_capped_at_max_epochs(spark):
    docs = documents(spark, [(1, "a b", "x"), (2, "c", "y")])
    assert collect_tuples(
        plan_mix(docs, Recipe([1], volume=9)), "target", "repeats"
    ) == [(2, 2), (4, 2)]


@pytest.mark.parametrize("weights", [[], {"a": -1}])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError):
        Recipe(weights)
