"""Test that every operator handles empty input and column name collisions."""

import pytest
from pyspark.sql import functions as F

from tests.llm.samples import documents, random_text
from tests.support import collect_dicts, make_df
from tocsin.llm import (
    exact_dedup,
    fingerprints,
    line_dedup,
    mixing,
    pii,
    queries,
    sharding,
    simhash,
    suffix_dedup,
    toxicity,
)

CONFLICTING_COLUMNS = """row count text_hash n_bytes digest key Size slot shard part flags origin draw repeats
    target taken source_size site line removed n_lines n_removed kept_bytes fingerprint root rank
    component_id keep_id toxic score predicted pii sketch hash containment report _key _shard a.b
""".split()


def scored(docs):
    labels = make_df(
        docs.sparkSession, "doc_id LONG, toxic INT, text STRING", [(0, 0, "clash")]
    )
    return toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels))


# Each operator and the columns it adds or replaces; None if it does not pass input columns through.
OPERATORS = {
    "bpe": (queries.round_trip_report, None),
    "simhash": (simhash.near_duplicates, None),
    "exact": (exact_dedup.exact_duplicates, None),
    "drop_exact": (exact_dedup.drop_exact_duplicates, ""),
    "toxicity": (scored, "score predicted"),
    "mixing": (
        lambda docs: mixing.plan_mix(docs, queries.TRAINING_MIX),
        "size source_size target taken repeats",
    ),
    "lines": (line_dedup.remove_boilerplate, "n_lines n_removed"),
    "pii": (pii.find_pii, "pii"),
    "redaction": (pii.redact_pii, ""),
    "sketches": (fingerprints.sketch_documents, "sketch"),
    "containment": (
        lambda docs: fingerprints.with_containment(docs, docs),
        "containment",
    ),
    "suffixes": (suffix_dedup.remove_repeats, "removed kept_bytes"),
    "shards": (
        lambda docs: sharding.assign_shards(docs, sharding.Layout(2)),
        "size shard slot",
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_no_rows(spark, name):
    operator, _ = OPERATORS[name]
    assert collect_dicts(operator(documents(spark, []))) == []


@pytest.mark.parametrize("name", OPERATORS)
def test_conflicting_columns_are_preserved_or_replaced(spark, name):
    operator, added = OPERATORS[name]
    docs = documents(spark, [random_text(1, 60), random_text(2, 9), None])
    result_df = operator(
        docs.select("*", *(F.lit("mine").alias(c) for c in CONFLICTING_COLUMNS))
    )
    rows = collect_dicts(result_df)
    assert sorted(row["doc_id"] for row in rows) == [0, 1, 2]
    assert len({column.lower() for column in result_df.columns}) == len(
        result_df.columns
    )
    preserved = [
        c
        for c in CONFLICTING_COLUMNS
        if added is not None and c.lower() not in added.split()
    ]
    for row in rows:
        assert [column for column, value in row.items() if value == "mine"] == preserved
