"""Test scaled MinHash sketch estimates against exact results from the full shingle sets."""

import pytest
from pyspark.sql import functions as F

from tests.llm.samples import EDGE_CASE_ROWS, documents, random_text, split_words
from tests.support import collect_dicts, make_df, collect_tuples
from tocsin.llm.fingerprints import (
    Sketcher,
    with_containment,
    estimate_jaccard,
    sketch_documents,
)

SHORT = random_text(1, 3_000)
LONG = random_text(2, 60_000)
PAIRS = [
    (SHORT, f"{LONG} {SHORT}"),
    (SHORT, f"{SHORT[: len(SHORT) // 2]} {LONG}"),
    (SHORT, f"{SHORT[: len(SHORT) * 3 // 4]} {random_text(3, 700)}"),
    (SHORT, SHORT.upper().replace(" ", "\n ")),
    (SHORT, LONG),
]


def shingles(text):
    words = split_words((text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


@pytest.mark.parametrize(
    ("sketcher", "error"), [(Sketcher(scale=1), 1e-12), (Sketcher(), 0.06)]
)
def test_containment_and_jaccard_with_very_different_text_lengths(
    spark, sketcher, error
):
    sketch_a, sketch_b = (sketcher.sketch(F.col(name)) for name in "ab")
    scores_df = make_df(spark, "a STRING, b STRING", PAIRS).withColumns(
        {
            "inside": sketcher.containment(sketch_a, sketch_b),
            "alike": estimate_jaccard(sketch_a, sketch_b),
        }
    )
    for row in collect_dicts(scores_df):
        a, b = shingles(row["a"]), shingles(row["b"])
        assert row["inside"] == pytest.approx(len(a & b) / len(a), abs=error)
        assert row["alike"] == pytest.approx(len(a & b) / len(a | b), abs=error)


def test_sketch_keeps_hashes_below_threshold_or_falls_back_to_minimum(spark):
    docs = documents(
        spark,
        EDGE_CASE_ROWS + [(100 + n, random_text(n, n), "a") for n in range(1, 12)],
    )
    all_hashes = Sketcher(scale=1).sketch(F.col("text"))
    for row in collect_dicts(sketch_documents(docs).withColumn("all", all_hashes)):
        assert len(row["all"]) == len(shingles(row["text"]))
        assert row["sketch"] == (
            [value for value in row["all"] if value < 2**60] or row["all"][:1]
        )


def test_merged_sketch_equals_sketch_of_shingle_union(spark):
    pairs = [
        (SHORT, random_text(3, 500)),
        (SHORT, "tiny"),
        ("tiny", "small"),
        (None, "tiny"),
        ("", None),
    ]
    columns = {
        name: sketcher.merge(sketcher.sketch(F.col("a")), sketcher.sketch(F.col("b")))
        for name, sketcher in {"merged": Sketcher(), "all": Sketcher(scale=1)}.items()
    }
    for row in collect_dicts(
        make_df(spark, "a STRING, b STRING", pairs).withColumns(columns)
    ):
        assert len(row["all"]) == len(shingles(row["a"]) | shingles(row["b"]))
        assert row["merged"] == (
            [value for value in row["all"] if value < 2**60] or row["all"][:1]
        )


def test_empty_and_short_texts_match_only_equivalent_texts(spark):
    pairs_df = make_df(
        spark, "a STRING, b STRING", [(None, " "), ("", "x"), ("x", "x"), ("x", "y")]
    )
    jaccard = estimate_jaccard(*(Sketcher().sketch(F.col(name)) for name in "ab"))
    assert [
        row[2] for row in collect_tuples(pairs_df.withColumn("alike", jaccard))
    ] == [1, 0, 1, 0]


def test_containment_against_corpus(spark):
    corpus = documents(spark, [SHORT, LONG, LONG, None])
    half_overlap = f"{SHORT} {random_text(9, 3_000)}"
    docs = documents(
        spark,
        [LONG[5_000:9_000], half_overlap, half_overlap, random_text(9, 500), None],
    )
    scores = [
        row["containment"]
        for row in collect_dicts(with_containment(docs, corpus), "doc_id")
    ]
    assert scores == pytest.approx([1, 0.5, 0.5, 0, None], abs=0.06)
