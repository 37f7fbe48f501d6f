"""Test that the deduplication Bloom filter has no false negatives and few false positives."""

import pytest

from tests.llm.samples import EDGE_CASE_ROWS, documents
from tests.support import collect_tuples
from tocsin.llm import exact_dedup


@pytest.fixture
def all_sizes(spark):
    """Build 20,000 unique digests plus groups of 2 to 70 duplicates to overflow any counter."""
    sizes_df = spark.range(2, 20_071).selectExpr("id", "if(id <= 70, id, 1) AS copies")
    return sizes_df.selectExpr(
        "binary(string(id)) digest", "copies", "explode(sequence(1, copies))"
    )


def test_filter_has_low_false_positive_rate(all_sizes):
    unique_df, candidates_df = exact_dedup.split_by_filter(
        all_sizes, exact_dedup.MAX_FILTER_WORDS
    )
    assert unique_df.filter("copies > 1").isEmpty()
    assert candidates_df.filter("copies > 1").count() == sum(range(2, 71))
    assert candidates_df.filter("copies = 1").count() < 400


def test_single_word_filter_has_no_false_negatives(all_sizes):
    unique_df, candidates_df = exact_dedup.split_by_filter(all_sizes, 1)
    assert unique_df.filter("copies > 1").isEmpty()
    assert unique_df.count() + candidates_df.count() == all_sizes.count()


def test_keeps_one_row_with_max_doc_id_per_text(spark):
    rows = [*EDGE_CASE_ROWS, (20, "Case", "a"), (21, "case", "a"), (22, "case ", "a")]
    deduplicated = collect_tuples(
        exact_dedup.drop_exact_duplicates(documents(spark, rows))
    )
    assert [row[0] for row in deduplicated] == [
        None,
        -9,
        2,
        3,
        4,
        5,
        6,
        7,
        20,
        21,
        22,
        2**63 - 1,
    ]
    assert set(deduplicated) <= set(rows)
