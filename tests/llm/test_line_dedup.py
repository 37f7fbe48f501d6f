"""Test that lines are removed exactly when they reach the distinct-site threshold."""

from tests.llm.samples import EDGE_CASE_ROWS, documents
from tests.support import collect_tuples
from tocsin.llm import line_dedup

ROWS = [
    (101, "Accept cookies\nfirst\n\nhome\nhome", "a"),
    (102, "second\r\n  Accept cookies\r\n\nhome", "b"),
    (103, "Accept cookies\n \nAccept cookies", None),
    (104, "accept cookies\n\nhome\n", "a"),
]


def test_counts_distinct_sites_not_occurrences(spark):
    cleaned_df = line_dedup.remove_boilerplate(documents(spark, ROWS), min_sites=3)
    assert collect_tuples(cleaned_df, "doc_id", "text", "n_lines", "n_removed") == [
        (101, "first\n\nhome\nhome", 5, 1),
        (102, "second\r\n\nhome", 4, 1),
        (103, " ", 3, 2),
        (104, "accept cookies\n\nhome\n", 4, 0),
    ]


def test_drops_documents_only_if_entirely_boilerplate(spark):
    long_text = "\n".join(f"line {n}\nAccept cookies" for n in range(20_000))
    docs = documents(spark, [*EDGE_CASE_ROWS, *ROWS, (105, long_text, "a")])
    expected = [
        (101, "first\n\nhome\nhome", "a"),
        (102, "second\r\n\nhome", "b"),
        ROWS[3],
        (105, long_text.replace("\nAccept cookies", ""), "a"),
    ]
    stripped_df = line_dedup.strip_boilerplate(docs, min_sites=3)
    assert collect_tuples(stripped_df) == collect_tuples(
        documents(spark, EDGE_CASE_ROWS + expected)
    )


def test_threshold_is_exact_despite_approximate_counts(spark):
    site_counts_df = spark.sql(
        "SELECT explode(array(9, 2000, 9000) || sequence(4990, 5010)) AS line"
    )
    lines_df = site_counts_df.selectExpr(
        "line", "explode(sequence(1, line)) AS n"
    ).selectExpr("line", "xxhash64(line, n) AS site")
    boilerplate_df = line_dedup.find_boilerplate_lines(
        lines_df.union(lines_df), min_sites=5000
    )
    assert collect_tuples(boilerplate_df) == [
        (n_sites,) for n_sites in [*range(5000, 5011), 9000]
    ]
