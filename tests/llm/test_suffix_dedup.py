"""Test that sparse suffix array deduplication exactly matches a brute-force sliding window count."""

import random
import re
from collections import Counter

import pytest

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    sha256,
    read_document_rows,
)
from tests.support import collect_dicts, collect_tuples
from tocsin.llm import queries, suffix_dedup


def brute_force_dedup(texts, length):
    """Yield the removed byte spans and the remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[n : n + length] for data in encoded for n in range(len(data) - length + 1)
    )
    for data in encoded:
        duplicate_mask = bytearray(len(data))
        for n in range(len(data) - length + 1):
            if window_counts[data[n : n + length]] > 1:
                duplicate_mask[n : n + length] = b"x" * length
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        yield spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )


def assert_matches_brute_force(spark, rows, length):
    actual = collect_dicts(suffix_dedup.remove_repeats(documents(spark, rows), length))
    assert len(actual) == len(rows)
    for row, (spans, kept_bytes) in zip(
        actual, brute_force_dedup([row["text"] for row in actual], length)
    ):
        assert [(span["start"], span["end"]) for span in row["removed"]] == spans
        assert row["kept_bytes"] == kept_bytes


def test_all_documents_match_brute_force(spark, data_dir):
    rows = read_document_rows(data_dir)
    expected = [
        (
            doc_id,
            n_bytes := len(text.encode()),
            n_bytes - len(kept_bytes),
            len(spans),
            sha256(kept_bytes),
        )
        for (doc_id, text, _), (spans, kept_bytes) in zip(
            rows, brute_force_dedup([row[1] for row in rows], 200)
        )
    ]
    assert sum(row[3] for row in expected) > 100
    assert collect_tuples(queries.repeated_passage_removal(spark, data_dir)) == sorted(
        expected
    )


def test_edge_case_rows_and_passages_near_length_threshold(spark, huge_data):
    texts = []
    for size in (198, 199, 200, 201, 250, 299, 300, 301, 420):
        passage = random_text(size, 200).replace("é", "e")[:size]
        texts += [
            f"{random_text(size + 1000, 40)}<{passage}>",
            f"{passage}|{random_text(size + 2000, 40)}",
        ]
    split_passage = random_text(11, 200).replace("é", "e")[:300]
    shared_passage = random_text(12, 60)
    texts += [
        split_passage,
        random_text(13, 50) + split_passage[:150],
        split_passage[150:] + random_text(14, 50),
    ]
    texts += [
        f"{random_text(15, 60)}#{random_text(15, 60)}",
        "b" * 200,
        "c" * 201,
        "xyz" * 67,
        "uvw" * 68,
    ]
    texts += [f"é{random_text(16, 60)}é", f"ĩ{random_text(16, 60)}è"]
    texts += [
        f"{random_text(n, 20)}{shared_passage[n % 50 :]}{random_text(-n, 20)}"
        for n in range(3000, 3150)
    ]
    assert_matches_brute_force(
        spark,
        EDGE_CASE_ROWS + [(100 + n, text, "a") for n, text in enumerate(texts)],
        200,
    )


@pytest.mark.parametrize("length", [16, 33])
def test_random_binary_alphabet_texts_match_brute_force(spark, length):
    rng = random.Random(length)
    texts = [
        "".join(rng.choices("ab", [length, 6], k=rng.randrange(400))) for _ in range(60)
    ]
    assert_matches_brute_force(spark, texts, length)


def test_strip_repeats_respects_utf8_character_boundaries(spark):
    rng = random.Random(5)
    # These characters share leading or trailing UTF-8 bytes, so many repeats start or end mid-character.
    texts = [
        "".join(rng.choices("aéèĩ€₭😀😁🐀", k=rng.randrange(150))) for _ in range(60)
    ]
    rows = [
        *EDGE_CASE_ROWS[:3],
        *EDGE_CASE_ROWS[4:],
        *((100 + n, text, "a") for n, text in enumerate(texts)),
    ]
    expected, n_docs_with_split_chars = [], 0
    for (doc_id, text, source), (spans, kept_bytes) in zip(
        rows, brute_force_dedup([r[1] for r in rows], 16)
    ):
        data, boundaries = (text or "").encode(), [
            0,
            *(offset for span in spans for offset in span),
            None,
        ]
        kept_text = "".join(
            data[a:b].decode(errors="ignore")
            for a, b in zip(boundaries[::2], boundaries[1::2])
        )
        n_docs_with_split_chars += kept_text.encode() != kept_bytes
        expected.append((doc_id, text and kept_text, source))
    assert n_docs_with_split_chars > 10
    stripped_df = suffix_dedup.strip_repeats(documents(spark, rows), 16)
    assert collect_tuples(stripped_df) == collect_tuples(documents(spark, expected))


def test_rejects_length_threshold_below_minimum(spark):
    with pytest.raises(ValueError, match="at least"):
        suffix_dedup.remove_repeats(documents(spark, []), 15)
