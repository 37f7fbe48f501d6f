"""Sample documents and test helpers. All texts are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df

SCHEMA = "doc_id BIGINT, text STRING, source STRING"


def random_text(seed: int, n_words: int) -> str:
    """Generate random words, some containing non-ASCII characters."""
    rng = random.Random(seed)
    letters = "abcdefghijklmnopqrstuvwxyzé"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(n_words)
    )


# Covers nulls in every column; empty, blank and very long texts; and duplicate ids, texts and rows.
EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", "a"),
    (3, " \n\t ", None),
    (4, random_text(4, 60_000), "b"),
    (5, random_text(5, 80), "b"),
    (5, random_text(5, 80), "b"),
    (6, random_text(6, 70), "c"),
    (6, random_text(7, 90), "c"),
    (7, random_text(6, 70), None),
    (None, random_text(8, 50), "c"),
    (None, None, None),
    (-9, "Ünï 😀 ćode \x00 \x1c one", "é"),
    (2**63 - 1, "a" * 5_000, ""),
]


def documents(spark: SparkSession, rows: list) -> DataFrame:
    """Build a DataFrame from (doc_id, text, source) tuples or texts, which get their index as id."""
    records = [
        row if isinstance(row, tuple) else (i, row, "web") for i, row in enumerate(rows)
    ]
    return make_df(spark, SCHEMA, records)


def read_document_rows(data_dir: str) -> list[tuple]:
    """Read the documents in ``data_dir`` as (doc_id, text, source) tuples."""
    table = pq.read_table(
        Path(data_dir, "documents.parquet"), columns=["doc_id", "text", "source"]
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(data: str | bytes | None) -> str:
    """Return the SHA-256 hex digest of bytes or text, treating None as empty."""
    return hashlib.sha256(
        data if isinstance(data, bytes) else (data or "").encode()
    ).hexdigest()
