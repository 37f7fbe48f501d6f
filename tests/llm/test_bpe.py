"""Test byte-level BPE for tiktoken parity, round-tripping and exact incremental re-encoding."""

import random
import struct
from collections import Counter

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    sha256,
    read_document_rows,
)
from tests.support import collect_dicts, make_df, collect_tuples
from tocsin.llm import bpe, queries
from tocsin.llm.pieces import PreTokenizer
from tocsin.llm.prefix_table import PrefixTable

RANKS = bpe.read_ranks()
CHARACTERS = st.sampled_from("aelst '\n\t-=01\x1c\x85") | st.characters(codec="utf-8")
BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def build_reference_encoder(ranks, pattern=bpe.SPLIT_PATTERN):
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


REFERENCE_ENCODER = build_reference_encoder(RANKS)
ENCODER = bpe.Encoder(RANKS, bpe.SPLIT_PATTERN)


def pack_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def test_report_matches_tiktoken_on_full_corpus(spark, data_dir):
    expected = [
        (
            doc_id,
            len(ids := REFERENCE_ENCODER(text or "")),
            sha256(pack_ids(ids)),
            sha256(text),
        )
        for doc_id, text, _ in read_document_rows(data_dir)
    ]
    assert Counter(
        collect_tuples(queries.token_round_trip(spark, data_dir))
    ) == Counter(expected)


def test_edge_case_rows_round_trip(spark, monkeypatch):
    monkeypatch.setattr(bpe, "_IDS_AT_ONCE", 300)
    tokenizer = bpe.Tokenizer(spark, RANKS)
    encoded_df = (
        documents(spark, EDGE_CASE_ROWS)
        .coalesce(1)
        .withColumn("ids", tokenizer.encode("text"))
    )
    rows = collect_dicts(encoded_df.withColumn("decoded", tokenizer.decode("ids")))
    assert len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        assert row["ids"] == REFERENCE_ENCODER(row["text"] or "")
        assert row["decoded"] == (row["text"] or "").encode()


@settings(deadline=None, max_examples=300, database=None, derandomize=True)
@given(st.text(CHARACTERS))
def test_arbitrary_text_matches_tiktoken(text):
    assert list(ENCODER.encode([text])) == [pack_ids(REFERENCE_ENCODER(text))]


def test_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(bpe, "_PIECES_AT_ONCE", 50)
    monkeypatch.setattr(bpe, "_REMEMBERED_BYTES", 4_000)
    texts = [random_text(seed % 9, 7 * (seed % 6)) for seed in range(120)]
    encoder = bpe.Encoder(RANKS, bpe.SPLIT_PATTERN)
    assert list(encoder.encode(texts)) == [
        pack_ids(REFERENCE_ENCODER(text)) for text in texts
    ]
    assert list(encoder.encode([])) == []


@pytest.mark.parametrize("character_class", [r"\p{L}", r"\p{N}", r"\s"])
def test_character_classes_match_tiktoken_for_all_code_points(character_class):
    text = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    expected = bytes(
        build_reference_encoder(BYTE_RANKS, character_class)(text)
    ).decode()
    assert set(PreTokenizer(character_class).split(text)) ^ set(expected) == set()


def test_recent_unicode_letters_and_digits_match_tiktoken():
    texts = [
        f"é {ch}'s a{ch}b 1{ch}2 ({ch})" for ch in "\u088f\ua7ce\U00011de0\U000323b0"
    ]
    assert list(ENCODER.encode(texts)) == [
        pack_ids(REFERENCE_ENCODER(text)) for text in texts
    ]


@pytest.mark.parametrize("seed", range(20))
def test_vocabularies_with_unreachable_and_out_of_order_tokens(seed):
    rng = random.Random(seed)
    tokens = dict.fromkeys(
        "".join(rng.choices("abc", k=rng.randint(2, 5))) for _ in range(40)
    )
    ranks = BYTE_RANKS | {
        token.encode(): 256 + rank for rank, token in enumerate(tokens)
    }
    texts = ["".join(rng.choices("abc", k=rng.randint(1, 30))) for _ in range(200)]
    expected = [
        pack_ids(ids) for ids in map(build_reference_encoder(ranks, ".+"), texts)
    ]
    assert list(bpe.Encoder(ranks, ".+").encode(texts)) == expected


def test_prefix_table_recomputes_only_near_appends_and_edits():
    encode_unsplit = build_reference_encoder(RANKS, ".+")
    table = PrefixTable(RANKS)
    text = random_text(1, 2_000).replace(" ", "")
    table.rewrite(text.encode())
    assert table.rewrite(f"{text}ing".encode()) == 3
    assert table.token_ids() == encode_unsplit(f"{text}ing")
    for edited in (
        f"{text[:4000]}new{text[4000:]}ing",
        f"{text[:3990]}{text[4010:]}ing",
    ):
        assert table.rewrite(edited.encode()) < 200
        assert table.token_ids() == encode_unsplit(edited)


def test_incremental_reencoding_matches_full_encoding(spark):
    rng = random.Random(3)
    edits = [
        ("", "new"),
        ("old", None),
        ("it", "it's"),
        ("a  ", "a  b"),
        ("same", "same"),
    ]
    for seed in range(60):
        old = random_text(seed, 12)
        start = rng.randrange(len(old))
        inserted = rng.choice(["", " ", "'ll", "\n\n", "é1"])
        edits.append((old, old[:start] + inserted + old[start + rng.randrange(9) :]))
    records = [(REFERENCE_ENCODER(old), new) for old, new in edits] + [
        (None, "no ids yet")
    ]
    df = make_df(spark, "ids ARRAY<INT>, text STRING", records)
    for row in collect_dicts(
        df.withColumn("ids", bpe.Tokenizer(spark, RANKS).reencode("ids", "text"))
    ):
        assert row["ids"] == REFERENCE_ENCODER(row["text"] or "")


def test_rejects_unknown_ids_and_incomplete_vocabularies(spark):
    decoder = bpe.Decoder(BYTE_RANKS | {b"ab": 300})
    for unknown_id in (299, 301, -1):
        with pytest.raises(IndexError):
            decoder.decode(pa.array([[unknown_id]]))
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Tokenizer(spark, {b"a": 0})
