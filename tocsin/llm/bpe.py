"""Byte-level BPE encoding and decoding with a given vocabulary.

No shuffle is needed. Each task streams its documents through an ``Encoder``, which caches the
encoding of each distinct piece of text. The vocabulary has a fixed size and is broadcast.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Iterable, Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tocsin.llm.corpus import use_small_batches
from tocsin.llm.pieces import SPLIT_PATTERN, PreTokenizer
from tocsin.llm.prefix_table import PrefixTable, common_prefix_length

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
_ID = np.dtype("<i4")
_ENCODED_PIECES = pa.schema({"piece": pa.binary(), "ids": pa.list_(pa.int32())})
_PIECES_AT_ONCE = 75_000
_IDS_AT_ONCE = 250_000
_REMEMBERED_BYTES = 20 << 20


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read a vocabulary with one base64 token and rank per line, by default from $TOKENIZER_DIR."""
    vocab_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    entries = (
        line.split() for line in vocab_path.read_bytes().splitlines() if line.strip()
    )
    return {base64.b64decode(token): int(rank) for token, rank in entries}


class Tokenizer:
    """BPE column functions for a vocabulary in which a token's rank is also its id.

    There are no special tokens. Null and empty texts encode to an empty array, and null ids decode
    to empty bytes. Texts are never truncated, and rows are encoded independently, even duplicates.
    """

    def __init__(
        self,
        spark: SparkSession,
        ranks: Mapping[bytes, int],
        pattern: str = SPLIT_PATTERN,
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        use_small_batches(spark)
        self.ranks = spark.sparkContext.broadcast(dict(ranks))
        self.pattern = pattern

    def encode(self, text: Column | str) -> Column:
        """Encode ``text`` to token ids."""

        @F.arrow_udf("array<int>")
        def bpe_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = Encoder(self.ranks.value, self.pattern)
            for texts in batches:
                yield from _iter_id_batches(
                    encoder.encode(text.as_py() or "" for text in texts)
                )

        return bpe_encode(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode ``ids`` to bytes. An out-of-vocabulary id raises an error."""

        @F.arrow_udf("binary")
        def bpe_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from map(Decoder(self.ranks.value).decode, batches)

        return bpe_decode(ids)

    def reencode(self, old_ids: Column | str, text: Column | str) -> Column:
        """Incrementally encode edited or extended ``text``, given its previous ids ``old_ids``.

        The result equals ``encode(text)``, but only the changed span is re-encoded.
        """

        @F.arrow_udf("array<int>")
        def bpe_reencode(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            encoder = Encoder(self.ranks.value, self.pattern)
            decoder = Decoder(self.ranks.value)
            for id_lists, texts in batches:
                yield from _iter_id_batches(
                    encoder.reencode(
                        decoder.tokens(id_lists[i : i + 1]), text.as_py() or ""
                    )
                    for i, text in enumerate(texts)
                )

        return bpe_reencode(old_ids, text)


class Encoder:
    """Encodes one task's texts to token ids packed as little-endian 32-bit integers."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str) -> None:
        self._ranks = ranks
        self._split = PreTokenizer(pattern).split
        self._table = PrefixTable(ranks)
        self._known = _ENCODED_PIECES.empty_table()

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Yield the packed token ids of each text."""
        batch, n_pieces = [], 0
        for text in texts:
            batch.append(self._split(text))
            n_pieces += len(batch[-1])
            if n_pieces >= _PIECES_AT_ONCE:
                yield from self._encode_pieces(batch)
                batch, n_pieces = [], 0
        yield from self._encode_pieces(batch)

    def reencode(self, old_tokens: pa.Array, text: str) -> bytes:
        """Encode ``text``, reusing ``old_tokens`` for its unchanged leading and trailing pieces."""
        tokens = old_tokens.to_pylist()
        old_pieces = self._split(b"".join(tokens).decode())
        new_pieces = self._split(text)
        prefix_len = common_prefix_length(old_pieces, new_pieces)
        suffix_len = common_prefix_length(
            old_pieces[prefix_len:][::-1], new_pieces[prefix_len:][::-1]
        )
        changed_span = [
            len("".join(old_pieces[:n]).encode())
            for n in (prefix_len, len(old_pieces) - suffix_len)
        ]
        start, end = np.searchsorted(
            np.cumsum([len(token) for token in tokens]), changed_span, "right"
        )
        ids = [self._ranks[token] for token in tokens[:start]]
        for piece in new_pieces[prefix_len : len(new_pieces) - suffix_len]:
            ids += self._ids_of(piece.encode())
        return _pack_ids(ids + [self._ranks[token] for token in tokens[end:]])

    def _encode_pieces(self, split_texts: list[list[str]]) -> list[bytes]:
        # Arrow's allocator would otherwise hold memory freed by the last call until the worker exits.
        pa.default_memory_pool().release_unused()
        piece_lists = pa.array(split_texts, pa.list_(pa.binary()))
        encoded = self._encoded(piece_lists.values.unique())
        ids = (
            encoded["ids"]
            .take(pc.index_in(piece_lists.values, encoded["piece"]))
            .combine_chunks()
        )
        text_offsets = ids.offsets.take(piece_lists.offsets).to_numpy()
        return [
            text_ids.tobytes()
            for text_ids in np.split(ids.values.to_numpy(), text_offsets)[1:-1]
        ]

    def _encoded(self, pieces: pa.Array) -> pa.Table:
        """Return a table of the distinct ``pieces`` and their ids, reusing cached encodings.

        The cache is an Arrow table, which uses a quarter of the memory of a dictionary.
        """
        cache_hits = self._known.filter(pc.is_in(self._known["piece"], pieces))
        # Sorting helps prefix reuse: most pieces add only a few bytes to a prefix of the previous one.
        cache_misses = pieces.filter(
            pc.invert(pc.is_in(pieces, cache_hits["piece"]))
        ).sort()
        new_entries = pa.table(
            [cache_misses, list(map(self._ids_of, cache_misses.to_pylist()))],
            _ENCODED_PIECES,
        )
        retained_entries = (
            self._known if self._known.nbytes < _REMEMBERED_BYTES else cache_hits
        )
        self._known = pa.concat_tables([retained_entries, new_entries])
        return pa.concat_tables([cache_hits, new_entries])

    def _ids_of(self, piece: bytes) -> list[int]:
        if piece in self._ranks:
            return [self._ranks[piece]]
        self._table.rewrite(piece)
        return self._table.token_ids()


class Decoder:
    """Decodes Arrow arrays of token id lists."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._by_id = pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)], pa.binary()
        )

    def tokens(self, id_lists: pa.ListArray) -> pa.Array:
        """Return the tokens of all id lists as one flat array."""
        tokens = self._by_id.take(id_lists.flatten())
        if tokens.null_count:
            raise IndexError("A token id is not in the vocabulary")
        return tokens

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each id list to bytes."""
        # Arrow stores tokens contiguously, so each text is the slice from its first token to its last.
        _, token_offsets, data = self.tokens(id_lists).buffers()
        list_offsets = np.append(
            0, np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())
        )
        text_offsets = np.frombuffer(token_offsets, np.int32)[list_offsets]
        return pa.Array.from_buffers(
            pa.binary(), len(id_lists), [None, pa.py_buffer(text_offsets), data]
        )


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}i", *ids)


def _iter_id_batches(encodings: Iterator[bytes]) -> Iterator[pa.ListArray]:
    """Batch encodings into Arrow arrays, flushing once a batch has at least ``_IDS_AT_ONCE`` ids."""
    while True:
        values, offsets = bytearray(), [0]
        while offsets[-1] < _IDS_AT_ONCE and (ids := next(encodings, None)) is not None:
            values += ids
            offsets.append(len(values) // _ID.itemsize)
        if len(offsets) == 1:
            return
        yield pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), np.frombuffer(values, _ID)
        )
