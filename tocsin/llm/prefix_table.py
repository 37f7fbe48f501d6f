"""Byte-pair encoding of a single piece of text, using dynamic programming over its prefixes.

A token sequence is a valid encoding if and only if every adjacent pair is the encoding of its own
bytes. So of all the tokens that end a prefix, only one is compatible with the token before it.
That token is stored for each prefix, and the encoding is recovered by backtracking from the end.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import lru_cache

_PAIR_CACHE_SIZE = 1 << 18


class PrefixTable:
    """Table of the last token of each prefix of a byte string, with incremental appends and edits."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self._ranks = ranks
        self._tokens = {token: token for token in ranks}
        self._longest = max(map(len, ranks))
        self._may_follow = lru_cache(_PAIR_CACHE_SIZE)(self._stay_apart)
        self._data = b""
        self._last = [b""]

    def rewrite(self, data: bytes) -> int:
        """Update the table for ``data`` and return the number of entries computed.

        Entries before the first changed byte are reused, so an append only processes the new bytes.
        An entry depends on at most the previous N bytes and entries, where N is the maximum token
        length. Once N consecutive entries after an edit match the old table, the rest are copied.
        """
        old_last_tokens = self._last
        length_delta = len(data) - len(self._data)
        prefix_length = common_prefix_length(self._data, data)
        suffix_start = len(data)
        if len(data) - prefix_length > self._longest:
            suffix_start -= common_prefix_length(self._data[::-1], data[::-1])

        last_tokens = old_last_tokens[: prefix_length + 1]
        n_matching = 0
        self._data, self._last = data, last_tokens
        get_token = self._tokens.get
        is_valid_pair = self._may_follow
        for end in range(prefix_length + 1, len(data) + 1):
            start = end - 1
            while not (
                (token := get_token(data[start:end]))
                and is_valid_pair(last_tokens[start], token)
            ):
                start -= 1
            last_tokens.append(token)
            if end > suffix_start:
                n_matching = (
                    n_matching + 1
                    if token == old_last_tokens[end - length_delta]
                    else 0
                )
                if n_matching == self._longest:
                    last_tokens += old_last_tokens[end - length_delta + 1 :]
                    return end - prefix_length
        return len(data) - prefix_length

    def token_ids(self) -> list[int]:
        """Return the token ids that encode the table's bytes."""
        ids, end = [], len(self._data)
        while end:
            token = self._last[end]
            ids.append(self._ranks[token])
            end -= len(token)
        return ids[::-1]

    def _stay_apart(self, left: bytes, right: bytes) -> bool:
        """Check whether ``left + right`` encodes to exactly these tokens. ``left`` may be empty."""
        data, get_rank = left + right, self._ranks.get
        boundaries = list(range(len(data) + 1))
        while ranks := [
            get_rank(data[start:end], math.inf)
            for start, end in zip(boundaries, boundaries[2:])
        ]:
            if (min_rank := min(ranks)) == math.inf:
                break
            if boundaries.pop(ranks.index(min_rank) + 1) == len(left):
                return False
        return len(boundaries) == (3 if left else 2)


def common_prefix_length(first: Sequence, second: Sequence) -> int:
    """Return the length of the longest common prefix of two sequences."""
    count = 0
    for left, right in zip(first, second):
        if left != right:
            break
        count += 1
    return count
