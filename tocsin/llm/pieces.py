"""Pre-tokenization: split text into pieces that are tokenized independently.

Which characters count as letters and digits depends on the Unicode version. To keep token ids
stable, these classes are pinned to Unicode 16.0, the version used by tiktoken's tables.
"""

from __future__ import annotations

import re

import regex

# Pre-tokenization pattern for the default vocabulary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Code points that ``regex`` classifies as letters or digits but are unassigned in Unicode 16.0.
_NEWER_UNICODE_CODE_POINTS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20
    18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96
    1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F
    2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEWER_UNICODE_RANGES = "".join(
    "-".join(chr(int(bound, 16)) for bound in hex_range.split("-"))
    for hex_range in _NEWER_UNICODE_CODE_POINTS.split()
)
# Scanning for one enclosing range is much faster than checking each range, and few texts match it.
_NEWER_UNICODE_PATTERN = re.compile(
    f"[{_NEWER_UNICODE_RANGES[0]}-{_NEWER_UNICODE_RANGES[-1]}](?<=[{_NEWER_UNICODE_RANGES}])"
)
_NONCHARACTER = chr(0xFDD0)


class PreTokenizer:
    """Splits text into matches of ``pattern``, which must not contain capturing groups."""

    def __init__(self, pattern: str) -> None:
        self._pattern = regex.compile(pattern)

    def split(self, text: str) -> list[str]:
        """Return the pre-tokenized pieces of ``text`` in order."""
        if text.isascii() or not _NEWER_UNICODE_PATTERN.search(text):
            return self._pattern.findall(text, concurrent=False)
        matches = self._pattern.finditer(
            _NEWER_UNICODE_PATTERN.sub(_NONCHARACTER, text)
        )
        return [text[match.start() : match.end()] for match in matches]
