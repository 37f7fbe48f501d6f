"""PII detection and redaction using only built-in functions, in a single pass with no shuffle.

A regex finds candidate spans, a validator such as a checksum confirms them, and nearby keywords
raise or lower the confidence score. The patterns never backtrack over a run of characters, so
runtime is linear in the text length for any input.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tocsin.llm.corpus import text_or_empty
from tocsin.llm.expressions import let, index_range, running_totals

MIN_SCORE = 0.5
_CONTEXT_CHARS = 40
_SUPPORT, _DOUBT = 0.3, 0.2
_BYTES_PER_CHAR = 4
_SECRET_MIN_DISTINCT_CHARS = 10


def passes_luhn(digits: Column) -> Column:
    """Check whether a digit string has a valid Luhn check digit."""

    def weight_digit(digit: Column, index_from_right: Column) -> Column:
        value = (F.ascii(digit) - ord("0")) * (1 + index_from_right % 2)
        return F.when(value > 9, value - 9).otherwise(value)

    values = F.transform(F.split(F.reverse(digits), ""), weight_digit)
    return F.aggregate(values, F.lit(0), lambda total, value: total + value) % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """Check whether an uppercase alphanumeric account number has valid ISO 7064 check digits."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        value = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    rotated = F.concat(F.substr(account, F.lit(5)), F.left(account, F.lit(4)))
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _make_digit_validator(
    min_digits: int, max_digits: int, checksum: Callable | None = None
) -> Callable[[Column], Column]:
    """Build a validator that checks a match's digit count and, optionally, its checksum."""

    def is_valid(match: Column) -> Column:
        digits = F.regexp_replace(match, "[^0-9]", "")
        has_valid_length = F.length(digits).between(min_digits, max_digits)
        return has_valid_length & checksum(digits) if checksum else has_valid_length

    return is_valid


def _has_valid_octets(match: Column) -> Column:
    octet_pattern = "^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"
    return F.forall(F.split(match, r"\."), lambda octet: octet.rlike(octet_pattern))


def _is_iban(match: Column) -> Column:
    account = F.replace(match, F.lit(" "))
    return F.length(account).between(15, 34) & passes_mod_97(account)


def _is_issued_ssn(match: Column) -> Column:
    return ~match.rlike("^(000|666|9)|-00-|-0000")


def _is_ipv6(match: Column) -> Column:
    """Require eight groups, or three to seven with one ``::``. Shorter forms are usually code."""
    n_groups = F.regexp_count(match, F.lit("[^:]+"))
    n_gaps = F.regexp_count(match, F.lit("::"))
    is_complete = F.when(n_gaps == 0, n_groups == 8).when(
        n_gaps == 1, n_groups.between(3, 7)
    )
    return (
        is_complete.otherwise(False)
        & match.rlike("[0-9]")
        & ~match.rlike(":::|^:[^:]|[^:]:$")
    )


def _looks_random(match: Column) -> Column:
    """Require letters, digits and enough distinct characters to rule out padding or placeholders."""
    n_distinct = F.size(F.array_distinct(F.split(match, "")))
    return (
        match.rlike("[0-9]")
        & match.rlike("[A-Za-z]")
        & (n_distinct >= _SECRET_MIN_DISTINCT_CHARS)
    )


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one PII type.

    A valid match of ``pattern`` gets the base ``score``, which nearby ``support`` keywords raise
    and nearby ``doubt`` keywords lower. Texts that don't contain ``marker`` are skipped.
    """

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    score: float
    support: str
    doubt: str = "order|invoice|serial|tracking|isbn|version"
    marker: str = ""


_CARD_KEYWORDS = (
    "card|credit|debit|visa|mastercard|amex|diners|carte|karte|kreditkarte|tarjeta"
)
_PHONE_KEYWORDS = "phone|tel|telephone|call|mobile|cell|fax|telefon|téléphone|teléfono"
# High-confidence formats: context keywords can never lower these below MIN_SCORE.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        F.isnotnull,
        score=0.8,
        support="e-?mail|mailto|contact|courriel|correo",
        doubt="ssh|scp|git",
        marker="@",
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}",
        _has_valid_octets,
        score=0.75,
        support="ip|ipv4|address|host|client|login",
        doubt="version|release|build|section",
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?+[0-9])++",
        _make_digit_validator(16, 19, passes_luhn),
        0.8,
        _CARD_KEYWORDS,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _make_digit_validator(8, 15),
        0.75,
        _PHONE_KEYWORDS,
        marker="+",
    ),
)
RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    Recognizer(
        "iban",
        r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9][A-Z0-9]{0,2}|[A-Z]{1,3})?\b",
        _is_iban,
        score=0.85,
        support="iban|account|bank|transfer|konto|compte|cuenta",
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}+:){2,8}+[0-9A-Fa-f]{0,4}+(?![\w:])",
        _is_ipv6,
        score=0.6,
        support="ip|ipv6|address|host|client|login",
        marker=":",
    ),
    # The next four formats are prone to false positives, so they require a supporting keyword.
    Recognizer(
        "short_card",
        r"[0-9](?:[ -]?+[0-9])++",
        _make_digit_validator(13, 15, passes_luhn),
        0.35,
        _CARD_KEYWORDS,
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        _is_issued_ssn,
        score=0.35,
        support="ssn|social security",
        marker="-",
    ),
    Recognizer(
        "local_phone",
        r"[(0-9](?<![\w+(].)(?<![0-9][ .-].)[0-9]{2,4}\)?[ ./-][0-9]{3,4}[ .-]?[0-9]{3,5}\b",
        _make_digit_validator(9, 12),
        score=0.3,
        support=_PHONE_KEYWORDS,
    ),
    Recognizer(
        "secret",
        r"(?<![\w+/-])[\w+/-]{20,}+(?:\.[\w-]{20,}+){0,2}+={0,2}",
        _looks_random,
        score=0.35,
        support=r"(?:\w+_|api|access|auth)?(?:token|secret|key)|password|passwd|bearer",
        doubt="public|commit|checksum|digest|md5|sha-?[0-9]+",
    ),
)


def find_pii_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return the PII spans (kind, start, end, score) in a text, ordered by recognizer, then start.

    Offsets are zero-based code points, and ``end`` is exclusive. Each recognizer takes its leftmost
    non-overlapping matches and discards invalid ones entirely. Spans of different kinds may overlap.
    """
    spans = let(
        text,
        lambda bound_text: F.concat(
            *(
                _find_recognizer_spans(recognizer, bound_text)
                for recognizer in recognizers
            )
        ),
    )
    return F.filter(spans, lambda span: span["score"] >= min_score)


def find_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add ``pii`` by running ``find_pii_spans`` on each full text. Null or empty text has no spans."""
    return docs.withColumn(
        "pii", find_pii_spans(text_or_empty(), recognizers, min_score)
    )


def redact_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each PII span in ``text`` with a label such as ``[EMAIL]``. Null text stays null.

    Overlapping spans are all fully redacted, and each gets its own label.
    """

    def mask_spans(encoded: Column, spans: Column) -> Column:
        # A character is outside all spans if the same number of spans start and end before it.
        gap_starts = F.concat(F.array(F.lit(0)), F.sort_array(spans["end"]))

        def render_gap_and_label(start: Column, index: Column) -> Column:
            span = F.get(spans, index)
            length = F.coalesce(
                (span["start"] - start) * _BYTES_PER_CHAR, F.length(encoded)
            )
            gap = encoded.substr(
                start * _BYTES_PER_CHAR + 1, F.greatest(length, F.lit(0))
            )
            # Prepend a space so that a leading U+FEFF is not treated as a byte order mark.
            decoded = F.decode(F.concat(F.encode(F.lit(" "), "UTF-32"), gap), "UTF-32")
            label = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.concat_ws("", F.substr(decoded, F.lit(2)), label)

        return F.array_join(F.transform(gap_starts, render_gap_and_label), "")

    detected_spans = find_pii_spans(text_or_empty(), recognizers, min_score)
    sorted_spans = F.array_sort(
        detected_spans, lambda left, right: left["start"] - right["start"]
    )
    # A fixed-width encoding allows slicing by offset without scanning from the start of the text.
    utf32_text = F.encode("text", "UTF-32")
    redacted = let(
        utf32_text,
        lambda encoded: let(sorted_spans, lambda spans: mask_spans(encoded, spans)),
    )
    return docs.withColumn("text", F.when(F.col("text").isNotNull(), redacted))


def _find_recognizer_spans(recognizer: Recognizer, text: Column) -> Column:
    """Find one recognizer's spans. Spark omits match offsets, so derive them from gap lengths."""
    candidates = F.regexp_extract_all(text, F.lit(recognizer.pattern), 0)
    unmatched_segments = F.split(text, recognizer.pattern)

    def locate_matches(matches: Column, valid_indices: Column, gaps: Column) -> Column:
        offset_deltas = F.transform(
            matches, lambda match, index: F.length(gaps[index]) + F.length(match)
        )

        def build_span(ends: Column, index: Column) -> Column:
            return F.struct(
                F.lit(recognizer.kind).alias("kind"),
                (ends[index] - F.length(matches[index])).alias("start"),
                ends[index].alias("end"),
                _score_match(recognizer, gaps[index], gaps[index + 1]).alias("score"),
            )

        return let(
            running_totals(offset_deltas),
            lambda ends: F.transform(valid_indices, lambda i: build_span(ends, i)),
        )

    def extract_valid_spans(matches: Column) -> Column:
        def locate_if_nonempty(valid_indices: Column) -> Column:
            spans = let(
                unmatched_segments,
                lambda gaps: locate_matches(matches, valid_indices, gaps),
            )
            return F.when(F.size(valid_indices) > 0, spans)

        indices = index_range(F.size(matches))
        return let(
            F.filter(indices, lambda index: recognizer.is_valid(matches[index])),
            locate_if_nonempty,
        )

    return F.coalesce(
        F.when(text.contains(recognizer.marker), let(candidates, extract_valid_spans)),
        F.array(),
    )


def _score_match(
    recognizer: Recognizer, text_before: Column, text_after: Column
) -> Column:
    context_chars = F.lit(_CONTEXT_CHARS)
    context = F.concat_ws(
        " ", F.right(text_before, context_chars), F.left(text_after, context_chars)
    )

    def has_keyword(keywords: str) -> Column:
        return context.rlike(rf"(?iU)\b(?:{keywords})\b").cast("int")

    adjustment = _SUPPORT * has_keyword(recognizer.support) - _DOUBT * has_keyword(
        recognizer.doubt
    )
    return F.round(F.least(recognizer.score + adjustment, F.lit(1.0)), 2)
