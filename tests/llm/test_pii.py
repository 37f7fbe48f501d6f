"""Test that PII is detected at exact offsets. All addresses and numbers here are synthetic."""

import random
import re

from tests.llm.samples import (
    EDGE_CASE_ROWS,
    SCHEMA,
    documents,
    sha256,
    read_document_rows,
)
from tests.support import make_arrow_table, collect_dicts, collect_tuples, write_table
from tocsin.llm import pii, queries

CARD = "4111 1111 1111 1111"


def is_card(match):
    digits = [int(digit) for digit in re.sub("[^0-9]", "", match)][::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 8 <= sum(map(str.isdigit, match)) <= 15,
    ),
}


def expected_report(doc_id, text):
    spans_by_kind = [
        [
            f"{kind}:{m.start()}:{m.end()}"
            for m in re.finditer(pattern, text or "")
            if is_valid(m[0])
        ]
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
    ]
    return (doc_id, *map(len, spans_by_kind), sha256(",".join(sum(spans_by_kind, []))))


def assert_report(spark, data_dir):
    actual = [
        row[:-1] for row in collect_tuples(queries.personal_data_spans(spark, data_dir))
    ]
    expected = [
        expected_report(doc_id, text)
        for doc_id, text, _ in read_document_rows(data_dir)
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert all(sum(row[kind_index] for row in actual) > 0 for kind_index in range(1, 5))


def spans(spark, *texts):
    rows = collect_dicts(pii.find_pii(documents(spark, list(texts))), "doc_id")
    return [
        [
            (s["kind"], row["text"][s["start"] : s["end"]], s["score"])
            for s in row["pii"]
        ]
        for row in rows
    ]


def test_matches_reference_regexes_on_full_corpus(spark, data_dir):
    assert_report(spark, data_dir)


def test_matches_reference_regexes_on_edge_cases_and_fuzzed_text(spark, tmp_path):
    rng = random.Random(5)
    fragments = [
        *"@.-_+ ()1😀é\n",
        "a@b.c",
        "1.2.3.4",
        "256",
        "0000255",
        "+1 555 0100 22",
        CARD,
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(3000)]
    rows = EDGE_CASE_ROWS + [(100 + n, text, "a") for n, text in enumerate(texts)]
    write_table(tmp_path, "documents", make_arrow_table(SCHEMA, rows))
    assert_report(spark, str(tmp_path))


def test_handles_long_repetitive_text_and_many_spans(spark):
    n_repeats = 300_000
    texts = [
        "1" * n_repeats,
        "1 " * n_repeats,
        "a" * n_repeats + "@",
        "+1" + " " * n_repeats,
        "AB12" * n_repeats,
    ]
    long_email = "x@" + "b." * 100_000 + "c"
    *no_spans, single_span, many_spans = spans(
        spark, *texts, long_email, "é a@example.com" * 20_000
    )
    assert no_spans == [[]] * len(texts)
    assert single_span == [("email", long_email, 0.8)]
    assert many_spans == [("email", "a@example.com", 0.8)] * 20_000


def test_detection_uses_checksums_and_context(spark):
    cases = {
        "pay DE89 3704 0044 0532 0130 00 NOW": [
            ("iban", "DE89 3704 0044 0532 0130 00", 0.85)
        ],
        "IBAN GB82WEST12345698765432.": [("iban", "GB82WEST12345698765432", 1.0)],
        "IBAN GB83WEST12345698765432.": [],
        "Amex 378282246310005": [("short_card", "378282246310005", 0.65)],
        "Amex 378282246310006": [],
        "just 378282246310005": [],
        "SSN: 123-45-6789": [("ssn", "123-45-6789", 0.65)],
        "SSN: 000-45-6789": [],
        "SSN" + " filler" * 9 + " 123-45-6789": [],
        "(202) 555-0143 is my phone": [("local_phone", "(202) 555-0143", 0.6)],
        "call +1 (202) 555-0143": [("phone", "+1 (202) 555-0143", 1.0)],
        "version 1.2.3.4": [("ip", "1.2.3.4", 0.55)],
    }
    assert dict(zip(cases, spans(spark, *cases))) == cases


def test_detects_only_well_formed_ipv6_addresses(spark):
    full_address = "2001:db8:0:0:0:8a2e:370:7334"
    cases = {
        f"from {full_address}.": [("ipv6", full_address, 0.6)],
        "client [2001:DB8::1]:443": [("ipv6", "2001:DB8::1", 0.9)],
        f"{full_address}:1": [],
        "2001:db8::1::2 or 2001:db8:::1": [],
        "at 12:30:45 call add::face::bad": [],
        ":" * 300_000: [],
        "a1:" * 300_000: [],
    }
    assert spans(spark, *cases) == list(cases.values())


def test_secret_detection_requires_high_entropy_and_context(spark):
    # These credentials are synthetic test data.
    key = sha256("made up")[:40]
    bearer_token = f"{key[:25]}.{key[5:]}.{key[::-1]}"
    cases = {
        f'token = "{key}"': [("secret", key, 0.65)],
        f"SHOP_API_KEY={key}==": [("secret", f"{key}==", 0.65)],
        f"Authorization: Bearer {bearer_token}.": [("secret", bearer_token, 0.65)],
        f"see {key}": [],
        f"the key commit {key}": [],
        "token = " + "x1" * 20: [],
        "the key to counterrevolutionaries": [],
    }
    assert dict(zip(cases, spans(spark, *cases))) == cases


def test_fully_redacts_overlapping_spans(spark):
    cases = {
        "😀 a@example.com\ufeff, é 192.0.2.1": "😀 [EMAIL]\ufeff, é [IP]",
        "to root@192.0.2.1.example now": "to [EMAIL][IP] now",
        CARD: "[CARD]",
        "\ufeffnothing here": "\ufeffnothing here",
        "": "",
        None: None,
    }
    redacted = collect_dicts(pii.redact_pii(documents(spark, list(cases))), "doc_id")
    assert [row["text"] for row in redacted] == list(cases.values())
