"""Tests for PII detection and redaction. All addresses, numbers and identifiers are synthetic."""

import random
import re

import pytest

from haulstream.llm.pii import LEARNT_KIND, find_pii, redact_pii
from tests.llm.corpora import (
    as_triples,
    preserves_input_columns,
    make_edge_case_rows,
    prose,
    table,
)


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def passes_luhn(number):
    return (
        sum(
            sum(divmod(digit * (1 + n % 2), 10))
            for n, digit in enumerate(extract_digits(number)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    (
        "ip",
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    (
        "card",
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 13 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    (
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
]
TEXT_FRAGMENTS = [
    "a@b.c",
    "_d@e.f",
    "@",
    ".",
    "-",
    " ",
    "+1 (555) 010-9999",
    "+",
    "10.0.0.255",
    "256",
    "007",
]
TEXT_FRAGMENTS += ["0", "😀", "é\n", "x", "4111 1111 1111 1111", "4111111111111112"]


def brute_force(text):
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in REFERENCE_RULES
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_rule_based_spans_match_brute_force(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 12))) for _ in range(600)
    ]
    texts += ["é a@b.example 10.1.2.3 " * 5000, "1 " * 50_000, "a@b" + ".c" * 50_000]
    rows = [
        *enumerate(texts),
        *make_edge_case_rows(),
        (-1, "a" * 500_000 + " @ " + "7" * 500_000),
    ]
    actual = find_pii(table(spark, rows)).collect()
    assert len(actual) == len(rows) and preserves_input_columns(actual)
    for row in actual:
        rule_spans = [
            span for span in as_triples(row.pii_spans) if span[0] != LEARNT_KIND
        ]
        assert rule_spans == (brute_force(row.text or "") if row.doc_id != -1 else [])


@pytest.fixture(scope="module")
def redacted(spark):
    handles = [f"@walker_{n}" for n in range(5)]
    texts = [f"Reach me at user{n}@example.com today" for n in range(40)]
    texts += [f"Reach me at {handle} today" for handle in handles] + [
        f"My alias is {handle}" for handle in handles
    ]
    # "the" is a low-precision pattern: it precedes many seeds, but far more non-PII words.
    texts += [f"{prose(n, 1500)} the box{n}@example.org" for n in range(10)]
    cases = {
        "first step": "Reach me at KX-40417 today",
        "second step": "My alias is zed99x",
        "elsewhere": "😀 Ask KX-40417, or a@b.example.",
        "near miss": "Reach me at 4111111111111112 today",
        "common word": "the 2024-01-15",
        "overlap": "é" * 1020
        + " +4222222222222 and 10.0.0.1@b.example"
        + "." * 2000
        + " 10.0.0.2",
        "null": None,
    }
    rows = [*enumerate([*cases.values(), *texts])]
    redacted_by_id = {
        row.doc_id: row.text for row in redact_pii(table(spark, rows)).collect()
    }
    return {name: redacted_by_id[n] for n, name in enumerate(cases)}


def test_bootstraps_patterns_and_identifiers_iteratively_from_seeds(redacted):
    assert redacted["first step"] == "Reach me at [IDENTIFIER] today"
    assert redacted["second step"] == "My alias is [IDENTIFIER]"
    assert redacted["elsewhere"] == "😀 Ask [IDENTIFIER], or [EMAIL]."


def test_near_misses_and_low_precision_patterns_are_not_redacted(redacted):
    assert redacted["near miss"] == "Reach me at 4111111111111112 today"
    assert redacted["common word"] == "the 2024-01-15"
    assert redacted["null"] is None


def test_overlapping_spans_are_merged_into_one_mask(redacted):
    assert (
        redacted["overlap"]
        == "é" * 1020 + " [PHONE] and [EMAIL]" + "." * 2000 + " [IP]"
    )
