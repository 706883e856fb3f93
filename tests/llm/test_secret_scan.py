"""Tests for secret scanning. All keys and passwords are synthetic."""

import random
import re
import string

import numpy as np
import pytest
from pyspark.sql import functions as F

from haulstream.llm.secret_scan import (
    RANDOM_KIND,
    choose_cutoffs,
    score_randomness,
    scan_secrets,
)
from tests.llm.corpora import (
    as_triples,
    preserves_input_columns,
    make_edge_case_rows,
    table,
)

BASE62 = string.ascii_letters + string.digits
REFERENCE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]+", 0, 32),
]
TEXT_FRAGMENTS = [
    "Token",
    "api_key",
    "APIKEY",
    "paſſword",
    "secret",
    "=",
    ": ",
    '"',
    " ",
    "abcd",
    "1234567",
]
TEXT_FRAGMENTS += ["AKIA", "MADEUP", "😀\n", "0123456789abcdef"]
WORDS = "get set user name file path read write item list count value index table start node".split()


def brute_force(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in REFERENCE_RULES
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def keys(alphabet, length, count):
    rng = random.Random(length)
    return ["".join(rng.choices(alphabet, k=length)) for _ in range(count)]


def names(length, count):
    rng = random.Random(length)
    return [
        "".join(word.title() for word in rng.sample(WORDS, 12))[:length]
        for _ in range(count)
    ]


def test_rule_based_spans_match_brute_force(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 25))) for _ in range(600)
    ]
    rows = [
        *enumerate([*texts, "é token='madeup-value' " * 5000, "f0" * 100_000]),
        *make_edge_case_rows(),
    ]
    actual = scan_secrets(table(spark, rows)).collect()
    assert len(actual) == len(rows) and preserves_input_columns(actual)
    for row in actual:
        assert [
            span for span in as_triples(row.secret_spans) if span[0] != RANDOM_KIND
        ] == brute_force(row.text or "")


def test_flags_unlabelled_keys_but_not_identifiers(spark):
    secrets = (
        keys(BASE62, 32, 100)
        + keys(BASE62 + "+/", 44, 100)
        + keys(string.hexdigits.upper()[:16], 40, 100)
    )
    non_secrets = names(32, 300) + ["a1" * 16, BASE62]
    non_secrets += [
        "usr/local/lib/python3/site-packages",
        "Donaudampfschifffahrtskapitaen",
    ]
    actual = scan_secrets(
        table(
            spark, [(n, f"é {token}.") for n, token in enumerate(secrets + non_secrets)]
        )
    ).collect()
    flagged = {
        row.text[start:end]
        for row in actual
        for kind, start, end in row.secret_spans
        if kind == RANDOM_KIND
    }
    assert len(flagged & set(secrets)) >= 0.97 * len(secrets)
    assert len(flagged - set(secrets)) <= 0.05 * len(flagged)


@pytest.mark.parametrize(
    ("alphabet", "length"), [(string.hexdigits[:16], 64), (BASE62, 40)]
)
def test_p_values_of_keys_are_close_to_uniform(spark, alphabet, length):
    tokens_df = table(spark, list(enumerate(keys(alphabet, length, 1000))))
    p_values = [
        row[0]
        for row in tokens_df.select(
            score_randomness(F.col("text"))["p_value"]
        ).collect()
    ]
    assert np.quantile(p_values, [0.1, 0.3, 0.5, 0.9]) == pytest.approx(
        [0.1, 0.3, 0.5, 0.9], abs=0.07
    )


def test_length_bucket_with_many_near_misses_gets_stricter_cutoff(spark):
    low_entropy_tokens = keys(BASE62[::4], 20, 1500)
    tokens_df = table(
        spark,
        list(
            enumerate(keys(BASE62, 20, 30) + low_entropy_tokens + keys(BASE62, 64, 100))
        ),
    )
    cutoffs = dict(
        choose_cutoffs(tokens_df.select(F.col("text").alias("token")), 0.05).collect()
    )
    assert cutoffs["base62/12"] == 0.001 and cutoffs["base62/8"] >= 0.1
