"""Finding keys and passwords, by their known forms and by how random they look. Built-in expressions only.

A generated key is a uniform draw from the alphabet of its encoding. Each long token is tested against that in three
ways: chi-squared for even use of the alphabet, runs above and below its middle, and serial correlation. The tests
give one p-value, which is uniform for keys and near zero for words, names and paths.

The shorter the tokens, the more ordinary ones pass by luck. So the p-value that a token needs is chosen from the
whole corpus, for each encoding and class of length, to hold the estimated share of false discoveries.
"""

from __future__ import annotations

import math
import string
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulstream.llm.rows import pack_rows, row_text, unpack_rows
from haulstream.llm.spans import SpanRule, sort_spans, let

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]++)"""

RULES = (
    SpanRule(
        "assign",
        _ASSIGNMENT_PATTERN,
        lambda match: F.length(F.regexp_extract(match, _ASSIGNMENT_PATTERN, 2)) >= 8,
    ),
    SpanRule("access", r"AKIA[A-Z0-9]++", lambda match: F.length(match) >= 16),
    SpanRule("hex", r"[0-9a-f]{32,}+", lambda match: F.lit(True)),
)
RANDOM_KIND = "random"

# A token's encoding is the first of these alphabets that has all its characters.
_ALPHANUMERIC = string.digits + string.ascii_uppercase + string.ascii_lowercase
_ALPHABETS = {
    "hex": string.digits + "abcdef",
    "upper hex": string.digits + "ABCDEF",
    "base32": "234567" + string.ascii_uppercase,
    "base36": string.digits + string.ascii_lowercase,
    "upper base36": string.digits + string.ascii_uppercase,
    "base62": _ALPHANUMERIC,
    "base64": "+/" + _ALPHANUMERIC,
    "base64url": "-_" + _ALPHANUMERIC,
}
# The p-values from which a cut-off is chosen. Hardly any ordinary token reaches the last.
_P_VALUE_CUTOFFS = (0.001, 0.003, 0.01, 0.03, 0.1, 0.3)


def scan_secrets(
    docs: DataFrame, min_length: int = 20, false_discovery_rate: float = 0.05
) -> DataFrame:
    """``docs`` with ``secret_spans``: ``kind``, ``start`` and ``end``, by start and then in the order of the kinds.

    The kinds are those of :data:`RULES`, each spanning its whole match, and then ``random`` for tokens of at least
    ``min_length`` characters that pass the tests. Spans of different kinds may overlap. A null text has no spans,
    and an empty table gives an empty result. Copies of a token count once, so repeated rows change no verdict.
    """
    rows = pack_rows(docs)
    pattern = rf"[\w+/-]{{{min_length},}}+"
    tokens = rows.select(
        F.explode(F.regexp_extract_all(row_text(), F.lit(pattern), 0)).alias("token")
    )
    chosen = choose_cutoffs(tokens, false_discovery_rate).collect()
    cutoffs = F.create_map(*map(F.lit, chain.from_iterable(chosen))).cast(
        "map<string,double>"
    )

    def is_random(token: Column) -> Column:
        return let(
            score_randomness(token),
            lambda test: test["p_value"] >= F.try_element_at(cutoffs, test["stratum"]),
        )

    rules = (*RULES, SpanRule(RANDOM_KIND, pattern, is_random))
    return unpack_rows(
        rows,
        secret_spans=sort_spans(F.concat(*[rule.spans(row_text()) for rule in rules])),
    )


def choose_cutoffs(tokens: DataFrame, false_discovery_rate: float) -> DataFrame:
    """``stratum`` and the lowest ``cutoff`` that holds the rate; at most 62 rows for each encoding.

    Keys have uniform p-values, so the tokens above the highest cut-off tell how many keys a stratum has (Storey,
    2002). What passes a lower cut-off beyond that number, and beyond chance, is counted as false.
    """
    tested = tokens.select(
        F.xxhash64("token").alias("content"),
        F.inline(F.array(score_randomness(F.col("token")))),
    )
    passing = F.array(
        *[F.count_if(F.col("p_value") >= cutoff) for cutoff in _P_VALUE_CUTOFFS]
    )
    strata = (
        tested.where(F.col("stratum").isNotNull())
        .distinct()
        .groupBy("stratum")
        .agg(passing.alias("passing"))
    )
    sure = F.element_at("passing", -1)
    top = _P_VALUE_CUTOFFS[-1]
    keys = (sure + 2 * F.sqrt(sure * top) + 1) / (1 - top)
    holding = [
        F.when(
            keys * (1 - cutoff) >= (1 - false_discovery_rate) * F.col("passing")[n],
            cutoff,
        )
        for n, cutoff in enumerate(_P_VALUE_CUTOFFS)
    ]
    return strata.select("stratum", F.coalesce(*holding).alias("cutoff"))


def score_randomness(token: Column) -> Column:
    """``stratum``, the encoding with the length in half octaves, and the combined ``p_value`` of the three tests.

    It is null for a token that fits no encoding, and for a plain word or number.
    """

    def test(encoding: Column) -> Column:
        alphabet = encoding["alphabet"]
        stratum = F.concat_ws(
            "/", encoding["name"], F.floor(2 * F.log2(F.length(token)))
        )
        # Each character's place in the alphabet, scaled to mean 0 and variance 1.
        size = F.length(alphabet)
        scores = F.transform(
            F.split(token, ""),
            lambda c: (F.instr(alphabet, c) - (size + 1) / 2)
            / F.sqrt((size * size - 1) / 12),
        )
        evidence = _uniformity_neg_log_p(token, alphabet) + let(
            scores, _independence_neg_log_p
        )
        # Fisher's method: the tail of chi-squared with six degrees of freedom.
        p_value = let(evidence, lambda e: F.exp(-e) * (1 + e + e * e / 2))
        return F.when(
            encoding.isNotNull(),
            F.struct(stratum.alias("stratum"), p_value.alias("p_value")),
        )

    fitting = [
        F.when(
            token.rlike(f"^[{letters}]++$"),
            F.struct(F.lit(name).alias("name"), F.lit(letters).alias("alphabet")),
        )
        for name, letters in _ALPHABETS.items()
    ]
    return F.when(
        ~token.rlike("^(?:[A-Z]?[a-z]++|[A-Z]++|[0-9]++)$"),
        let(F.coalesce(*fitting), test),
    )


def _uniformity_neg_log_p(token: Column, alphabet: Column) -> Column:
    """Minus the log p-value of the chi-squared test, by the Wilson-Hilferty approximation."""
    n = F.length(token).cast("double")
    size = F.length(alphabet)
    squares = F.aggregate(
        F.split(alphabet, ""),
        F.lit(0.0),
        lambda s, c: s + (n - F.length(F.replace(token, c))) ** 2,
    )
    variance = 2 / (9 * (size - 1))
    z = (F.cbrt((size * squares / n - n) / (size - 1)) - 1 + variance) / F.sqrt(
        variance
    )
    return let(z, lambda score: -_log_upper_tail(score))


def _independence_neg_log_p(scores: Column) -> Column:
    """Minus the log p-values of the two-sided tests for runs and for serial correlation."""
    pairs = F.size(scores) - 1
    products = F.zip_with(
        F.slice(scores, 1, pairs), F.slice(scores, 2, pairs), lambda a, b: a * b
    )
    sums = F.aggregate(
        products,
        F.array(F.lit(0.0), F.lit(0.0)),
        lambda s, product: F.array(s[0] + F.signum(product), s[1] + product),
    )

    def evidence(totals: Column) -> Column:
        runs = totals[0] / F.sqrt(pairs)
        # The two statistics correlate by 3/4. Only what the runs do not explain is tested a second time.
        serial = (totals[1] / F.sqrt(pairs) - 0.75 * runs) / math.sqrt(1 - 0.75**2)
        two_sided = F.transform(
            F.array(F.abs(runs), F.abs(serial)),
            lambda z: -math.log(2) - _log_upper_tail(z),
        )
        return F.aggregate(two_sided, F.lit(0.0), lambda a, b: a + b)

    return let(sums, evidence)


def _log_upper_tail(z: Column) -> Column:
    """The log of the chance that a standard normal exceeds ``z``, by Page's logistic approximation (1977)."""
    return -F.log1p(F.exp(F.least(1.5976 * z + 0.070566 * z**3, F.lit(200.0))))
