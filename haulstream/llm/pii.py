"""Finding and masking personal data. Built-in expressions only.

E-mail addresses, IP addresses, card numbers and phone numbers are known by their form. They are also the seeds from
which other identifiers are learnt: the words around seeds become patterns ("reach me at _"), patterns and the values
they surround make a graph, and confidence flows through it step by step. A value that a trusted pattern surrounds
anywhere is personal data everywhere, and vouches for its other patterns in the next step.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulstream.llm.joins import broadcast_if_small, is_broadcastable
from haulstream.llm.rows import KEY_COLUMNS, keyed, row_text, unpack_rows
from haulstream.llm.spans import SpanRule, label_spans, let, mask_spans, find_matches
from haulstream.llm.storage import stage, total
from haulstream.operators.lookup import lookup_join

LEARNT_KIND = "identifier"

# Possessive loops and look-behinds change no match; they keep long runs from taking quadratic time or deep recursion.
_EMAIL_PATTERN = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP_PATTERN = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD_PATTERN = r"[0-9](?:[\x20-]?[0-9])++"
_PHONE_PATTERN = r"\+[0-9][\x20().0-9-]+[0-9]"
# Anything else that could identify someone: a handle, or letters and digits in groups, with a digit early on.
_IDENTIFIER_PATTERN = (
    r"(?<![\p{L}0-9])(?=@|[A-Za-z._/-]{0,64}+[0-9])"
    r"@?[A-Za-z0-9]++(?:[._@/-][A-Za-z0-9]++|(?<=[0-9])\x20[0-9]{2,6}+(?![A-Za-z0-9]|\.[0-9]))*+"
)
_MIN_IDENTIFIER_LENGTH = 6


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _has_valid_octets(address: Column) -> Column:
    return F.forall(
        F.split(address, r"\."),
        lambda part: part.rlike("^0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})$"),
    )


def _has_card_length(number: Column) -> Column:
    return F.length(_extract_digits(number)).between(13, 19)


def _is_valid_card_number(number: Column) -> Column:
    """The Luhn check: from the right, every second digit counts as the digit sum of its double."""
    terms = F.transform(
        F.split(F.reverse(_extract_digits(number)), ""),
        lambda digit, i: F.when(
            i % 2 == 1, F.translate(digit, "123456789", "246813579")
        )
        .otherwise(digit)
        .cast("int"),
    )
    return F.when(
        _has_card_length(number),
        F.aggregate(terms, F.lit(0), lambda a, b: a + b) % 10 == 0,
    ).otherwise(False)


RULES = (
    SpanRule("email", _EMAIL_PATTERN, lambda address: F.lit(True)),
    SpanRule("ip", _IP_PATTERN, _has_valid_octets),
    SpanRule("card", _CARD_PATTERN, _is_valid_card_number),
    SpanRule(
        "phone",
        _PHONE_PATTERN,
        lambda number: F.length(_extract_digits(number)).between(9, 15),
    ),
)


@dataclass(frozen=True)
class BootstrapConfig:
    """When a pattern is trusted."""

    # How many different known values it must surround.
    min_support: int = 3
    # The mean confidence of all its values, counting one unknown value more than it has.
    min_confidence: float = 0.6
    # The share of its words' occurrences in the corpus that have a value beside them. This rules out "the _".
    min_specificity: float = 0.05
    # How many steps a value may be away from the seeds; meaning drifts with every step.
    steps: int = 3


def find_pii(
    docs: DataFrame, bootstrap: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """``docs`` with ``pii_spans``: ``kind``, ``start`` and ``end``, in the order of the kinds and then by start.

    The kinds are those of :data:`RULES`, and then ``identifier`` for what was learnt. Spans of different kinds may
    overlap. A null text has no spans. Rows with null or repeated ids each get the spans of their own text. Without
    rows, or without enough seeds, nothing is learnt.
    """
    return unpack_rows(_with_pii_spans(docs, bootstrap), pii_spans=F.col("spans"))


def redact_pii(
    docs: DataFrame, bootstrap: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """``docs`` with a mask such as ``[EMAIL]`` in ``text`` for each span of :func:`find_pii`. Null stays null."""
    return unpack_rows(
        _with_pii_spans(docs, bootstrap),
        text=mask_spans(F.col("row.text").cast("string"), F.col("spans")),
    )


def _with_pii_spans(docs: DataFrame, bootstrap: BootstrapConfig) -> DataFrame:
    rows, text = keyed(docs), row_text()
    may_have_any = text.rlike("[0-9@]")
    found = find_matches(
        text,
        f"{_EMAIL_PATTERN}|{_PHONE_PATTERN}|{_IDENTIFIER_PATTERN}",
        lambda value: F.length(value) >= _MIN_IDENTIFIER_LENGTH,
    )
    mentions = stage(
        rows.select(*KEY_COLUMNS, F.inline(F.when(may_have_any, found))).select(
            *KEY_COLUMNS,
            "start",
            "end",
            F.xxhash64(F.lower("value")).alias("instance"),
            _seed_confidence(F.col("value")).alias("seed"),
            _context_patterns(F.col("before"), F.col("after")).alias("patterns"),
        )
    )
    discovered = _discover_identifiers(
        _build_pattern_graph(rows, mentions, bootstrap), bootstrap
    )
    places = lookup_join(
        mentions.select(*KEY_COLUMNS, "start", "end", "instance"),
        discovered,
        ["instance"],
    )
    learnt = stage(
        places.groupBy(*KEY_COLUMNS).agg(
            F.sort_array(F.collect_set(F.struct("start", "end"))).alias("learnt")
        )
    )

    known = F.when(may_have_any, F.concat(*[rule.spans(text) for rule in RULES]))
    spans = F.concat(
        F.coalesce(known, F.array()),
        F.coalesce(label_spans(F.col("learnt"), LEARNT_KIND), F.array()),
    )
    joined = rows.join(
        broadcast_if_small(learnt, total(learnt, F.size("learnt"))), KEY_COLUMNS, "left"
    )
    return joined.select("row", spans.alias("spans"))


def _seed_confidence(value: Column) -> Column:
    """1 for a known form, 0 for a near miss such as a card number with a wrong check digit, else null."""

    def is_whole(pattern: str) -> Column:
        return value.rlike(f"^(?:{pattern})$")

    is_seed = reduce(
        or_,
        [
            F.when(is_whole(rule.pattern), rule.accepts(value)).otherwise(False)
            for rule in RULES
        ],
    )
    return F.when(is_seed, 1.0).when(
        is_whole(_IP_PATTERN) | is_whole(_CARD_PATTERN) & _has_card_length(value), 0.0
    )


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}++"), 0)


def _context_patterns(before: Column, after: Column) -> Column:
    """The one and the two words before a value and the two after it, within its line: ``pattern`` and ``phrase``."""

    def pattern(side: str, *words: Column) -> Column:
        hashes = F.struct(
            F.xxhash64(F.lit(side), *words).alias("pattern"),
            F.xxhash64(*words).alias("phrase"),
        )
        return F.when(words[0].isNotNull() & words[-1].isNotNull(), hashes)

    def leading(words: Column) -> Column:
        second_last, last = (
            F.try_element_at(words, F.lit(place)) for place in (-2, -1)
        )
        return F.array(pattern("<", last), pattern("<", second_last, last))

    def trailing(words: Column) -> Column:
        return F.array(pattern(">", F.get(words, 0), F.get(words, 1)))

    left = _words(F.substring_index(before, "\n", -1))
    right = _words(F.substring_index(after, "\n", 1))
    return F.array_compact(F.concat(let(left, leading), let(right, trailing)))


def _build_pattern_graph(
    rows: DataFrame, mentions: DataFrame, bootstrap: BootstrapConfig
) -> DataFrame:
    """Distinct edges of ``pattern`` and ``instance``, for the patterns that are frequent and specific enough."""
    edges = stage(
        mentions.select("instance", "seed", F.inline("patterns"))
        .groupBy("pattern", "phrase", "instance")
        .agg(F.max("seed").alias("seed"), F.count("*").alias("mentions"))
    )
    patterns = edges.groupBy("pattern", "phrase").agg(
        F.count("*").alias("values"), F.sum("mentions").alias("mentions")
    )
    frequent = stage(patterns.where(F.col("values") >= bootstrap.min_support))

    words = rows.select(F.explode(F.array(_words(row_text()))).alias("words"))
    placed = words.select("words", F.posexplode("words").alias("place", "word"))
    pair = F.when(
        F.col("place") > 0, F.xxhash64(F.get("words", F.col("place") - 1), "word")
    )
    phrases = placed.select(
        F.explode(F.array(F.xxhash64("word"), pair)).alias("phrase")
    )
    if is_broadcastable(frequent, frequent.count()):
        phrases = phrases.join(
            F.broadcast(frequent.select("phrase")), "phrase", "left_semi"
        )
    occurrences = phrases.groupBy("phrase").count()
    is_specific = F.col("mentions") >= bootstrap.min_specificity * F.col("count")
    specific = frequent.join(occurrences, "phrase").where(is_specific)
    graph = lookup_join(edges, stage(specific.select("pattern")), ["pattern"])
    return stage(graph.select("pattern", "instance", "seed"))


def _discover_identifiers(graph: DataFrame, bootstrap: BootstrapConfig) -> DataFrame:
    """``instance`` and ``confidence`` of the values that are no seeds but stand in a trusted pattern."""
    unknown = graph.where(F.col("seed").isNull())
    scored = graph.withColumn("confidence", F.lit(0.0))
    reached = 0
    for _ in range(max(bootstrap.steps, 1)):
        belief = F.coalesce("seed", "confidence", F.lit(0.0))
        patterns = scored.groupBy("pattern").agg(
            F.round(F.sum(belief) / (F.count("*") + 1), 9).alias("score"),
            F.count_if(belief > 0).alias("support"),
        )
        is_trusted = (F.col("score") >= bootstrap.min_confidence) & (
            F.col("support") >= bootstrap.min_support
        )
        vouched = lookup_join(
            unknown, stage(patterns.where(is_trusted).drop("support")), ["pattern"]
        )
        discovered = stage(
            vouched.groupBy("instance").agg(F.max("score").alias("confidence"))
        )
        before = reached
        reached = round(total(discovered, "confidence"), 6)
        if reached == before:
            break
        scored = lookup_join(graph, discovered, ["instance"], "left")
    return discovered
