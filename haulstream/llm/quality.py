"""Quality filtering based on count heuristics and each document's divergence from its language's reference profile.

Each document has two histograms: one over character classes and one over its language's most common words. A
language's reference profile is the mean histogram of its distinct texts, recomputed without the outliers from the
first pass, so neither junk nor heavy duplication skews it. Divergence is measured by the Jensen-Shannon distance.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulstream.llm.rows import (
    pack_rows,
    apply_text_udf,
    row_text,
    unpack_rows,
    limit_arrow_batch_size,
)
from haulstream.llm.storage import stage

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_WHITE_SPACE = b" \t\n\x0b\x0c\r"
_SYMBOLS = b"#*$%&|<>"
_REPEAT_WINDOW = 5
_MAX_COMMON_WORD_LENGTH = 40

# Characters are classified by Unicode category or its first letter. ASCII punctuation rare in prose counts as symbols.
_CHARACTER_CLASSES = (
    "lower",
    "upper",
    "uncased",
    "digit",
    "space",
    "punctuation",
    "symbol",
    "other",
)
_UNICODE_CATEGORY_TO_CLASS = {
    "Ll": 0,
    "Lu": 1,
    "L": 2,
    "M": 2,
    "N": 3,
    "Z": 4,
    "P": 5,
    "S": 6,
    "C": 7,
}
_CHARACTER_CLASS_OVERRIDES = dict.fromkeys(
    _WHITE_SPACE, _UNICODE_CATEGORY_TO_CLASS["Z"]
) | dict.fromkeys(b"#%&*@\\_{}", _UNICODE_CATEGORY_TO_CLASS["S"])

_HISTOGRAM_SCHEMA = "language string, n_words long, n_chars long, classes array<double>, words array<double>"
_METRICS_SCHEMA = f"{_HISTOGRAM_SCHEMA}, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for :func:`evaluate_quality`. Distances range from 0 (identical) to 1 (disjoint)."""

    min_words: int = 10
    max_repeat_percent: int = 20
    # Histograms built from fewer characters or words are too noisy to evaluate.
    guard_chars: int = 50
    guard_words: int = 20
    # A document is rejected if it exceeds either threshold, or the joint_share fraction of both.
    max_char_distance: float = 0.4
    max_word_distance: float = 0.55
    joint_share: float = 0.35
    common_words: int = 24
    # Languages with fewer distinct texts get no reference profile.
    min_reference_texts: int = 5
    # The common words of all languages are broadcast to every worker, so input with more languages raises an error.
    max_languages: int = 1000


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add :data:`BASE_COUNTS`, ``base_failed``, ``char_distance``, ``word_distance`` and ``kept`` to ``docs``.

    Words are split on ASCII whitespace. ``base_failed`` flags texts with too few words, or with too many words in
    repeated 5-grams. ``kept`` is false for those and for texts that diverge from their language's reference profile.

    The language is read from ``lang``. If that is null, missing or clearly wrong, the language whose common words
    match best is used. A distance is null, and never causes a rejection, if the text is below the length guard or has
    no reference profile. Null text is treated as empty and fails, duplicate rows get the same result, and empty input
    produces empty output. Raises ``ValueError`` if there are more than ``rules.max_languages`` languages, so that no
    language is evaluated against another's reference profile.
    """
    limit_arrow_batch_size(docs.sparkSession)
    declared_language = F.col("row.lang") if "lang" in docs.columns else F.lit(None)
    packed_df = pack_rows(docs).withColumn(
        "declared", F.coalesce(declared_language.cast("string"), F.lit(""))
    )
    vocabulary = docs.sparkSession.sparkContext.broadcast(
        _get_common_words(packed_df, rules)
    )

    def compute_profile(data: bytes, language: str) -> dict:
        return _compute_histograms(data, data.split(), language, vocabulary.value)

    def compute_metrics(data: bytes, language: str) -> dict:
        words = data.split()
        return _compute_histograms(
            data, words, language, vocabulary.value
        ) | _compute_base_counts(data, words)

    profile = apply_text_udf(
        compute_profile, _HISTOGRAM_SCHEMA, row_text(), F.col("declared")
    )
    profiles_df = packed_df.select(
        F.xxhash64(row_text()).alias("content"), profile.alias("p")
    ).select("content", "p.*")
    references_df = _build_reference_profiles(profiles_df, rules)

    metrics_df = packed_df.select(
        "row",
        apply_text_udf(
            compute_metrics, _METRICS_SCHEMA, row_text(), F.col("declared")
        ).alias("m"),
    )
    scored_df = _compare_to_references(
        metrics_df.select("row", "m.*"), references_df, rules
    )
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < rules.min_words) | is_repetitive
    return unpack_rows(
        scored_df,
        **{
            name: F.col(name)
            for name in (*BASE_COUNTS, "char_distance", "word_distance")
        },
        base_failed=base_failed,
        kept=~base_failed & ~F.col("diverges"),
    )


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows of ``docs`` that pass :func:`evaluate_quality`, with only their original columns."""
    input_columns = [
        F.col("row")[name].alias(name)
        for name in ("text", "lang")
        if name in docs.columns
    ]
    return (
        evaluate_quality(pack_rows(docs).select("row", *input_columns), rules)
        .where("kept")
        .select("row.*")
    )


def jensen_shannon_distance(p: Column, q: Column) -> Column:
    """Return the square root of the base-2 Jensen-Shannon divergence between two probability arrays."""

    def kl_term(prob: Column, other_prob: Column) -> Column:
        return F.when(
            prob > 0, prob * F.log2(2 * prob / (prob + other_prob))
        ).otherwise(0.0)

    terms = F.zip_with(p, q, lambda a, b: (kl_term(a, b) + kl_term(b, a)) / 2)
    return F.sqrt(F.abs(F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)))


def _get_common_words(
    packed_df: DataFrame, rules: QualityRules
) -> dict[str, list[bytes]]:
    """Return the most frequent words of each language, counted across all texts."""
    words_df = packed_df.select(
        "declared", F.explode(F.split(row_text(), r"[\x20\x09-\x0D]+")).alias("word")
    )
    counts_df = (
        words_df.where(F.octet_length("word").between(1, _MAX_COMMON_WORD_LENGTH))
        .groupBy("declared", "word")
        .count()
    )
    rank = F.row_number().over(
        Window.partitionBy("declared").orderBy(F.desc("count"), "word")
    )
    languages_df = (
        counts_df.withColumn("rank", rank)
        .where(F.col("rank") <= rules.common_words)
        .groupBy("declared")
        .agg(
            F.sum("count").alias("uses"),
            F.sort_array(F.collect_list("word")).alias("words"),
        )
    )
    # Take two extra rows: one for unlabeled texts, and one to detect that the limit is exceeded.
    top_languages = languages_df.orderBy(F.desc("uses"), "declared").take(
        rules.max_languages + 2
    )
    # Unlabeled texts mix languages, so treat them as a language only when no labeled one exists.
    selected_languages = [row for row in top_languages if row.declared] or top_languages
    if len(selected_languages) > rules.max_languages:
        raise ValueError(
            f"The documents have more than {rules.max_languages} languages; raise max_languages to judge them all"
        )
    return {
        row.declared: [word.encode() for word in row.words]
        for row in selected_languages
    }


def _build_reference_profiles(profiles_df: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute mean histograms without outliers, one row per language (at most ``max_languages`` rows)."""
    meets_min_length = (F.col("n_words") >= rules.guard_words) & (
        F.col("n_chars") >= rules.guard_chars
    )
    distinct_df = stage(
        profiles_df.where(meets_min_length).dropDuplicates(["language", "content"])
    )

    def average_histograms(df: DataFrame) -> DataFrame:
        means = [
            F.array(
                *[
                    F.round(F.avg(F.coalesce(F.get(name, i), F.lit(0.0))), 9)
                    for i in range(n_bins)
                ]
            )
            for name, n_bins in (
                ("classes", len(_CHARACTER_CLASSES)),
                ("words", rules.common_words + 1),
            )
        ]
        languages_df = df.groupBy("language").agg(
            F.count("*").alias("texts"),
            means[0].alias("usual_classes"),
            means[1].alias("usual_words"),
        )
        return languages_df.where(F.col("texts") >= rules.min_reference_texts).drop(
            "texts"
        )

    return stage(
        average_histograms(
            _compare_to_references(
                distinct_df, average_histograms(distinct_df), rules
            ).where(~F.col("diverges"))
        )
    )


def _compare_to_references(
    profiles_df: DataFrame, references_df: DataFrame, rules: QualityRules
) -> DataFrame:
    def normalize_distance(
        distance_column: str, threshold: float, n_bins: int
    ) -> Column:
        # Expected divergence from sampling noise. Characters in a word are correlated, so the sample size is in words.
        noise = (n_bins - 1) / (8 * math.log(2) * F.greatest("n_words", F.lit(1)))
        return (
            F.sqrt(F.greatest(F.col(distance_column) ** 2 - noise, F.lit(0.0)))
            / threshold
        )

    char_distance = jensen_shannon_distance(F.col("classes"), F.col("usual_classes"))
    word_distance = jensen_shannon_distance(F.col("words"), F.col("usual_words"))
    distances = {
        "char_distance": F.when(F.col("n_chars") >= rules.guard_chars, char_distance),
        "word_distance": F.when(F.col("n_words") >= rules.guard_words, word_distance),
    }
    char_score = normalize_distance(
        "char_distance", rules.max_char_distance, len(_CHARACTER_CLASSES)
    )
    word_score = normalize_distance(
        "word_distance", rules.max_word_distance, rules.common_words + 1
    )
    diverges = (F.greatest(char_score, word_score) > 1) | (
        F.least(char_score, word_score) > rules.joint_share
    )
    distances_df = profiles_df.join(
        F.broadcast(references_df), "language", "left"
    ).withColumns(distances)
    return distances_df.withColumn("diverges", diverges).drop(
        "usual_classes", "usual_words"
    )


def _compute_histograms(
    data: bytes,
    words: list[bytes],
    declared_language: str,
    vocabulary: Mapping[str, Sequence[bytes]],
) -> dict:
    """Compute normalized character-class and word histograms. Word bin 0 holds all uncommon words."""
    word_counts = Counter(words)

    def score_language(language: str) -> float:
        return sum(word_counts[word] for word in vocabulary[language]) + (
            language == declared_language
        ) * (len(words) / 10 + 1)

    language = max(vocabulary, key=score_language, default=None)
    common_counts = [word_counts[word] for word in vocabulary.get(language, ())]
    code_points = np.frombuffer(
        data.decode(errors="replace").encode("utf-32-le"), "<u4"
    )
    char_counts = np.bincount(code_points)
    distinct_code_points = np.flatnonzero(char_counts)
    classes = np.fromiter(
        map(_character_class, distinct_code_points.tolist()), np.int64
    )
    return {
        "language": language,
        "n_words": len(words),
        "n_chars": len(code_points),
        "classes": np.bincount(
            classes, char_counts[distinct_code_points], len(_CHARACTER_CLASSES)
        )
        / max(len(code_points), 1),
        "words": np.array([len(words) - sum(common_counts), *common_counts])
        / max(len(words), 1),
    }


def _character_class(point: int) -> int:
    category = unicodedata.category(chr(point))
    return _CHARACTER_CLASS_OVERRIDES.get(
        point,
        _UNICODE_CATEGORY_TO_CLASS.get(
            category, _UNICODE_CATEGORY_TO_CLASS[category[0]]
        ),
    )


def _compute_base_counts(data: bytes, words: list[bytes]) -> dict:
    lines = [line for line in data.split(b"\n") if line.strip()]
    ngrams = list(zip(*(words[offset:] for offset in range(_REPEAT_WINDOW))))
    ngram_counts = Counter(ngrams)
    n_repeat_words = prev_end = 0
    if len(ngram_counts) < len(ngrams):
        for start, ngram in enumerate(ngrams):
            if ngram_counts[ngram] > 1:
                n_repeat_words += start + _REPEAT_WINDOW - max(start, prev_end)
                prev_end = start + _REPEAT_WINDOW
    return {
        "word_chars": len(data.translate(None, _WHITE_SPACE).decode(errors="replace")),
        "n_symbols": len(data) - len(data.translate(None, _SYMBOLS)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeat_words,
    }
