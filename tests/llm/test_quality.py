import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from haulstream.llm.quality import (
    BASE_COUNTS,
    QualityRules,
    jensen_shannon_distance,
    evaluate_quality,
    filter_by_quality,
)
from haulstream.sources.datasets import read_table
from tests.llm.corpora import preserves_input_columns, make_edge_case_rows, prose, table

CLEAN_DOCS = [
    (prose(n, 20 + 10 * n, lang), lang) for n in range(30) for lang in ("en", "de")
]
CLEAN_DOCS += [
    (prose("unlabelled", lang="de"), None),
    (prose("mislabelled", lang="de"), "en"),
]
CLEAN_DOCS += [(prose("long", 50_000), "en")]
# Synthetic low-quality texts: all caps, symbols, a table, digits, and many duplicates of the symbol-heavy text.
LOW_QUALITY_TEXTS = [
    prose(1).upper(),
    prose(2).replace(" ", "### "),
    " | ".join(w for w in prose(3, 300).split() if len(w) > 4),
]
LOW_QUALITY_TEXTS += [
    " ".join(str(n * n) for n in range(99)),
    *[LOW_QUALITY_TEXTS[1]] * 100,
]
FIVE_GRAM = "one two three four five"
EDGE_CASE_TEXTS = [
    "a\nb\na\n \n \na\r\na",
    "ha " * 30,
    f"{FIVE_GRAM} {prose(4, 40)} {FIVE_GRAM}",
    f"{FIVE_GRAM} {prose(4, 39)} {FIVE_GRAM}",
]
EDGE_CASE_TEXTS += ["#*$%&|<>@", prose(5, 9), prose(5, 10)]
ROWS = [
    (n, *row)
    for n, row in enumerate(
        [*CLEAN_DOCS, *((text, "en") for text in LOW_QUALITY_TEXTS + EDGE_CASE_TEXTS)]
    )
] + make_edge_case_rows()


@pytest.fixture(scope="module")
def judged(spark):
    return evaluate_quality(table(spark, ROWS)).collect()


def brute_force(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = text.split("\n")
    ngram_counts = Counter(
        tuple(words[start : start + 5]) for start in range(len(words) - 4)
    )
    covered = {
        start + n
        for start in range(len(words))
        if ngram_counts[tuple(words[start : start + 5])] > 1
        for n in range(5)
    }
    repeated_lines = sum(
        line in lines[:n]
        for n, line in enumerate(lines)
        if re.search(r"[^\x20\x09-\x0D]", line)
    )
    counts = [
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        repeated_lines,
        len(covered),
    ]
    return [*counts, len(words) < 10 or 100 * len(covered) > 20 * len(words)]


def test_counts_match_brute_force(judged):
    assert len(judged) == len(ROWS) and preserves_input_columns(judged)
    for row in judged:
        assert [row[name] for name in (*BASE_COUNTS, "base_failed")] == brute_force(
            row.text or ""
        )
        assert row.kept is False or (row.kept and not row.base_failed)


def test_keeps_clean_docs_and_rejects_low_quality_majority(judged):
    assert all(row.kept for row in judged if (row.text, row.lang) in CLEAN_DOCS)
    assert not any(
        row.kept or row.base_failed for row in judged if row.text in LOW_QUALITY_TEXTS
    )


def test_word_distance_is_skipped_for_short_texts(judged):
    (short_row,) = [row for row in judged if row.text == prose(5, 10)]
    assert (
        short_row.kept
        and short_row.word_distance is None
        and short_row.char_distance is not None
    )


def test_only_base_rules_apply_without_reference_distribution(spark):
    docs_df = (
        table(spark, [(1, LOW_QUALITY_TEXTS[0]), (2, "short")])
        .drop("lang")
        .withColumn("kept", F.lit("mine"))
    )
    (row,) = filter_by_quality(docs_df).collect()
    assert (row.doc_id, row.kept, list(row.asDict())) == (1, "mine", docs_df.columns)


def test_each_language_uses_its_own_reference_distribution(spark):
    texts = [(prose(n, 200), "en") for n in range(10)] + [
        (prose(n, lang="de").upper(), "de") for n in range(5)
    ]
    texts += [(f"w{n} " * 400, f"l{n}") for n in range(999)] + [
        ("unlabelled " * 400, None)
    ]
    docs_df = table(spark, [(n, *row) for n, row in enumerate(texts)])
    with pytest.raises(ValueError, match="more than 1000 languages"):
        evaluate_quality(docs_df)
    rare_lang_rows = (
        evaluate_quality(docs_df, QualityRules(max_languages=1001))
        .where("lang = 'de'")
        .collect()
    )
    assert len(rare_lang_rows) == 5 and all(
        row.kept and row.char_distance < 0.1 for row in rare_lang_rows
    )


def test_jensen_shannon_distance_of_known_distributions(spark):
    pairs = [
        ([0.5, 0.5], [0.5, 0.5]),
        ([1.0, 0.0], [0.0, 1.0]),
        ([1.0, 0.0], [0.5, 0.5]),
    ]
    distances = (
        spark.range(1)
        .select(*[jensen_shannon_distance(F.lit(p), F.lit(q)) for p, q in pairs])
        .first()
    )
    assert list(distances) == pytest.approx([0, 1, np.sqrt(1.5 - 0.75 * np.log2(3))])


def test_filter_decisions_agree_with_held_out_labels(spark, medium_data):
    evaluated_df = evaluate_quality(read_table(spark, medium_data, "documents")).where(
        "n_words >= 10"
    )
    rows = (
        evaluated_df.join(read_table(spark, medium_data, "labels"), "doc_id")
        .select("quality", "kept")
        .collect()
    )
    assert np.mean([row.kept for row in rows if row.quality == 1]) > 0.99
    assert np.mean([row.kept for row in rows if row.quality == 0]) < 0.1
