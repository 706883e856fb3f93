"""Helpers for building small test corpora. All text, addresses, numbers and keys in these tests are synthetic."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

_LANGUAGES = {
    "en": ("the of and to in a is that it for", "th ing er sh ly wh ed ou ck ight"),
    "de": (
        "der die und in den von zu das mit sich",
        "sch ung keit ein ä tz pf ü ge lich",
    ),
    "fr": ("de la le et les des en un du une", "eau é ment oi que è ille aux on ç"),
}
# Names that the operators use for temporary columns.
INTERNAL_COLUMN_NAMES = (
    "row",
    "id",
    "variant",
    "salt",
    "load",
    "spans",
    "data",
    "count",
    "label",
    "declared",
    "cut",
    "a.b",
)


def prose(seed, words=120, lang="en"):
    """Generate deterministic sentences of stop words and pseudo-words."""
    rng = random.Random(f"{seed}{lang}")
    stop_words, syllables = (entry.split() for entry in _LANGUAGES[lang])
    tokens = [
        (
            rng.choice(stop_words)
            if rng.random() < 0.35
            else "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        )
        for _ in range(words)
    ]
    return " ".join(
        " ".join(tokens[start : start + 10]).capitalize() + "."
        for start in range(0, words, 10)
    )


def replace_random_words(text, num_edits, seed=0):
    """Replace ``num_edits`` randomly chosen words with random strings."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = "".join(rng.choices("qxzjv", k=7))
    return " ".join(words)


def make_edge_case_rows(first_id=9000):
    """Return rows covering null and blank texts, null and duplicate IDs, a duplicate row and unusual Unicode."""
    return [
        (first_id, None),
        (first_id + 1, ""),
        (first_id + 2, " \n\t "),
        (None, prose("no id")),
        (None, None),
        (first_id + 3, prose("one")),
        (first_id + 3, prose("other")),
        *[(first_id + 4, prose("twice"))] * 2,
        (first_id + 5, "😀 Ünï code \x00 İ ß\r\n  end"),
    ]


def table(spark, rows, lang="en"):
    """Build a DataFrame from ``(doc_id, text[, lang])`` tuples, adding columns that collide with internal names."""
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
        "lang": pa.array(
            [row[2] if len(row) > 2 else lang for row in rows], pa.string()
        ),
    }
    docs = spark.createDataFrame(pa.table(columns)).repartition(2, "doc_id")
    return docs.select(
        "*", *[F.lit("mine").alias(name) for name in INTERNAL_COLUMN_NAMES]
    )


def preserves_input_columns(rows):
    """Return whether the colliding columns added by :func:`table` are unchanged."""
    return all(row[name] == "mine" for row in rows for name in INTERNAL_COLUMN_NAMES)


def as_triples(spans):
    return [(span.kind, span.start, span.end) for span in spans]
