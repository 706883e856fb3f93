"""Sentence-level deduplication of passages that occur earlier in the corpus.

Each span of a few consecutive sentences is hashed. An aggregation finds the first document containing each duplicate
span, a join flags it in the other documents, and a final pass removes its sentences. Texts are shuffled only once, by
document key.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from haulstream.llm.joins import salted_join
from haulstream.llm.rows import (
    KEY_COLUMNS,
    keyed,
    apply_text_udf,
    row_text,
    unpack_rows,
    limit_arrow_batch_size,
)
from haulstream.llm.storage import stage

# A sentence ends at a line break or terminal punctuation, and includes any trailing whitespace.
_SENTENCE_END_PATTERN = re.compile(
    r"""[.!?…。！？\n](?:(?<=[。！？\n])\s*+|["')\]»”’]*+\s++)"""
)


@dataclass(frozen=True)
class SentenceDedupConfig:
    """Span size settings for sentence deduplication."""

    sentences: int = 3
    # Spans with fewer sentences also qualify if they have at least this many words.
    min_words: int = 25

    def of(self, text: str) -> tuple[list[str], list[int], list[tuple[int, int, int]]]:
        """Return the sentences of ``text``, their word offsets, and ``(hash, start, end)`` spans sorted by start."""
        content_start = len(text) - len(text.lstrip())
        boundaries = sorted(
            {
                0,
                *(
                    match.end()
                    for match in _SENTENCE_END_PATTERN.finditer(text, content_start)
                ),
                len(text),
            }
        )
        sentences = [text[start:end] for start, end in pairwise(boundaries)]
        tokenized = [sentence.lower().split() for sentence in sentences]
        normalized = [" ".join(words).encode() for words in tokenized]
        word_offsets = list(accumulate(map(_word_count, tokenized), initial=0))
        spans = [
            (xxh3_64_intdigest(b"\n".join(normalized[start:end])) - 2**63, start, end)
            for start in range(len(sentences))
            for end in range(start + 1, min(start + self.sentences, len(sentences)) + 1)
            if end - start == self.sentences
            or word_offsets[end] - word_offsets[start] >= self.min_words
        ]
        return sentences, word_offsets, spans


def remove_repeated_sentences(
    docs: DataFrame, config: SentenceDedupConfig = SentenceDedupConfig()
) -> DataFrame:
    """Remove duplicate spans from ``text`` and add ``n_sentences``, ``n_removed_sentences`` and ``n_removed_chars``.

    Sentences are normalized for case and whitespace, and spans are compared by a 64-bit hash. The earliest occurrence
    in the document with the smallest id is kept; all later ones are removed, including those in the same document.
    Null ids sort last, ties are broken by a hash of the text, and rows with the same id and text count as one
    document. Null text stays null and has no sentences. Rows are never dropped, even if all their text is removed.
    """

    def hash_spans(data: bytes) -> np.ndarray:
        return np.fromiter(
            {
                span_hash
                for span_hash, _, _ in config.of(data.decode(errors="replace"))[2]
            },
            np.int64,
        )

    def deduplicate_text(data: bytes, duplicate_hashes: list[int] | None) -> dict:
        return _remove_duplicate_spans(
            data.decode(errors="replace"), set(duplicate_hashes or ()), config
        )

    limit_arrow_batch_size(docs.sparkSession)
    keyed_df = keyed(docs)
    hashed_df = stage(
        keyed_df.select(
            *KEY_COLUMNS,
            apply_text_udf(hash_spans, "array<long>", row_text()).alias("spans"),
        )
    )
    occurrences_df = hashed_df.select(*KEY_COLUMNS, F.explode("spans").alias("span"))
    first_seen_df = occurrences_df.groupBy("span").agg(
        F.count("*").alias("load"), F.min(F.struct(*KEY_COLUMNS)).alias("first")
    )
    duplicates_df = salted_join(
        occurrences_df, stage(first_seen_df.where("load > 1")), ["span"], KEY_COLUMNS
    ).where(F.struct(*KEY_COLUMNS) != F.col("first"))
    duplicate_hashes_df = stage(
        duplicates_df.groupBy(*KEY_COLUMNS).agg(F.collect_set("span").alias("taken"))
    )

    count_columns = ("n_sentences", "n_removed_sentences", "n_removed_chars")
    result = apply_text_udf(
        deduplicate_text,
        f"text string, {', '.join(f'{name} long' for name in count_columns)}",
        row_text(),
        F.col("taken"),
    )
    deduped_df = keyed_df.join(
        duplicate_hashes_df.hint("merge"), KEY_COLUMNS, "left"
    ).select("row", result.alias("cut"))
    text = F.when(F.col("row.text").isNotNull(), F.col("cut.text"))
    return unpack_rows(
        deduped_df, text=text, **{name: F.col("cut")[name] for name in count_columns}
    )


def _word_count(words: list[str]) -> int:
    """Count words. Full-width terminal punctuation implies an unspaced script, where two characters count as a word."""
    return (
        max(len(words), sum(map(len, words)) // 2)
        if words and words[-1][-1] in "。！？"
        else len(words)
    )


def _remove_duplicate_spans(
    text: str, duplicate_hashes: set[int], config: SentenceDedupConfig
) -> dict:
    sentences, _, spans = config.of(text)
    duplicate_mask = [False] * len(sentences)
    # If a span overlaps its own first occurrence, the first occurrence must stay intact.
    first_end_by_hash: dict[int, int] = dict.fromkeys(duplicate_hashes, 0)
    for span_hash, start, end in spans:
        for i in range(max(start, first_end_by_hash.setdefault(span_hash, end)), end):
            duplicate_mask[i] = True
    kept_sentences = [
        sentence
        for sentence, is_duplicate in zip(sentences, duplicate_mask)
        if not is_duplicate
    ]
    deduped_text = "".join(kept_sentences)
    return {
        "text": deduped_text,
        "n_sentences": len(sentences),
        "n_removed_sentences": len(sentences) - len(kept_sentences),
        "n_removed_chars": len(text) - len(deduped_text),
    }
