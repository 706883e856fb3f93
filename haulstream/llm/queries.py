"""Jobs that run each operator on a data directory with production parameters.

Each job returns audit output (counts, offsets and digests), so two runs can be compared without transferring the texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulstream.llm import (
    bpe,
    decontamination,
    jaccard_join,
    language,
    pii,
    quality,
    secret_scan,
    sentence_dedup,
    suffix_dedup,
    warc,
)
from haulstream.llm.spans import SpanRule, listed
from haulstream.sources.datasets import read_table
from haulstream.staging import new_path

# Brute-force DuckDB reference queries for two of the jobs. Both assume unique document ids.
NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([words[i:i + 2] FOR i IN range(1, greatest(len(words) - 1, 2))]) AS shingle
    FROM texts
    WHERE len(words) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles
), links AS (
    SELECT a.doc_id AS source, b.doc_id AS target
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, target FROM reached JOIN links ON source = other
)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE doc_id = reached.doc_id) AS n_shingles, min(other) AS component_id
FROM reached
GROUP BY doc_id
"""
BENCHMARK_LEAKS_SQL = r"""
WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), shingles AS (
    SELECT DISTINCT doc_id, item_id, unnest([words[i:i + 4] FOR i IN range(1, len(words) - 3)]) AS shingle FROM texts
), items AS (
    SELECT item_id, shingle, count(*) OVER (PARTITION BY item_id) AS size FROM shingles WHERE item_id IS NOT NULL
), phrases AS (
    SELECT doc_id, item_id, len(words) AS n_words, regexp_replace(regexp_replace(
        ' ' || array_to_string(words, ' ') || ' ',
        '[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]', ' \0 ', 'g'), '  +', ' ', 'g') AS phrase
    FROM texts
)
SELECT doc_id, items.item_id, count(*) AS n_shared, size AS n_item_shingles, count(*) / size AS containment
FROM shingles JOIN items USING (shingle)
WHERE doc_id IS NOT NULL
GROUP BY doc_id, items.item_id, size
HAVING 10 * count(*) >= 8 * size
UNION ALL
SELECT document.doc_id, item.item_id, 1, 1, 1
FROM phrases document JOIN phrases item ON contains(document.phrase, item.phrase)
WHERE document.doc_id IS NOT NULL AND item.item_id IS NOT NULL AND item.n_words BETWEEN 1 AND 4
"""


def run_warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, then list the archived records."""
    path = new_path(spark, "archives")
    warc.archive_pages(read_table(spark, data_dir, "pages"), path)
    records_df = warc.read_archived_pages(spark, path, with_payloads=False)
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def run_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning digests of the token ids and the decoded text."""
    model = bpe.BytePairModel()
    encoded_df = bpe.encode_texts(
        _read_documents(spark, data_dir).select("doc_id", "text"), model
    )
    return bpe.decode_tokens(encoded_df, model).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.arrow_udf(_hash_token_ids, "string")("token_ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def run_pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII spans in every document."""
    return _audit_spans(
        pii.find_pii(_read_documents(spark, data_dir)), F.col("pii_spans"), pii.RULES
    )


def run_suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 400-byte substrings from every document and return a digest of the remaining bytes."""
    deduped_df = suffix_dedup.remove_repeated_bytes(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return deduped_df.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def run_secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect keys and passwords in every document."""
    return _audit_spans(
        secret_scan.scan_secrets(_read_documents(spark, data_dir)),
        F.col("secret_spans"),
        secret_scan.RULES,
    )


def run_page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every page, with a text model fitted on the documents."""
    model = language.fit_text_model(_read_documents(spark, data_dir))
    return language.identify_languages(read_table(spark, data_dir, "pages"), model)


def run_sentence_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove sentence spans that occur earlier in the corpus from every document."""
    return sentence_dedup.remove_repeated_sentences(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )


def run_near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    config = jaccard_join.JaccardJoinConfig(shingle_words=3, threshold=0.9)
    return jaccard_join.find_near_duplicate_groups(
        _read_documents(spark, data_dir), config
    )


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document on count heuristics and its distance from its language's reference profile."""
    evaluated_df = quality.evaluate_quality(_read_documents(spark, data_dir))
    return evaluated_df.select(
        "doc_id",
        *quality.BASE_COUNTS,
        "base_failed",
        "kept",
        "char_distance",
        "word_distance",
    )


def run_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every benchmark item that a document contains."""
    return decontamination.find_leaks(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _hash_token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        id_arrays = (ids.values.to_numpy().astype("<u4") for ids in batch)
        yield pa.array(
            [hashlib.sha256(ids).hexdigest() for ids in id_arrays], pa.string()
        )


def _audit_spans(
    docs: DataFrame, spans: Column, rules: Sequence[SpanRule]
) -> DataFrame:
    """Return a span count for each of ``rules``, a digest of those rules' spans, and all spans as a string."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    return docs.select(
        "doc_id",
        *[
            F.size(filter_by_kind(rule.kind)).cast("long").alias(f"n_{rule.kind}")
            for rule in rules
        ],
        F.sha2(listed(filter_by_kind(*[rule.kind for rule in rules])), 256).alias(
            "base_sha256"
        ),
        listed(spans).alias("spans"),
    )
