"""Training corpus pipeline: filter, deduplicate, decontaminate, redact and tokenize raw documents.

Each stage takes the Spark session, the output of the previous stage, and the data directory. Every stage except the
last preserves its input columns. See each operator's docstring for edge-case handling. All stages accept an empty
DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulstream.llm.bpe import BytePairModel, encode_and_decode
from haulstream.llm.decontamination import drop_contaminated
from haulstream.llm.jaccard_join import drop_near_duplicates
from haulstream.llm.pii import redact_pii
from haulstream.llm.quality import filter_by_quality
from haulstream.llm.storage import stage
from haulstream.sources.datasets import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, too short, repetitive or atypical for its language."""
    return filter_by_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate cluster (word 5-gram Jaccard threshold of 0.8)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table. Rows with null text are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII and recompute ``n_chars`` if present. No rows are dropped, and null text stays null."""
    redacted = redact_pii(docs)
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, BPE ``token_ids``, ``n_tokens`` and a round-trip flag. Null text is treated as empty."""
    decoded = encode_and_decode(docs.select("doc_id", "text"), BytePairModel())
    round_trips = F.col("decoded") == F.coalesce("text", F.lit(""))
    n_tokens = F.size("token_ids").cast("long")
    return decoded.select(
        "doc_id",
        "token_ids",
        n_tokens.alias("n_tokens"),
        round_trips.alias("round_trips"),
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("pii", redact),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs
