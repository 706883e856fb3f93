"""Topic archival to typed tables, migration to the latest schema, and dead-letter collection."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulstream.feeds import trips
from haulstream.sources.datasets import MESSAGE_TABLES, read_messages, read_subject
from haulstream.sources.frames import (
    decode_to_latest_schema,
    decode_records,
    encode_frame,
    split_dead_letters,
    value_hex,
)
from haulstream.sources.registry import Subject
from haulstream.sources.tables import AppendSink
from haulstream.sources.topics import MESSAGE_ID, deduplicate_messages
from haulstream.sources.workspace import Workspace
from haulstream.staging import cached

_MESSAGE_METADATA_COLUMNS = (*MESSAGE_ID, "msg_time", "msg_key")


def archive_messages(
    messages: DataFrame, subject: Subject, fields: Sequence[str]
) -> DataFrame:
    """Deduplicate and decode valid messages into ``fields``, using the latest schema's types without cleaning."""
    records = decode_records(deduplicate_messages(messages), subject, fields)
    return records.select(
        "msg_partition", "msg_offset", "msg_time", "msg_key", "schema_id", *fields
    )


def dead_letters(messages: DataFrame, subject: Subject) -> DataFrame:
    """Return deduplicated undecodable messages with their failure reason and payload. Only these rows are shuffled."""
    decoded = decode_to_latest_schema(messages, subject, subject.latest.names[:1])
    return deduplicate_messages(split_dead_letters(decoded).rejected)


def schema_version_usage(messages: DataFrame, subject: Subject) -> DataFrame:
    """Report the decodable message count and first and last use per schema version, to identify versions to retire."""
    decoded = decode_records(messages, subject, subject.latest.names[:1]).select(
        *MESSAGE_ID, "schema_id", "msg_time"
    )
    by_version = decoded.distinct().groupBy("topic", "schema_id")
    return by_version.agg(
        (F.col("schema_id") == subject.latest.id).alias("is_latest"),
        F.count("*").alias("message_count"),
        F.min("msg_time").alias("first_used"),
        F.max("msg_time").alias("last_used"),
    )


def migrate_messages(
    messages: DataFrame,
    subject: Subject,
    target: AppendSink,
    quarantine: AppendSink,
    batch_label: str,
) -> None:
    """Re-encode a topic with its latest schema, preserving offsets and tombstones.

    The target can be read as a file topic. Undecodable messages are quarantined, as are ``incompatible`` messages,
    which lack a field required by the latest schema.
    """
    decoded = decode_to_latest_schema(deduplicate_messages(messages), subject)
    is_decodable = F.isnotnull("msg_value") & F.isnull("reason")
    reencoded = decoded.withColumn(
        "frame", F.when(is_decodable, encode_frame(subject.latest, decoded.columns))
    )
    validated = reencoded.withColumns(
        {
            "reason": F.when(
                is_decodable & F.isnull("frame"), "incompatible"
            ).otherwise(F.col("reason")),
            "msg_value": F.coalesce("frame", "msg_value"),
        }
    )
    with cached(validated.select(*messages.columns, "schema_id", "reason")) as results:
        quarantine.append(split_dead_letters(results).rejected, batch_label)
        migrated = results.where(F.isnull("reason")).drop("reason")
        target.append(
            migrated.withColumnRenamed("schema_id", "old_schema_id"), batch_label
        )


def _union_topic_results(
    spark: SparkSession, data_dir: str, job: Callable[[DataFrame, Subject], DataFrame]
) -> DataFrame:
    inputs = [
        (read_messages(spark, data_dir, topic), read_subject(spark, data_dir, topic))
        for topic in MESSAGE_TABLES
    ]
    return reduce(
        DataFrame.unionByName, [job(messages, subject) for messages, subject in inputs]
    )


def run_trip_messages_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the trip topic as a typed table, with all schema versions aligned to the latest."""
    archive = Workspace.new(spark, "trip-archive").table("trips")
    messages = read_messages(spark, data_dir, trips.TOPIC)
    subject = read_subject(spark, data_dir, trips.TOPIC)
    archive.append(archive_messages(messages, subject, trips.FIELDS), trips.TOPIC)
    return archive.read()


def run_message_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the undecodable messages of all topics in a dead-letter table."""
    table = Workspace.new(spark, "dead-letters").table("messages")
    table.append(_union_topic_results(spark, data_dir, dead_letters), "all-topics")
    return table.read().select(
        *_MESSAGE_METADATA_COLUMNS, "reason", "schema_id", value_hex()
    )


def run_schema_version_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the schema versions used by each topic's producers and when each was last used."""
    return _union_topic_results(spark, data_dir, schema_version_usage)


def run_messages_migrate_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate all topics to their latest schemas so that old versions can be retired."""
    workspace = Workspace.new(spark, "migration")
    targets = {topic: workspace.table(topic) for topic in MESSAGE_TABLES}
    for topic, target in targets.items():
        messages = read_messages(spark, data_dir, topic)
        subject = read_subject(spark, data_dir, topic)
        migrate_messages(
            messages, subject, target, workspace.table("dead-letters"), topic
        )
    migrated = reduce(
        DataFrame.unionByName, [target.read() for target in targets.values()]
    )
    return migrated.select(*_MESSAGE_METADATA_COLUMNS, "old_schema_id", value_hex())
