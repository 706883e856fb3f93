"""Order ingestion: publishing an export, backfilling the order table, and merging messages into it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulstream.feeds import orders
from haulstream.sources.datasets import read_messages, read_subject, read_table
from haulstream.sources.frames import (
    decode_to_latest_schema,
    encode_records,
    drop_tombstones,
    split_dead_letters,
    value_hex,
)
from haulstream.sources.registry import Subject
from haulstream.sources.tables import AppendSink, KeyedTable, UpsertSink
from haulstream.sources.topics import Topic, deduplicate_messages, log_position
from haulstream.sources.workspace import Workspace
from haulstream.staging import cached

# Determines which of two writes to the same order is newer.
SEQUENCE_COLUMN = "written_at"

# Sequencing modes: by log position, or by position in the source files of the single flow that feeds the topic.
BY_LOG, BY_FILE = "log order", "file order"


def order_table(
    spark: SparkSession, path: str, keys: Sequence[str] = orders.KEY_COLUMNS
) -> KeyedTable:
    """Return the order table. Rows store their source or log position, so late messages cannot overwrite newer data."""
    return KeyedTable(spark, path, keys, SEQUENCE_COLUMN)


def publish_orders(
    raw_df: DataFrame, topic: Topic, subject: Subject, label: str
) -> None:
    """Publish export rows with a composite order and customer key. Rows must have a ``source_position``."""
    topic.publish(
        encode_records(
            orders.prepare_orders(raw_df, ["source_position"]), subject.latest
        ),
        label,
    )


def load_orders(
    raw_df: DataFrame, table: UpsertSink, quarantine: AppendSink, label: str
) -> None:
    """Backfill the table with each order's latest valid export row. Any message takes precedence over these rows."""
    quarantine.append(
        orders.get_invalid_rows(raw_df).select("source.*", "reason"), label
    )
    min_sequence = F.array().cast("array<bigint>")
    table.upsert(
        orders.get_latest_orders(raw_df, table.keys).withColumn(
            SEQUENCE_COLUMN, min_sequence
        ),
        label,
    )


def validate_messages(messages: DataFrame, subject: Subject) -> DataFrame:
    """Decode order messages and set ``reason`` on those that fail decoding or validation."""
    decoded = decode_to_latest_schema(drop_tombstones(messages), subject, orders.FIELDS)
    return decoded.withColumn(
        "reason", F.coalesce("reason", orders.first_validation_error())
    )


def upsert_validated(
    validated: DataFrame,
    table: UpsertSink,
    quarantine: AppendSink,
    label: str,
    sequence_by: str = BY_LOG,
) -> None:
    """Upsert the valid rows from :func:`validate_messages` and quarantine those with a ``reason``."""
    table.rank_by(sequence_by)
    records, dead_letters = split_dead_letters(validated)
    quarantine.append(deduplicate_messages(dead_letters), label)
    sequence = {BY_LOG: log_position(), BY_FILE: F.col("source_position")}[
        sequence_by
    ].alias(SEQUENCE_COLUMN)
    table.upsert(orders.cast_orders(records).select(*orders.COLUMNS, sequence), label)


def merge_messages(
    messages: DataFrame,
    subject: Subject,
    table: UpsertSink,
    quarantine: AppendSink,
    label: str,
) -> None:
    """Merge a backlog of messages into the table. The merge is idempotent, even under a different label."""
    with cached(validate_messages(messages, subject)) as validated:
        upsert_validated(validated, table, quarantine, label)


def classify_merge_changes(table: KeyedTable, label: str) -> DataFrame:
    """Return the table with a ``change_kind`` column comparing each order to its state before batch ``label``."""
    row_struct = F.struct(*orders.COLUMNS)
    merged = table.read()
    before = table.read(before=label, like=merged).select(
        *table.keys, row_struct.alias("before")
    )
    kind = (
        F.when(F.isnull("before"), "inserted")
        .when(F.col("before") == row_struct, "unchanged")
        .otherwise("updated")
    )
    return merged.join(before, table.keys, "left").select(
        *orders.COLUMNS, kind.alias("change_kind")
    )


def _load_order_table(workspace: Workspace, data_dir: str) -> KeyedTable:
    table = order_table(workspace.spark, workspace.path("orders"))
    load_orders(
        read_table(workspace.spark, data_dir, "orders_raw"),
        table,
        workspace.table("rejects"),
        "export",
    )
    return table


def run_orders_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the order export and return the topic's messages."""
    topic = Workspace.new(spark, "orders-publish").topic(orders.TOPIC)
    raw_df = read_table(spark, data_dir, "orders_raw").withColumn(
        "source_position", F.array("row_id")
    )
    publish_orders(raw_df, topic, read_subject(spark, data_dir, orders.TOPIC), "export")
    row_id = F.col("source_position")[0].alias("row_id")
    return topic.read().select(
        row_id, "msg_key", "msg_partition", "msg_offset", value_hex()
    )


def run_orders_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an order table from the export and read it back."""
    return _load_order_table(Workspace.new(spark, "orders-load"), data_dir).read()


def run_orders_merge_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the message backlog into the backfilled table and classify orders as inserted, updated or unchanged."""
    workspace = Workspace.new(spark, "orders-merge")
    table = _load_order_table(workspace, data_dir)
    subject = read_subject(spark, data_dir, orders.TOPIC)
    merge_messages(
        read_messages(spark, data_dir, orders.TOPIC),
        subject,
        table,
        workspace.table("dead-letters"),
        "backlog",
    )
    return classify_merge_changes(table, "backlog")
