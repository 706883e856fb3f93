"""A repriced replica of the catalogue, seeded from a snapshot and kept in sync through the product topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from haulstream.feeds.products import (
    FIELDS,
    TOPIC,
    validate_products,
    reprice_products,
    parse_product_records,
)
from haulstream.functions.cells import parse_timestamp
from haulstream.operators.keyed import latest_per_key
from haulstream.plans.products.capture import (
    TIME_COLUMN,
    publish_poll,
    read_daily_snapshots,
)
from haulstream.sources.datasets import read_messages, read_subject
from haulstream.sources.frames import decode_to_latest_schema, split_dead_letters
from haulstream.sources.polling import Poll, Poller, PollSource
from haulstream.sources.registry import Subject
from haulstream.sources.tables import AppendSink, KeyedTable
from haulstream.sources.topics import Topic, log_position
from haulstream.sources.workspace import Workspace
from haulstream.streaming.subscription import Subscription


def sync_replica(
    source: PollSource,
    topic: Topic,
    replica: KeyedTable,
    subject: Subject,
    state_dir: str,
    start: str = "latest",
) -> None:
    """Poll the product table, publish its changes, and apply them to a table keyed by ``product_id``.

    The first poll is the initial snapshot and is written directly to the replica. The consumer's starting offsets
    are pinned before the snapshot, so no later change is missed. Like every flow, this is safe to stop and rerun.
    """
    workspace = Workspace(topic.spark, state_dir)
    subscription = Subscription(topic, subject, workspace.path("consumer"), start)
    subscription.fix_start()

    def handle_poll(poll: Poll) -> None:
        if poll.number:
            publish_poll(poll, topic, subject, workspace.table("rejects"))
            return
        valid, rejected = validate_products(poll.rows.select(*FIELDS))
        workspace.table("rejects").append(rejected, poll.label)
        initial_metadata = {
            "_logged": F.array().cast("array<bigint>"),
            "change_count": F.lit(0).cast("long"),
        }
        replica.replace(
            reprice_products(valid).withColumns(initial_metadata), poll.label
        )

    Poller(workspace.spark, workspace.path("producer"), TIME_COLUMN).catch_up(
        source, handle_poll
    )
    apply_changes(subscription, replica, workspace.table("dead-letters"))


def apply_changes(
    subscription: Subscription, replica: KeyedTable, quarantine: AppendSink
) -> StreamingQuery:
    """Reprice and upsert each product's latest record by log position, and update its change count."""

    def write_batch(batch: DataFrame, label: str) -> None:
        records, dead_letters = split_dead_letters(batch)
        quarantine.append(dead_letters, label)
        metadata_columns = log_position().alias("_logged"), F.lit(1).cast("long").alias(
            "change_count"
        )
        changes = reprice_products(parse_product_records(records)).select(
            *FIELDS, *metadata_columns
        )
        combined = changes.unionByName(
            replica.read(
                matching=changes.select("product_id"), before=label, like=changes
            )
        )
        versions = combined.withColumnRenamed("change_count", "changes")
        latest = latest_per_key(
            versions, ["product_id"], ["_logged"], change_count=F.sum("changes")
        )
        replica.upsert(latest.drop("changes"), label)

    decoded = decode_to_latest_schema(
        subscription.messages(), subscription.subject, FIELDS
    )
    timestamp_error = F.when(
        parse_timestamp(F.col(TIME_COLUMN)).isNull(), f"bad_time:{TIME_COLUMN}"
    )
    return subscription.run(
        decoded.withColumn("reason", F.coalesce("reason", timestamp_error)),
        subscription.once_each(write_batch),
    )


def run_product_replica_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a repriced replica of the catalogue and sync it from the latest offsets of a non-empty topic."""
    workspace = Workspace.new(spark, "replica")
    topic = workspace.topic(TOPIC)
    subject = read_subject(spark, data_dir, TOPIC)
    topic.append(read_messages(spark, data_dir, TOPIC), "earlier")
    replica = workspace.keyed_table("replica", ["product_id"])
    sync_replica(
        read_daily_snapshots(spark, data_dir),
        topic,
        replica,
        subject,
        workspace.path("state"),
    )
    return workspace.read("replica")
