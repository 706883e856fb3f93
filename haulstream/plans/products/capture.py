"""Change data capture (CDC) for the product table by polling on ``last_updated``.

A ``source`` is either the live table, which is polled once per call, or a list of snapshots, one per poll.
Snapshots are used to backfill a topic from a change log.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulstream.feeds import products
from haulstream.functions.times import epoch_micros, time_literal
from haulstream.operators.cleaning import first_null_column
from haulstream.operators.keyed import latest_per_key
from haulstream.operators.lookup import lookup_join
from haulstream.operators.ordered import max_before, with_window_measures
from haulstream.plans.products.catalogue import daily_snapshots
from haulstream.sources.datasets import read_subject, read_table
from haulstream.sources.frames import encode_records, value_hex
from haulstream.sources.polling import (
    Poll,
    Poller,
    PollSource,
    date_column_name,
    order_changes,
)
from haulstream.sources.registry import Subject
from haulstream.sources.tables import AppendSink, AppendTable
from haulstream.sources.topics import Topic
from haulstream.sources.workspace import Workspace
from haulstream.staging import materialize

TIME_COLUMN = "last_updated"


def snapshot_products(
    source: PollSource, poller: Poller, snapshot: AppendSink, quarantine: AppendSink
) -> None:
    """Write polled rows in the message schema. A new poller reads the full table and stores the initial watermark."""

    def write_batch(poll: Poll) -> None:
        records, incomplete = products.prepare_products(poll.rows)
        quarantine.append(incomplete, poll.label)
        snapshot.append(
            records.select("product_id", "msg_key", *products.FIELDS[1:]), poll.label
        )

    poller.catch_up(source, write_batch)


def extract_changes(source: PollSource, poller: Poller, sink: AppendSink) -> None:
    """Write the rows changed since the stored watermark, numbered oldest first, then advance the watermark."""

    def write_batch(poll: Poll) -> None:
        numbered = order_changes(poll.rows, [TIME_COLUMN, "product_id"], poll.row_count)
        sink.append(
            numbered.withColumn("new_mark", time_literal(poll.new_mark)), poll.label
        )

    poller.catch_up(source, write_batch)


def publish_poll(
    poll: Poll, topic: Topic, subject: Subject, quarantine: AppendSink
) -> None:
    """Publish changed products keyed by id, oldest first in each partition. Rows with a null are quarantined."""
    records, incomplete = products.prepare_products(poll.rows)
    quarantine.append(incomplete, poll.label)
    changed_at = epoch_micros(F.col(TIME_COLUMN).cast("timestamp_ntz"))
    with_position = records.withColumn(
        "source_position", F.array(F.lit(poll.number), changed_at, "product_id")
    )
    topic.publish(
        encode_records(with_position, subject.latest), poll.label, poll.row_count
    )


def publish_changes(
    source: PollSource,
    poller: Poller,
    topic: Topic,
    subject: Subject,
    quarantine: AppendSink,
) -> None:
    """Call :func:`publish_poll` for each pending poll."""
    poller.catch_up(source, lambda poll: publish_poll(poll, topic, subject, quarantine))


def publish_with_lookback(
    source: PollSource, poller: Poller, sent_table: AppendTable
) -> None:
    """Publish each product version once, deduplicating rows that are re-read in the lookback window.

    A row is flagged ``recovered`` if it was committed so late that polling strictly after the watermark would miss it.
    """
    version_keys = ["product_id", *products.UPDATED_COLUMNS]

    def write_batch(poll: Poll) -> None:
        unsent = products.validate_products(poll.rows).accepted
        if sent_table.exists():
            unsent = unsent.join(
                poller.unread(sent_table.read(), poll.mark), version_keys, "left_anti"
            )
        is_recovered = F.coalesce(
            F.col(TIME_COLUMN) <= time_literal(poll.mark), F.lit(False)
        )
        poll_no = F.lit(poll.number).alias("poll_no")
        day = F.col(TIME_COLUMN).cast("date").alias(date_column_name(TIME_COLUMN))
        sent_table.append(
            unsent.select(poll_no, *version_keys, is_recovered.alias("recovered"), day),
            poll.label,
        )

    poller.catch_up(source, write_batch)


def price_update_outcomes(table: DataFrame, updates: DataFrame) -> DataFrame:
    """Classify each price update by its outcome under daily polling, to show whether a lookback window is needed.

    The ``outcome`` is the first that applies: ``unknown_product``, ``overwritten`` before the poll, ``incomplete``
    (the row has a null), ``behind_mark`` (committed after the watermark reached its timestamp) or ``sent``.
    """
    keys = ["product_id", "commit_date"]
    dated_updates = updates.withColumn(
        "commit_date", F.col("committed_at").cast("date")
    )
    latest_updates = latest_per_key(dated_updates, keys, products.COMMIT_ORDER)
    end_of_day_states = materialize(
        table.drop(*products.UPDATED_COLUMNS).join(latest_updates, "product_id")
    )

    timestamps = end_of_day_states.select("commit_date", TIME_COLUMN).unionByName(
        table.select(TIME_COLUMN), allowMissingColumns=True
    )
    daily_max = timestamps.groupBy("commit_date").agg(
        F.max(TIME_COLUMN).alias("newest")
    )
    watermarks = with_window_measures(
        materialize(daily_max), [], ["commit_date"], mark=max_before(F.col("newest"))
    )

    poll_outcome = (
        F.when(first_null_column(products.FIELDS).isNotNull(), "incomplete")
        .when(F.col(TIME_COLUMN) <= F.col("mark"), "behind_mark")
        .otherwise("sent")
    )
    polled = lookup_join(end_of_day_states, materialize(watermarks), ["commit_date"])
    polled = materialize(
        polled.select(
            *keys, F.col("update_id").alias("last"), poll_outcome.alias("at_poll")
        )
    )
    outcome = (
        F.when(F.isnull("last"), "unknown_product")
        .when(F.col("last") != F.col("update_id"), "overwritten")
        .otherwise(F.col("at_poll"))
    )
    return lookup_join(dated_updates, polled, keys, "left").select(
        "update_id", *keys, outcome.alias("outcome")
    )


def read_daily_snapshots(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Return snapshots of the product table in ``data_dir``, one per daily poll."""
    return daily_snapshots(
        read_table(spark, data_dir, "products"),
        read_table(spark, data_dir, "price_updates"),
    )


def run_products_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the initial full snapshot of the product table, in the message schema."""
    workspace = Workspace.new(spark, "products-snapshot")
    poller = Poller(spark, workspace.path("poller"), TIME_COLUMN)
    snapshot = workspace.table("snapshot")
    snapshot_products(
        read_table(spark, data_dir, "products"),
        poller,
        snapshot,
        workspace.table("rejects"),
    )
    return snapshot.read()


def run_products_incremental_extract(
    spark: SparkSession, data_dir: str, watermark: datetime = datetime(2024, 10, 1)
) -> DataFrame:
    """Extract the products changed since ``watermark``, oldest first."""
    workspace = Workspace.new(spark, "products-extract")
    poller = Poller(spark, workspace.path("poller"), TIME_COLUMN, first_mark=watermark)
    changes = workspace.table("changes")
    extract_changes(read_table(spark, data_dir, "products"), poller, changes)
    return changes.read()


def run_products_poll_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poll daily snapshots of the product table, publish the changes, and return the messages."""
    workspace = Workspace.new(spark, "products-publish")
    poller = Poller(spark, workspace.path("poller"), TIME_COLUMN)
    topic = workspace.topic(products.TOPIC)
    subject = read_subject(spark, data_dir, products.TOPIC)
    publish_changes(
        read_daily_snapshots(spark, data_dir),
        poller,
        topic,
        subject,
        workspace.table("rejects"),
    )
    poll_no = F.col("source_position")[0].cast("int").alias("poll_no")
    return topic.read().select(
        poll_no,
        F.col("msg_key").cast("long").alias("product_id"),
        "msg_key",
        value_hex(),
    )


def run_products_poll_lookback(
    spark: SparkSession, data_dir: str, lookback: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Poll daily snapshots of the product table with a lookback window to capture late commits."""
    workspace = Workspace.new(spark, "products-lookback")
    poller = Poller(spark, workspace.path("poller"), TIME_COLUMN, lookback)
    sent_table = workspace.table("sent")
    publish_with_lookback(read_daily_snapshots(spark, data_dir), poller, sent_table)
    return sent_table.read().drop(date_column_name(TIME_COLUMN))


def run_price_update_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether daily polling publishes each price update, and the reason if it does not."""
    return price_update_outcomes(
        read_table(spark, data_dir, "products"),
        read_table(spark, data_dir, "price_updates"),
    )
