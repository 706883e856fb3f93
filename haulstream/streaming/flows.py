"""The three source-to-sink pipelines. Each run is incremental and can be safely stopped and rerun at any point.

``state`` is the pipeline's dedicated directory. It holds the producer and consumer checkpoints, rejected source
records (``rejects``) and rejected messages (``dead-letters``).
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from haulstream.feeds import orders, products, trips
from haulstream.operators.cleaning import split_rejects
from haulstream.plans.orders.ingest import BY_FILE, order_table, publish_orders
from haulstream.plans.products.capture import (
    TIME_COLUMN,
    publish_changes,
    read_daily_snapshots,
)
from haulstream.plans.trips.ingest import publish_trips, scan_trip_files
from haulstream.sources import csv_files
from haulstream.sources.datasets import read_subject, read_table
from haulstream.sources.files import stream_files
from haulstream.sources.polling import Poller, PollSource
from haulstream.sources.registry import Subject
from haulstream.sources.tables import AppendSink, UpsertSink
from haulstream.sources.topics import Topic
from haulstream.sources.workspace import Workspace
from haulstream.staging import cached
from haulstream.streaming.consumers import (
    consume_orders,
    consume_products,
    consume_trips,
    product_log,
)
from haulstream.streaming.subscription import Subscription, start_stream

# Maps CSV header names to field names, for exports that use different column names.
Headers = Mapping[str, str] | None

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")


def process_new_files(
    spark: SparkSession,
    folder: str,
    checkpoint: str,
    handler: Callable[[list[str], str], None],
) -> None:
    """Call ``handler(paths, label)`` on bounded batches of files not yet recorded in the checkpoint."""

    def process_batch(batch: DataFrame, label: str) -> None:
        paths = [_GLOB_CHARACTER.sub(r"\\\g<0>", row.path) for row in batch.collect()]
        if paths:
            handler(paths, label)

    with csv_files.limit_listing_parallelism(spark), csv_files.pack_small_files(spark):
        start_stream(
            stream_files(spark, folder, "binaryFile", _BINARY_FILE_SCHEMA).select(
                "path"
            ),
            process_batch,
            checkpoint,
        )


def trip_flow(
    source: str,
    topic: Topic,
    store: AppendSink,
    subject: Subject,
    state: str,
    headers: Headers = None,
) -> None:
    """Ingest trip CSV files from the ``source`` directory: clean, publish, consume, enrich and append to the store."""
    workspace = Workspace(topic.spark, state)

    def publish_files(paths: list[str], label: str) -> None:
        layout_error = csv_files.layout_error_reason(subject.latest.required)
        with cached(scan_trip_files(workspace.spark, paths, headers)) as records:
            publish_trips(
                records, topic, subject, workspace.table("rejects"), label, layout_error
            )

    process_new_files(
        workspace.spark, source, workspace.path("producer"), publish_files
    )
    consume_trips(
        Subscription(topic, subject, workspace.path("consumer")),
        store,
        workspace.table("dead-letters"),
    )


def order_flow(
    source: str,
    topic: Topic,
    table: UpsertSink,
    subject: Subject,
    state: str,
    headers: Headers = None,
) -> None:
    """Ingest order CSV files from the ``source`` directory: publish, consume, cast, enrich and upsert into the table.

    Differently formatted variants of one id can land in different partitions, so upserts use file order, not log order.
    The topic and the table must therefore be exclusive to this pipeline.
    """
    table.rank_by(BY_FILE)
    workspace = Workspace(topic.spark, state)

    def publish_files(paths: list[str], label: str) -> None:
        with cached(
            csv_files.scan_csv(workspace.spark, paths, orders.FIELDS, headers)
        ) as records:
            accepted, rejected = split_rejects(
                records, csv_files.layout_error_reason(orders.FIELDS)
            )
            workspace.table("rejects").append(rejected, label)
            publish_orders(accepted, topic, subject, label)

    process_new_files(
        workspace.spark, source, workspace.path("producer"), publish_files
    )
    consume_orders(
        Subscription(topic, subject, workspace.path("consumer")),
        table,
        workspace.table("dead-letters"),
        BY_FILE,
    )


def product_flow(
    source: PollSource,
    topic: Topic,
    log: AppendSink,
    subject: Subject,
    state: str,
    start: str = "earliest",
) -> None:
    """Ingest the product table ``source``: poll, publish the changes, consume, reprice and append to the log.

    When ``start`` is ``latest``, the consumer skips messages published before the pipeline's first run.
    """
    workspace = Workspace(topic.spark, state)
    subscription = Subscription(topic, subject, workspace.path("consumer"), start)
    subscription.fix_start()
    poller = Poller(workspace.spark, workspace.path("producer"), TIME_COLUMN)
    publish_changes(source, poller, topic, subject, workspace.table("rejects"))
    consume_products(subscription, log, workspace.table("dead-letters"))


def run_trips_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full trip pipeline, from CSV files to the trip store."""
    workspace = Workspace.new(spark, "trip-flow")
    csv_files.unpack_files(
        read_table(spark, data_dir, "trip_files"), workspace.path("inbox")
    )
    store = workspace.table("trips")
    subject = read_subject(spark, data_dir, trips.TOPIC)
    trip_flow(
        workspace.path("inbox"),
        workspace.topic(trips.TOPIC),
        store,
        subject,
        workspace.path("state"),
    )
    return store.read().select(*trips.COLUMNS)


def run_orders_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full order pipeline, from CSV files to the order table."""
    workspace = Workspace.new(spark, "order-flow")
    csv_files.unpack_files(
        read_table(spark, data_dir, "order_files"), workspace.path("inbox")
    )
    table = order_table(spark, workspace.path("orders"))
    subject = read_subject(spark, data_dir, orders.TOPIC)
    order_flow(
        workspace.path("inbox"),
        workspace.topic(orders.TOPIC),
        table,
        subject,
        workspace.path("state"),
    )
    return table.read()


def run_products_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full product pipeline, from daily polls of the table to the JSON Lines log."""
    workspace = Workspace.new(spark, "product-flow")
    log = product_log(spark, workspace.path("log"))
    subject = read_subject(spark, data_dir, products.TOPIC)
    product_flow(
        read_daily_snapshots(spark, data_dir),
        workspace.topic(products.TOPIC),
        log,
        subject,
        workspace.path("state"),
    )
    return log.read().toDF(*products.FIELDS)
