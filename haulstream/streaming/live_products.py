"""Streaming jobs on the product topic: deduplication of records resent after a producer restart, and price alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from haulstream.feeds.products import FIELDS, TOPIC, parse_product_records
from haulstream.functions.numbers import percentage, wire_price
from haulstream.operators.ordered import with_window_measures, previous_row
from haulstream.sources.tables import AppendTable, KeyedTable
from haulstream.sources.topics import log_position
from haulstream.sources.workspace import Workspace
from haulstream.staging import cached
from haulstream.streaming.dedup import deduplicate_stream
from haulstream.streaming.subscription import Subscription, subscribe


def pass_new_records(subscription: Subscription, path: str) -> StreamingQuery:
    """Append each distinct product record once, regardless of the arrival times or offsets of its duplicates."""
    output = AppendTable(subscription.spark, path)
    records = (
        subscription.records(*FIELDS)
        .select(*FIELDS)
        .withColumn("price", wire_price(F.col("price")))
    )
    return subscription.run(deduplicate_stream(records), output.append, "update")


def price_jumps(versions: DataFrame, min_change: float = 0.5) -> DataFrame:
    """Return versions whose relative price change from a positive previous price is at least ``min_change``."""
    with_previous = with_window_measures(
        versions, ["product_id"], ["last_updated"], previous=previous_row("price")
    )
    old, new = F.col("previous.price"), F.col("price")
    is_jump = (
        (old > 0)
        & ~F.isnan(new - old)
        & ((new >= old * (1 + min_change)) | (new <= old * (1 - min_change)))
    )
    return with_previous.where(is_jump).select(
        "product_id",
        F.col("last_updated").alias("changed_at"),
        old.alias("old_price"),
        new.alias("new_price"),
        percentage(new - old, old).alias("change_pct"),
    )


def alert_price_jumps(
    subscription: Subscription, path: str, min_change: float = 0.5
) -> StreamingQuery:
    """Maintain a table of :func:`price_jumps` keyed by ``product_id`` and ``changed_at``.

    A late version can fall between two existing ones, so each batch reprocesses the history of the affected products
    and inserts, updates or retracts their alerts.
    """
    alerts = KeyedTable(subscription.spark, path, ["product_id", "changed_at"])
    versions = subscription.state.keyed_table(
        "versions", ["product_id", "last_updated"], sequence="written_at"
    )

    def write_batch(batch: DataFrame, label: str) -> None:
        versions.upsert(batch, label)
        affected_keys = batch.select("product_id")
        with cached(versions.read(matching=affected_keys)) as history:
            jumps = price_jumps(history, min_change)
            alerts.reconcile(
                alerts.read(matching=affected_keys, before=label, like=jumps),
                jumps,
                label,
            )

    fields = ("product_id", "last_updated", "price")
    prices = parse_product_records(subscription.records(*fields)).select(
        *fields, log_position().alias("written_at")
    )
    return subscription.run(prices, write_batch)


def run_stream_product_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the product stream, emitting each version once even if producers resend it."""
    workspace = Workspace.new(spark, "product-dedup")
    pass_new_records(subscribe(workspace, data_dir, TOPIC), workspace.path("records"))
    return workspace.read("records")


def run_stream_price_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when a price rises or falls by at least 50% between consecutive versions."""
    workspace = Workspace.new(spark, "price-jumps")
    alert_price_jumps(subscribe(workspace, data_dir, TOPIC), workspace.path("alerts"))
    return workspace.read("alerts")
