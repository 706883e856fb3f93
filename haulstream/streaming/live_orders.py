"""Streaming counts and alerts on the order topic. Both use per-order min/max values, so redeliveries have no effect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from haulstream.feeds import orders as feed
from haulstream.functions.times import epoch_micros
from haulstream.sources.tables import KeyedTable
from haulstream.sources.topics import log_position
from haulstream.sources.workspace import Workspace
from haulstream.staging import cached
from haulstream.streaming.subscription import Subscription, subscribe

COUNT_KEYS = ["purchase_date", "order_status"]

# Orders with these statuses will never ship, so they need no follow-up.
CANCELLED_STATUSES = ("canceled", "unavailable")


def read_order_stream(subscription: Subscription) -> DataFrame:
    """Return a stream of valid order messages with typed columns."""
    return feed.enrich_orders(subscription.records(*feed.FIELDS)).accepted


def track_status_counts(subscription: Subscription, path: str) -> StreamingQuery:
    """Maintain order counts by purchase date and status, moving updated orders from their old group to the new one."""
    counts = KeyedTable(subscription.spark, path, COUNT_KEYS)
    orders = subscription.state.keyed_table(
        "orders", ["order_id"], sequence="written_at"
    )

    def write_batch(batch: DataFrame, label: str) -> None:
        orders.upsert(batch, label)
        current = orders.read(matching=batch.select("order_id"))
        previous = orders.read(
            matching=batch.select("order_id"), before=label, like=current
        )
        deltas = current.withColumn("order_count", F.lit(1)).unionByName(
            previous.withColumn("order_count", F.lit(-1))
        )
        with cached(
            _sum_order_counts(deltas).where(F.col("order_count") != 0)
        ) as net_deltas:
            existing = counts.read(
                matching=net_deltas.select(*COUNT_KEYS), before=label, like=net_deltas
            )
            totals = _sum_order_counts(net_deltas.unionByName(existing))
            is_zero = F.col("order_count") == 0
            counts.upsert(totals.where(~is_zero), label, deletes=totals.where(is_zero))

    status_updates = read_order_stream(subscription).select(
        "order_id",
        F.col(feed.PURCHASED_AT).cast("date").alias("purchase_date"),
        "order_status",
        log_position().alias("written_at"),
    )
    return subscription.run(status_updates, write_batch)


def _sum_order_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*COUNT_KEYS).agg(F.sum("order_count").alias("order_count"))


def alert_unshipped_orders(
    subscription: Subscription, path: str, hours: int = 72
) -> StreamingQuery:
    """Maintain alerts by ``order_id`` for orders not shipped or cancelled within ``hours`` of their first message.

    Event time advances with the latest valid message, so an inactive order becomes overdue as other orders arrive.
    A late message showing that it was shipped or cancelled on time retracts the alert. Each batch evaluates only the
    orders it updates and those whose deadline expires during the batch.
    """
    alerts = KeyedTable(subscription.spark, path, ["order_id"])
    event_clock = subscription.state.keyed_table("clock", [])
    alert_candidates = subscription.state.keyed_table("unsettled", ["order_id"])

    def write_batch(batch: DataFrame, label: str) -> None:
        batch_times = batch.select(epoch_micros(F.col("last_seen")).alias("now"))
        previous_clock = event_clock.read(before=label, like=batch_times).select(
            "now", F.col("now").alias("before")
        )
        event_times = previous_clock.unionByName(batch_times, allowMissingColumns=True)
        event_clock.replace(
            event_times.agg(F.max("before").alias("before"), F.max("now").alias("now")),
            label,
        )
        previous_time, now = event_clock.read().first()

        deadline = F.col("_due")
        is_on_time = F.coalesce(F.col("settled_at") <= F.col("deadline"), F.lit(False))
        candidates = (
            batch.where(~is_on_time)
            .drop("last_seen")
            .withColumn("_due", epoch_micros(F.col("deadline")))
        )
        alert_candidates.upsert(candidates, label, deletes=batch.where(is_on_time))
        affected_keys = batch.select("order_id").union(
            alert_candidates.keys_where((deadline >= previous_time) & (deadline < now))
        )
        overdue = (
            alert_candidates.read(matching=affected_keys)
            .where(deadline < now)
            .drop("_due")
        )
        alerts.reconcile(
            alerts.read(matching=affected_keys, before=label, like=overdue),
            overdue,
            label,
        )

    is_shipped_or_cancelled = F.isnotnull(feed.SHIPPED_AT) | F.col("order_status").isin(
        *CANCELLED_STATUSES
    )
    timelines = (
        read_order_stream(subscription)
        .groupBy("order_id")
        .agg(
            F.min("msg_time").alias("first_seen"),
            (F.min("msg_time") + F.make_dt_interval(hours=F.lit(hours))).alias(
                "deadline"
            ),
            F.min(F.when(is_shipped_or_cancelled, F.col("msg_time"))).alias(
                "settled_at"
            ),
            F.max("msg_time").alias("last_seen"),
        )
    )
    return subscription.run(timelines, write_batch, "update")


def run_stream_order_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain live order counts by purchase date and current status."""
    workspace = Workspace.new(spark, "live-order-counts")
    track_status_counts(
        subscribe(workspace, data_dir, feed.TOPIC), workspace.path("counts")
    )
    return workspace.read("counts")


def run_stream_unshipped_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on orders that are not shipped or cancelled within 72 hours."""
    workspace = Workspace.new(spark, "unshipped-orders")
    alert_unshipped_orders(
        subscribe(workspace, data_dir, feed.TOPIC), workspace.path("alerts")
    )
    return workspace.read("alerts")
