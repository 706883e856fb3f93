"""Order fulfilment reports: stage counts, lead times and status transitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulstream.feeds import orders as feed
from haulstream.functions.numbers import percentage
from haulstream.functions.times import hours_between
from haulstream.operators.ordered import with_window_measures, previous_row
from haulstream.sources.datasets import read_messages, read_subject
from haulstream.sources.frames import decode_records
from haulstream.sources.topics import LOG_ORDER
from haulstream.staging import materialize

# Accuracy for percentile_approx: the relative rank error within a group is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def order_fulfilment_monthly(orders: DataFrame) -> DataFrame:
    """Aggregate order counts per stage, average lead times and late deliveries by purchase month."""
    purchased_at = F.col(feed.PURCHASED_AT)
    is_late = F.col(feed.DELIVERED_AT).cast("date") > F.col(
        feed.ESTIMATED_DELIVERY_AT
    ).cast("date")

    def avg_hours_until(stage_col: str) -> Column:
        return F.avg(
            F.when(
                F.col(stage_col) >= purchased_at,
                hours_between(purchased_at, F.col(stage_col)),
            )
        )

    return orders.groupBy(feed.purchase_month()).agg(
        F.count("*").alias("order_count"),
        F.count(feed.APPROVED_AT).alias("approved_count"),
        F.count(feed.SHIPPED_AT).alias("shipped_count"),
        F.count(feed.DELIVERED_AT).alias("delivered_count"),
        avg_hours_until(feed.APPROVED_AT).alias("avg_approval_hours"),
        avg_hours_until(feed.SHIPPED_AT).alias("avg_handover_hours"),
        avg_hours_until(feed.DELIVERED_AT).alias("avg_delivery_hours"),
        F.count_if(is_late).alias("late_count"),
        percentage(F.count_if(is_late), F.count(is_late)).alias("late_pct"),
    )


def approx_delivery_quantiles(orders: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 delivery times per purchase month, plus an overall row with a null month."""
    levels = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}
    quantiles = F.percentile_approx(
        "delivery_days", list(levels.values()), _QUANTILE_ACCURACY
    )
    delivery_times = feed.delivered(orders).select(
        feed.purchase_month(), "delivery_days"
    )
    return delivery_times.rollup("purchase_month").agg(
        F.count("*").alias("order_count"),
        *[quantiles[i].alias(name) for i, name in enumerate(levels)],
    )


def order_status_transitions(records: DataFrame) -> DataFrame:
    """Compute the count and average wait time of each status transition from decoded order messages.

    Consecutive messages with the same status are collapsed into one period that starts at the first message.
    """
    status = F.col("order_status")
    previous_status = F.col("previous.order_status")
    events = feed.enrich_orders(records).accepted.where(F.isnotnull("order_status"))
    events = materialize(
        events.select("order_id", "order_status", *LOG_ORDER).distinct()
    )
    with_previous = with_window_measures(
        events, ["order_id"], LOG_ORDER, previous=previous_row("order_status")
    )
    changes = materialize(
        with_previous.where(~previous_status.eqNullSafe(status)).drop("previous")
    )
    transitions = with_window_measures(
        changes,
        ["order_id"],
        LOG_ORDER,
        previous=previous_row("order_status", "msg_time"),
    )
    return transitions.groupBy(
        previous_status.alias("from_status"), status.alias("to_status")
    ).agg(
        F.count("*").alias("transition_count"),
        F.avg(hours_between(F.col("previous.msg_time"), F.col("msg_time"))).alias(
            "avg_wait_hours"
        ),
    )


def run_order_fulfilment_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fulfilment stage counts and lead times per purchase month."""
    return order_fulfilment_monthly(feed.read_orders(spark, data_dir))


def run_approx_delivery_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail delivery times per purchase month and overall."""
    return approx_delivery_quantiles(feed.read_orders(spark, data_dir))


def run_order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count status transitions from the order topic, since the keyed table keeps only the latest status."""
    messages = read_messages(spark, data_dir, feed.TOPIC)
    return order_status_transitions(
        decode_records(messages, read_subject(spark, data_dir, feed.TOPIC), feed.FIELDS)
    )
