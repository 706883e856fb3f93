"""Offset audits: message delivery, offset gaps and consumer group lag."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulstream.feeds import orders, products, trips
from haulstream.functions.records import message_key
from haulstream.operators.cleaning import (
    fill_required,
    first_null_column,
    replace_tokens_with_null,
)
from haulstream.operators.keyed import latest_per_key
from haulstream.operators.lookup import lookup_join
from haulstream.operators.ordered import max_before, with_window_measures
from haulstream.sources.datasets import read_all_messages, read_table
from haulstream.sources.topics import (
    DEFAULT_PARTITIONS,
    MESSAGE_ID,
    end_offsets,
    partition_by_key,
)
from haulstream.staging import materialize

PARTITION_KEYS = ["topic", "msg_partition"]


def delivery_audit(
    df: DataFrame,
    topic: str,
    order_by: Sequence[str],
    num_partitions: int = DEFAULT_PARTITIONS,
) -> DataFrame:
    """Compute the partition and offset that each source row (``source_id``, ``msg_key``) would get in a new topic.

    Rows with a ``failed_field`` are reported as undelivered.
    """
    df = df.withColumns({"topic": F.lit(topic), "delivered": F.isnull("failed_field")})
    partitioned = partition_by_key(
        df.where(F.col("delivered")), num_partitions, order_by
    )
    return partitioned.unionByName(
        df.where(~F.col("delivered")), allowMissingColumns=True
    ).select(
        "topic",
        "source_id",
        "msg_key",
        "delivered",
        "msg_partition",
        "msg_offset",
        "failed_field",
    )


def delivery_report(source_rows: DataFrame, published: DataFrame) -> DataFrame:
    """Left join source rows to published messages on ``source_id`` and flag the matches as ``delivered``."""
    return source_rows.join(published.drop("msg_key"), "source_id", "left").withColumn(
        "delivered", F.isnotnull("msg_offset")
    )


def trip_keys(trips_raw: DataFrame) -> DataFrame:
    """Return the ``source_id``, ``msg_key`` and ``failed_field`` (if any) for each row of a trip export."""
    cleaned = replace_tokens_with_null(trips_raw, ["vehicle_no", "trip_start_date"])
    return fill_required(cleaned, ["vehicle_no"], trips.PLACEHOLDER).select(
        F.col("row_id").alias("source_id"),
        message_key(F.col("vehicle_no")).alias("msg_key"),
        first_null_column(["trip_start_date"]).alias("failed_field"),
    )


def audit_producers(
    trips_raw: DataFrame, orders_raw: DataFrame, product_table: DataFrame
) -> DataFrame:
    """Run :func:`delivery_audit` for all three producers, reading only keys and validated fields without encoding."""
    source_id = F.col("row_id").alias("source_id")
    order_rows = orders.prepare_orders(orders_raw, [source_id]).withColumn(
        "failed_field", F.lit(None).cast("string")
    )
    product_id = F.col("product_id")
    product_rows = product_table.withColumns(
        {
            "source_id": product_id,
            "msg_key": message_key(product_id),
            "failed_field": first_null_column(products.FIELDS),
        }
    )
    audits = [
        delivery_audit(trip_keys(trips_raw), trips.TOPIC, ["source_id"]),
        delivery_audit(order_rows, orders.TOPIC, ["source_id"]),
        delivery_audit(product_rows, products.TOPIC, ["last_updated", "source_id"]),
    ]
    return reduce(DataFrame.unionByName, audits)


def topic_offset_audit(messages: DataFrame) -> DataFrame:
    """Count messages, redeliveries, tombstones and offset gaps per partition."""
    offsets = messages.groupBy(*MESSAGE_ID).agg(
        F.count("*").alias("copies"), (F.count("msg_value") == 0).alias("tombstone")
    )
    with_previous = with_window_measures(
        materialize(offsets),
        PARTITION_KEYS,
        ["msg_offset"],
        previous=max_before(F.col("msg_offset")),
    )
    gap = F.coalesce(F.col("msg_offset") - F.col("previous") - 1, F.lit(0))
    return with_previous.groupBy(*PARTITION_KEYS).agg(
        F.count("*").alias("message_count"),
        F.sum(F.col("copies") - 1).alias("redelivered_rows"),
        F.count_if("tombstone").alias("tombstones"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.count_if(gap > 0).alias("gap_count"),
        F.sum(gap).alias("absent_offsets"),
        F.max(gap).alias("longest_gap"),
    )


def committed_offsets(commits: DataFrame) -> DataFrame:
    """Return the latest commit per consumer group and partition, even if it rewinds to an earlier offset."""
    return latest_per_key(commits, ["group_name", *PARTITION_KEYS], ["commit_id"]).drop(
        "commit_id"
    )


def consumer_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Report the pending message count and oldest pending timestamp per consumer group and partition of its topics."""
    join_keys = ["group_name", *PARTITION_KEYS]
    partitions = (
        commits.select("group_name", "topic")
        .distinct()
        .join(end_offsets(messages), "topic")
    )
    group_offsets = materialize(
        committed_offsets(commits).join(partitions, join_keys, "full")
    )
    pending = (
        lookup_join(
            messages.select(*MESSAGE_ID, "msg_time").distinct(),
            group_offsets,
            PARTITION_KEYS,
        )
        .where(F.isnull("next_offset") | (F.col("msg_offset") >= F.col("next_offset")))
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("pending_messages"),
            F.min("msg_time").alias("oldest_pending"),
        )
    )
    return group_offsets.join(pending, join_keys, "left").fillna(
        0, ["pending_messages"]
    )


def run_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the partition and offset, or the failed field, for every source row of the three producers."""
    return audit_producers(
        *[
            read_table(spark, data_dir, name)
            for name in ("trips_raw", "orders_raw", "products")
        ]
    )


def run_topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every partition for missing offsets, redeliveries and tombstones."""
    return topic_offset_audit(read_all_messages(spark, data_dir))


def run_consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lag of each consumer group."""
    return consumer_lag(
        read_all_messages(spark, data_dir), read_table(spark, data_dir, "group_offsets")
    )
