"""Message key audits: partition skew, hot keys and per-key ordering."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulstream.feeds.orders import prepare_orders
from haulstream.functions.records import key_partition
from haulstream.operators.ordered import max_before, with_window_measures
from haulstream.sources.datasets import read_all_messages, read_table
from haulstream.sources.topics import DEFAULT_PARTITIONS, MESSAGE_ID
from haulstream.staging import materialize


def key_balance(
    df: DataFrame,
    strategies: Mapping[str, Column],
    num_partitions: int = DEFAULT_PARTITIONS,
) -> DataFrame:
    """Compute the load per partition for each candidate partition key, including empty partitions."""
    keys = df.select(*[key.alias(name) for name, key in strategies.items()])
    key_counts = (
        keys.unpivot([], list(strategies), "strategy", "key")
        .groupBy("strategy", "key")
        .count()
    )
    partition_loads = key_counts.groupBy(
        "strategy", key_partition(F.col("key"), num_partitions).alias("msg_partition")
    ).agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("key_count"),
        F.max("count").alias("top_key_rows"),
    )
    join_keys = ["strategy", "msg_partition"]
    all_partitions = (
        df.sparkSession.range(num_partitions)
        .select(F.explode(F.lit(list(strategies))), F.col("id").cast("int"))
        .toDF(*join_keys)
    )
    total_rows = F.sum("row_count").over(Window.partitionBy("strategy"))
    return (
        all_partitions.join(partition_loads, join_keys, "left")
        .fillna(0)
        .withColumn(
            "load_ratio", F.try_divide(F.col("row_count") * num_partitions, total_rows)
        )
    )


def order_key_balance(
    raw: DataFrame, num_partitions: int = DEFAULT_PARTITIONS
) -> DataFrame:
    """Run :func:`key_balance` on an order export, comparing order ID, customer ID, status and the composite key."""
    strategies = {
        name: F.col(name) for name in ("order_id", "customer_id", "order_status")
    }
    return key_balance(
        prepare_orders(raw), strategies | {"combined": F.col("msg_key")}, num_partitions
    )


def message_key_order_audit(messages: DataFrame) -> DataFrame:
    """Find keys that span multiple partitions or whose messages are out of timestamp order within a partition."""
    keyed = materialize(
        messages.where(F.isnotnull("msg_key"))
        .select(*MESSAGE_ID, "msg_key", "msg_time")
        .distinct()
    )
    window_keys = ["topic", "msg_key", "msg_partition"]
    with_prior_max = with_window_measures(
        keyed, window_keys, ["msg_offset"], newest_before=max_before(F.col("msg_time"))
    )
    return (
        with_prior_max.groupBy("topic", "msg_key")
        .agg(
            F.count("*").alias("message_count"),
            F.count_if(F.isnull("newest_before")).cast("int").alias("partition_count"),
            F.count_if(F.col("newest_before") > F.col("msg_time")).alias(
                "out_of_order"
            ),
        )
        .where((F.col("partition_count") > 1) | (F.col("out_of_order") > 0))
    )


def find_hot_keys(messages: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find keys that account for at least ``min_share`` of their topic's keyed rows.

    A fixed-size frequent-items sketch yields at most ``2 / min_share`` candidates per topic with no false negatives.
    Only the candidates are counted, which avoids shuffling the long tail of infrequent keys.
    """
    keyed = messages.select("topic", "msg_key").dropna()
    topic, key = F.col("topic"), F.col("msg_key")
    topic_counts = dict(keyed.groupBy("topic").count().collect())
    topic_rows = F.lit(None).cast("long")
    is_candidate = F.lit(False)
    for topic_name, row_count in topic_counts.items():
        (candidates,) = (
            keyed.where(topic == topic_name)
            .stat.freqItems(["msg_key"], min_share / 2)
            .first()
        )
        is_candidate |= (topic == topic_name) & key.isin(candidates)
        topic_rows = F.when(topic == topic_name, row_count).otherwise(topic_rows)
    key_counts = (
        keyed.where(is_candidate)
        .groupBy("topic", "msg_key")
        .agg(F.count("*").alias("row_estimate"))
    )
    return key_counts.withColumn("topic_rows", topic_rows).where(
        F.col("row_estimate") / F.col("topic_rows") >= min_share
    )


def run_order_key_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how evenly candidate keys distribute orders across partitions."""
    return order_key_balance(read_table(spark, data_dir, "orders_raw"))


def run_message_key_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find message keys whose ordering is not guaranteed."""
    return message_key_order_audit(read_all_messages(spark, data_dir))


def run_approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot message keys that cause partition skew."""
    return find_hot_keys(read_all_messages(spark, data_dir))
