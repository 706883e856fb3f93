"""Topic repartitioning that places all messages for a key in a single partition, in order."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulstream.functions.records import key_partition
from haulstream.operators.ordered import with_window_measures, row_number
from haulstream.sources.datasets import MESSAGE_TABLES, read_messages
from haulstream.sources.frames import value_hex
from haulstream.sources.topics import FileTopic, deduplicate_messages
from haulstream.staging import materialize_and_measure, new_path


def repartition_topic(
    messages: DataFrame, target: FileTopic, batch_label: str = "moved"
) -> None:
    """Deduplicate messages and copy them to ``target``, partitioned by key, with payloads unchanged.

    Messages are ordered by ``msg_time``, then by ``source_position``, which holds the original partition and offset.
    Messages with a null key use their original partition modulo the target's partition count.
    This is a no-op if the target already contains ``batch_label``.
    """
    if target.has(batch_label):
        return
    key = F.col("msg_key")
    old_partition = F.col("msg_partition")
    null_key_partition = F.when(key.isNull(), F.pmod(old_partition, target.partitions))
    position_columns = {
        "source_position": F.array(old_partition, "msg_offset"),
        "msg_partition": null_key_partition.otherwise(
            key_partition(key, target.partitions)
        ),
    }
    repartitioned, row_count = materialize_and_measure(
        deduplicate_messages(messages).withColumns(position_columns), F.count("*")
    )
    order_by = ["msg_time", "source_position"]
    numbered = with_window_measures(
        repartitioned,
        ["topic", "msg_partition"],
        order_by,
        at_most=row_count,
        place=row_number(),
    )
    target.append(
        numbered.withColumn("msg_offset", F.col("place") - 1).drop("place"), batch_label
    )


def run_topics_repartition(
    spark: SparkSession, data_dir: str, num_partitions: int = 24
) -> DataFrame:
    """Repartition all three topics and return the messages in the new topics."""
    output_dir = new_path(spark, "repartitioned")
    targets = [
        FileTopic(spark, f"{output_dir}/{name}", name, num_partitions)
        for name in MESSAGE_TABLES
    ]
    for target in targets:
        repartition_topic(read_messages(spark, data_dir, target.name), target)
    position = F.col("source_position")
    source_columns = position[0].cast("int").alias("old_partition"), position[1].alias(
        "old_offset"
    )
    repartitioned = reduce(DataFrame.union, [target.read() for target in targets])
    return repartitioned.select(
        "topic",
        "msg_partition",
        "msg_offset",
        *source_columns,
        "msg_time",
        "msg_key",
        value_hex(),
    )
