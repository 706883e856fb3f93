"""Take over from another consumer by resuming from its group's committed offsets."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from haulstream.feeds import orders, products, trips
from haulstream.operators.keyed import assign_ids
from haulstream.operators.lookup import lookup_join
from haulstream.plans.topics.offsets import PARTITION_KEYS, committed_offsets
from haulstream.sources.datasets import open_topic, read_table
from haulstream.sources.frames import drop_tombstones
from haulstream.sources.tables import AppendTable
from haulstream.sources.topics import MESSAGE_ID, Topic, end_offsets
from haulstream.sources.workspace import Workspace
from haulstream.staging import cached
from haulstream.streaming.subscription import once_each, start_stream

# Offset reset policy per topic, used for partitions where the group has no committed offset.
DEFAULT_STARTING_OFFSETS = {
    trips.TOPIC: "earliest",
    orders.TOPIC: "earliest",
    products.TOPIC: "latest",
}


def resolve_start_offsets(
    committed: DataFrame, topics: Mapping[Topic, str]
) -> DataFrame:
    """Return ``start_offset`` per partition: the committed offset, or else the end offset for ``latest`` topics.

    Partitions missing from the result are read from the earliest offset.
    """
    start_offsets = committed.select(
        *PARTITION_KEYS, F.col("next_offset").alias("start_offset")
    )
    for topic, reset_policy in topics.items():
        if reset_policy == "latest":
            joined = start_offsets.join(
                end_offsets(topic.read()), PARTITION_KEYS, "full"
            )
            start_offsets = joined.select(
                *PARTITION_KEYS,
                F.coalesce("start_offset", "end_offset").alias("start_offset"),
            )
    return start_offsets


def resume_group(
    group: str,
    topics: Mapping[Topic, str],
    commits: AppendTable,
    output: AppendTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Copy messages not yet consumed by ``group`` to ``output``. ``topics`` maps each topic to its offset reset policy.

    New offsets are committed after each batch is written. Starting offsets are pinned on the first run, so a later
    commit cannot cause an out-of-order message to be skipped.
    """

    def read_committed_offsets() -> DataFrame:
        return committed_offsets(commits.read().where(F.col("group_name") == group))

    def write_batch(batch: DataFrame, label: str) -> None:
        output.append(drop_tombstones(batch), label)
        batch_offsets = end_offsets(batch).join(
            read_committed_offsets(), PARTITION_KEYS, "left"
        )
        next_offset = F.greatest("end_offset", "next_offset").alias("next_offset")
        with cached(
            batch_offsets.select(
                F.lit(group).alias("group_name"), *PARTITION_KEYS, next_offset
            )
        ) as new_commits:
            commits.append(
                assign_ids(commits.read(), new_commits, "commit_id", PARTITION_KEYS),
                label,
            )

    start_offsets = AppendTable(commits.spark, f"{checkpoint}/start")
    start_offsets.append(
        resolve_start_offsets(read_committed_offsets(), topics), "first-run"
    )
    messages = reduce(
        DataFrame.unionByName, [topic.subscribe(checkpoint) for topic in topics]
    )
    unread = lookup_join(messages, start_offsets.read(), PARTITION_KEYS, "left").where(
        F.isnull("start_offset") | (F.col("msg_offset") >= F.col("start_offset"))
    )
    return start_stream(
        unread.drop("start_offset"),
        once_each(write_batch, checkpoint),
        checkpoint,
        interval=interval,
    )


def run_consumer_resume(
    spark: SparkSession, data_dir: str, group: str = "loader"
) -> DataFrame:
    """Resume all topics from a consumer group's committed offsets."""
    workspace = Workspace.new(spark, "takeover")
    commits = workspace.table("commits")
    output = workspace.table("messages")
    commits.append(read_table(spark, data_dir, "group_offsets"), "inherited")
    topics = {
        open_topic(spark, data_dir, name): reset_policy
        for name, reset_policy in DEFAULT_STARTING_OFFSETS.items()
    }
    resume_group(group, topics, commits, output, workspace.path("checkpoint"))
    return output.read().select(
        *MESSAGE_ID, "msg_time", "msg_key", F.length("msg_value").alias("value_bytes")
    )
