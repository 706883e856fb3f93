"""Rate-limited replay of a table into a topic, to avoid overloading consumers."""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from haulstream.feeds import orders, trips
from haulstream.functions.records import record_json
from haulstream.operators.ordered import with_window_measures, row_number
from haulstream.plans.topics.offsets import delivery_report, trip_keys
from haulstream.plans.trips.ingest import publish_trips
from haulstream.sources.datasets import read_messages, read_subject, read_table
from haulstream.sources.files import Folder
from haulstream.sources.frames import encode_records, value_hex
from haulstream.sources.registry import Subject
from haulstream.sources.tables import AppendSink
from haulstream.sources.topics import (
    Topic,
    get_initial_end_offsets,
    is_after_initial_offsets,
)
from haulstream.sources.workspace import Workspace
from haulstream.streaming.subscription import parse_batch_id, start_stream

_QUEUE_SCHEMA = "msg_key string, msg_value binary, source_position array<bigint>"


def paced_replay(
    messages: DataFrame,
    topic: Topic,
    state_dir: str,
    batch_limit: int,
    pause: str = "0 seconds",
    at_most: int | None = None,
) -> None:
    """Publish messages in source order, at most ``batch_limit`` per batch and one batch per ``pause``.

    The first run writes the batches to ``state_dir``, along with one marker file per batch. A stream reads one
    marker per trigger and publishes the next batch, so each batch is still sent by parallel tasks and a later
    run resumes from the checkpoint. The batch number is appended to each ``source_position``.
    Pass an upper bound on the number of messages as ``at_most`` to avoid a count.
    """
    if batch_limit < 1:
        raise ValueError("batch_limit must be at least 1")
    spark = topic.spark
    folder = Folder(topic.spark, state_dir)
    if not folder.has("plan"):
        with folder.staged("plan") as staging_dir:
            _queue_batches(messages, batch_limit, folder.child(staging_dir), at_most)
            folder.write_json(f"{staging_dir}/_limit.json", batch_limit)
    if not folder.has("plan/queue/batch_no=0"):
        return
    planned_limit = folder.read_json("plan/_limit.json")

    def publish_batch(_marker: DataFrame, label: str) -> None:
        batch_id = parse_batch_id(label)
        batch = spark.read.schema(_QUEUE_SCHEMA).parquet(
            folder.child(f"plan/queue/batch_no={batch_id}")
        )
        position = F.array_append("source_position", F.lit(batch_id).cast("long"))
        topic.publish(
            batch.withColumn("source_position", position), label, planned_limit
        )

    markers = spark.readStream.option("maxFilesPerTrigger", 1).text(
        folder.child("plan/tickets")
    )
    query = start_stream(
        markers, publish_batch, folder.child("checkpoint"), interval=pause
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def _queue_batches(
    messages: DataFrame, batch_limit: int, path: str, at_most: int | None
) -> None:
    observation = Observation()
    numbered = with_window_measures(
        messages, [], ["source_position"], at_most=at_most, place=row_number()
    )
    numbered = numbered.observe(observation, F.max("place").alias("total"))
    batch_no = F.expr(f"(place - 1) div {batch_limit}").alias("batch_no")
    queue = numbered.select("msg_key", "msg_value", "source_position", batch_no)
    queue.write.partitionBy("batch_no").parquet(f"{path}/queue")
    message_count = observation.get["total"] or 0
    markers = messages.sparkSession.range(
        math.ceil(message_count / batch_limit), numPartitions=1
    )
    markers.select(F.col("id").cast("string")).write.option(
        "maxRecordsPerFile", 1
    ).text(f"{path}/tickets")


@dataclass(frozen=True)
class PacedTopic:
    """A topic wrapper that rate-limits any producer through :func:`paced_replay`, storing progress in ``state``."""

    topic: Topic
    state: str
    batch_limit: int
    pause: str = "0 seconds"

    def __getattr__(self, name: str) -> object:
        return getattr(self.topic, name)

    def publish(
        self, messages: DataFrame, label: str, at_most: int | None = None
    ) -> None:
        """Publish the messages in batches. Retrying with the same label resumes an interrupted publish."""
        paced_replay(
            messages,
            self.topic,
            f"{self.state}/{label}",
            self.batch_limit,
            self.pause,
            at_most,
        )


def replay_orders(
    raw_orders: DataFrame,
    topic: Topic,
    state_dir: str,
    batch_limit: int,
    pause: str = "0 seconds",
    *,
    subject: Subject | Literal["json"],
) -> None:
    """Replay an order export in ``row_id`` order with :func:`paced_replay`.

    The order consumer requires schema-framed messages and cannot read the ``"json"`` encoding.
    """
    records = orders.prepare_orders(
        raw_orders, [F.array("row_id").alias("source_position")]
    )
    if subject == "json":
        messages = records.withColumn(
            "msg_value", record_json(*orders.FIELDS).cast("binary")
        )
    else:
        messages = encode_records(records, subject.latest)
    paced_replay(messages, topic, state_dir, batch_limit, pause)


def deliver_trips(
    raw_trips: DataFrame,
    topic: PacedTopic,
    subject: Subject,
    quarantine: AppendSink,
    report: AppendSink,
    at_most: int | None = None,
) -> None:
    """Publish a trip export in ``row_id`` order and write a :func:`delivery_report` of the topic's new messages.

    Pass an upper bound on the number of rows as ``at_most`` to avoid a count.
    """
    is_new = is_after_initial_offsets(topic, topic.state)
    publish_trips(
        raw_trips.withColumn("source_position", F.array("row_id")),
        topic,
        subject,
        quarantine,
        "export",
        at_most=at_most,
    )
    position = F.col("source_position")
    new_messages = topic.read(
        needed_from=get_initial_end_offsets(topic, topic.state)
    ).where(is_new)
    delivered = new_messages.withColumns(
        {"source_id": position[0], "batch_no": F.get(position, 1)}
    )
    report.append(delivery_report(trip_keys(raw_trips), delivered), "export")


def run_orders_paced_replay(
    spark: SparkSession, data_dir: str, num_batches: int = 8
) -> DataFrame:
    """Replay the order export as a rate-limited JSON stream and return the batch number of each row."""
    workspace = Workspace.new(spark, "order-replay")
    raw_orders = read_table(spark, data_dir, "orders_raw")
    topic = workspace.topic(f"{orders.TOPIC}-json")
    replay_orders(
        raw_orders,
        topic,
        workspace.path("state"),
        max(1, math.ceil(raw_orders.count() / num_batches)),
        subject="json",
    )
    position = F.col("source_position")
    return topic.read().select(
        position[0].alias("row_id"), "msg_key", position[1].alias("batch_no")
    )


def run_trips_paced_delivery(
    spark: SparkSession, data_dir: str, num_batches: int = 8
) -> DataFrame:
    """Publish the trip export to a non-empty topic at a limited rate and report each row's delivery status."""
    workspace = Workspace.new(spark, "trip-delivery")
    raw_trips = read_table(spark, data_dir, "trips_raw")
    topic = workspace.topic(trips.TOPIC)
    report = workspace.table("report")
    topic.append(read_messages(spark, data_dir, trips.TOPIC), "earlier")
    row_count = raw_trips.count()
    paced_topic = PacedTopic(
        topic, workspace.path("state"), max(1, math.ceil(row_count / num_batches))
    )
    deliver_trips(
        raw_trips,
        paced_topic,
        read_subject(spark, data_dir, trips.TOPIC),
        workspace.table("rejects"),
        report,
        at_most=row_count,
    )
    row_id = F.col("source_id").alias("row_id")
    return report.read().select(
        row_id,
        "msg_key",
        "delivered",
        "batch_no",
        "msg_partition",
        "msg_offset",
        value_hex(),
    )
