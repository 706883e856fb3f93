"""Run streaming queries that write to tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from haulstream.session import temporary_defaults, temporary_settings
from haulstream.sources.datasets import open_topic, read_subject
from haulstream.sources.files import Folder
from haulstream.sources.frames import decode_records, drop_tombstones
from haulstream.sources.registry import Subject
from haulstream.sources.topics import Topic
from haulstream.sources.workspace import Workspace
from haulstream.staging import cached
from haulstream.streaming.dedup import SeenOffsets

# Takes a micro-batch and its unique label, which is stable across replays of the batch.
BatchHandler = Callable[[DataFrame, str], None]

# State can outgrow the heap, so default to RocksDB unless the session configures another state store.
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"


def start_stream(
    stream: DataFrame,
    handler: BatchHandler,
    checkpoint: str,
    output_mode: str = "append",
    interval: str | None = None,
) -> StreamingQuery:
    """Pass each micro-batch of a stream to ``handler``, resuming from the checkpoint.

    Without an ``interval``, process all available data and block until done. With one, such as ``"10 seconds"``,
    return the running query. Stateful streams use the ``update`` output mode.
    """
    spark = stream.sparkSession
    checkpoint_folder = Folder(spark, checkpoint)
    aqe_settings = {_AQE_ENABLED_KEY: spark.conf.get(_AQE_ENABLED_KEY)}

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            # Materialize the batch so that state advances once, even if the handler skips its writes.
            if output_mode == "update":
                batch.count()
            # Spark disables AQE for stateful streams, but the handler's joins need it to mitigate skew.
            with temporary_settings(batch.sparkSession, aqe_settings):
                handler(
                    batch,
                    f"{checkpoint_folder.read_json('metadata')['id']}-{batch_id:010d}",
                )

    # The number of state partitions is fixed permanently on the first run, and AQE cannot adjust it.
    defaults = {
        **_STATE_STORE_DEFAULTS,
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
    }
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    writer = (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .trigger(**trigger)
    )
    with temporary_defaults(spark, defaults):
        query = writer.option("checkpointLocation", checkpoint).start()
    if interval is None:
        query.awaitTermination()
        if not Folder(spark, checkpoint_folder.child("offsets")).has_any(""):
            # The source has no files yet. An empty batch creates the tables, so that they can be read.
            handler(spark.createDataFrame([], stream.schema).limit(0), "empty")
    return query


def once_each(handler: BatchHandler, checkpoint: str) -> BatchHandler:
    """Wrap ``handler`` to deduplicate redelivered messages or records by offset."""

    def handle_deduplicated(batch: DataFrame, label: str) -> None:
        handler(
            SeenOffsets(batch.sparkSession, f"{checkpoint}/seen").admit(batch, label),
            label,
        )

    return handle_deduplicated


def parse_batch_id(label: str) -> int:
    """Extract the zero-based micro-batch ID from a batch label."""
    return int(label.rpartition("-")[2])


@dataclass(frozen=True)
class Subscription:
    """A consumer's subscription to a topic. The checkpoint acts as its consumer group, storing offsets and state."""

    topic: Topic
    subject: Subject
    checkpoint: str
    start: str = "earliest"
    interval: str | None = None

    @property
    def spark(self) -> SparkSession:
        """The session that reads the topic."""
        return self.topic.spark

    @property
    def state(self) -> Workspace:
        """The workspace for this consumer's state tables, which share the lifecycle of its checkpoint."""
        return Workspace(self.spark, f"{self.checkpoint}/tables")

    def fix_start(self) -> None:
        """Pin ``latest`` to the current end offsets, so that every message published afterwards is read."""
        self.topic.subscribe(self.checkpoint, self.start)

    def messages(self) -> DataFrame:
        """Return the message stream, excluding tombstones but including redeliveries."""
        return drop_tombstones(self.topic.subscribe(self.checkpoint, self.start))

    def records(self, *fields: str) -> DataFrame:
        """Return the message stream decoded into ``fields``, skipping undecodable messages."""
        return decode_records(self.messages(), self.subject, fields)

    def once_each(self, handler: BatchHandler) -> BatchHandler:
        """Call :func:`once_each` with this subscription's checkpoint."""
        return once_each(handler, self.checkpoint)

    def run(
        self, stream: DataFrame, handler: BatchHandler, output_mode: str = "append"
    ) -> StreamingQuery:
        """Call :func:`start_stream` with this subscription's checkpoint and trigger interval."""
        return start_stream(
            stream, handler, self.checkpoint, output_mode, self.interval
        )


def subscribe(workspace: Workspace, data_dir: str, topic: str) -> Subscription:
    """Create a subscription to a topic in ``data_dir``, checkpointed in the workspace."""
    subject = read_subject(workspace.spark, data_dir, topic)
    return Subscription(
        open_topic(workspace.spark, data_dir, topic),
        subject,
        workspace.path("checkpoint"),
    )
