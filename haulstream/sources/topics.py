"""Topics: keyed, partitioned message logs backed by files or a Kafka cluster.

Both backends expose the same envelope schema. Its ``source_position`` identifies a record's position in its source,
such as file and line; it is null in messages from external producers.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from typing import Protocol

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from haulstream.functions.records import key_partition
from haulstream.functions.times import epoch_micros, time_literal
from haulstream.operators.ordered import with_window_measures, row_number
from haulstream.sources.files import Folder, stream_files
from haulstream.sources.journal import ENTRY_NUMBER_DIGITS, Journal

ENVELOPE_SCHEMA = (
    "topic string, msg_partition int, msg_offset bigint, msg_time timestamp_ntz, "
    "msg_key string, msg_value binary, source_position array<bigint>"
)
MESSAGE_ID = ("topic", "msg_partition", "msg_offset")
LOG_ORDER = ("msg_time", "msg_partition", "msg_offset")
DEFAULT_PARTITIONS = 12


class Topic(Protocol):
    """The topic interface used by producers and consumers."""

    spark: SparkSession
    name: str

    def publish(
        self, messages: DataFrame, label: str, at_most: int | None = None
    ) -> None:
        """Publish rows of ``msg_key``, ``msg_value`` and ``source_position``, ordered by source position per key."""

    def read(self, needed_from: Mapping[str, int] | None = None) -> DataFrame:
        """Read all message envelopes. Messages before their partition's ``needed_from`` offset may be skipped."""

    def noted_ends(self) -> dict[str, int]:
        """Return the last known end offset of each partition without reading any messages."""

    def subscribe(self, checkpoint: str, start: str = "earliest") -> DataFrame:
        """Stream envelopes. A new checkpoint starts at the ``earliest`` or after the ``latest`` message."""


def log_position() -> Column:
    """Return a message's position in log order as a single value that can be stored and compared."""
    return F.array(epoch_micros(F.col("msg_time")), "msg_partition", "msg_offset")


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate messages by topic, partition and offset."""
    return messages.dropDuplicates(list(MESSAGE_ID))


def partition_by_key(
    messages: DataFrame,
    num_partitions: int,
    order_by: Sequence[str],
    at_most: int | None = None,
) -> DataFrame:
    """Assign ``msg_partition`` from the key, and a zero-based ``msg_offset`` per partition sorted by ``order_by``."""
    partitioned = messages.withColumn(
        "msg_partition", key_partition(F.col("msg_key"), num_partitions)
    )
    numbered = with_window_measures(
        partitioned,
        ["msg_partition"],
        order_by,
        at_most=at_most,
        msg_offset=row_number(),
    )
    return numbered.withColumn("msg_offset", F.col("msg_offset") - 1)


def end_offsets(messages: DataFrame) -> DataFrame:
    """Return ``end_offset``, the next offset to be assigned, for each topic and partition."""
    return messages.groupBy("topic", "msg_partition").agg(
        (F.max("msg_offset") + 1).alias("end_offset")
    )


class FileTopic:
    """A topic stored as Parquet files of envelopes. Each published batch is committed atomically as a directory."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        name: str,
        num_partitions: int = DEFAULT_PARTITIONS,
    ):
        self.spark = spark
        self.name = name
        self.partitions = num_partitions
        self.folder = Folder(spark, path)
        self._batches = Journal(self.folder, "batch")

    def has(self, label: str) -> bool:
        """Return whether the batch ``label`` has been committed."""
        return self._batches.find(label) is not None

    def publish(
        self, messages: DataFrame, label: str, at_most: int | None = None
    ) -> None:
        """Append messages at each partition's end offset, unless the batch ``label`` is already committed."""
        if self.has(label):
            return
        messages = messages.select("msg_key", "msg_value", "source_position")
        envelopes = partition_by_key(
            messages, self.partitions, ["source_position"], at_most
        ).withColumns(
            {
                "topic": F.lit(self.name),
                "msg_offset": F.col("msg_offset") + _offset_of_partition(self._ends()),
                "msg_time": time_literal(datetime.now(UTC).replace(tzinfo=None)),
            }
        )
        self.append(envelopes, label)

    def append(self, envelopes: DataFrame, label: str) -> None:
        """Append a batch of envelopes that already have a partition and offset, such as those from another topic."""
        if self.has(label):
            return
        # Record the end offsets in each batch's metadata, so the next batch does not have to scan the log.
        previous_ends = self._ends()
        observation = Observation()
        ends_sql = ", ".join(
            f"max(if(msg_partition = {p}, msg_offset + 1, NULL))"
            for p in range(self.partitions)
        )
        # Also record whether these offsets cover all batches so far: another topic may have had more partitions.
        was_covered = len(self._batches) == 0 or self._batches.last_note().get(
            "covers_all", False
        )
        is_covered = F.col("msg_partition").between(
            0, self.partitions - 1
        ) & F.isnotnull("msg_offset")
        metrics = F.expr(f"array({ends_sql}) AS ends"), (
            F.count("*") - F.count_if(is_covered)
        ).alias("strays")
        with self._batches.entry(label) as (staging_dir, metadata):
            envelopes.observe(observation, *metrics).write.parquet(
                self.folder.child(staging_dir)
            )
            batch_ends = {
                str(p): end
                for p, end in enumerate(observation.get["ends"])
                if end is not None
            }
            metadata |= {
                "ends": _merge_max_offsets(previous_ends, batch_ends),
                "covers_all": was_covered and not observation.get["strays"],
            }

    def read(self, needed_from: Mapping[str, int] | None = None) -> DataFrame:
        """Read all message envelopes, pruning batches that lie entirely before the ``needed_from`` offsets."""
        self.folder.create()
        envelopes = (
            self.spark.read.schema(ENVELOPE_SCHEMA)
            .option("recursiveFileLookup", True)
            .parquet(self.folder.path)
        )
        if not needed_from:
            return envelopes
        batch_number = F.regexp_extract(
            "_metadata.file_path", rf"/batch-(\d{{{ENTRY_NUMBER_DIGITS}}})/[^/]+$", 1
        ).try_cast("long")
        return envelopes.where(
            batch_number.isNull() | (batch_number >= self._batches_before(needed_from))
        )

    def noted_ends(self) -> dict[str, int]:
        """Return the end offsets recorded in the latest batch's metadata."""
        return self._batches.last_note().get("ends", {})

    def subscribe(self, checkpoint: str, start: str = "earliest") -> DataFrame:
        """Stream envelopes. The starting offsets are saved in the checkpoint, so they are stable across restarts."""
        self.folder.create()
        stream = stream_files(self.spark, self.folder.path, "parquet", ENVELOPE_SCHEMA)
        if start not in ("earliest", "latest"):
            raise ValueError(f"start must be 'earliest' or 'latest', not {start!r}")
        return (
            stream
            if start == "earliest"
            else stream.where(is_after_initial_offsets(self, checkpoint))
        )

    def _ends(self) -> dict[str, int]:
        """Return end offsets from the latest batch's metadata, falling back to files from an external producer."""
        if metadata := self._batches.last_note():
            return metadata["ends"]
        return _read_end_offsets(self) if self.folder.has_any("") else {}

    def _batches_before(self, offsets: Mapping[str, int]) -> int:
        """Count the leading batches known to contain only messages before the given per-partition offsets."""

        def may_reach_offsets(batch_number: int) -> bool:
            metadata = self._batches.last_note(before=batch_number + 1)
            return (
                not metadata.get("covers_all")
                or _merge_max_offsets(offsets, metadata["ends"]) != offsets
            )

        return bisect_left(range(len(self._batches)), True, key=may_reach_offsets)


def get_initial_end_offsets(topic: Topic, state_dir: str) -> dict[str, int]:
    """Return each partition's end offset as saved in ``state_dir`` on the first call."""
    folder = Folder(topic.spark, state_dir)
    if not folder.has("start.json"):
        folder.write_json("start.json", _read_end_offsets(topic))
    return folder.read_json("start.json")


def is_after_initial_offsets(topic: Topic, state_dir: str) -> Column:
    """Return a predicate for messages at or after the offsets from :func:`get_initial_end_offsets`."""
    offsets = get_initial_end_offsets(topic, state_dir).items()
    return F.expr(
        " AND ".join(
            [
                "true",
                *(
                    f"(msg_partition <> {int(p)} OR msg_offset >= {end})"
                    for p, end in offsets
                ),
            ]
        )
    )


def _read_end_offsets(topic: Topic) -> dict[str, int]:
    known_ends = topic.noted_ends()
    max_offsets = (
        topic.read(needed_from=known_ends)
        .groupBy("msg_partition")
        .agg(F.max("msg_offset"))
        .collect()
    )
    return _merge_max_offsets(
        known_ends, {str(partition): offset + 1 for partition, offset in max_offsets}
    )


def _merge_max_offsets(
    left: Mapping[str, int], right: Mapping[str, int]
) -> dict[str, int]:
    """Merge two offset maps, keeping the higher offset for each partition."""
    return {
        **left,
        **{
            partition: max(offset, left.get(partition, offset))
            for partition, offset in right.items()
        },
    }


def _offset_of_partition(offsets: Mapping[str, int]) -> Column:
    """Look up the offset for the row's partition, defaulting to 0."""
    pairs = ", ".join(
        f"{int(partition)}, {int(offset)}L" for partition, offset in offsets.items()
    )
    return (
        F.expr(f"coalesce(try_element_at(map({pairs}), msg_partition), 0)")
        if pairs
        else F.lit(0)
    )
