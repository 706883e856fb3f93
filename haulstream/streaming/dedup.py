"""Stream deduplication that handles arbitrarily late duplicates and heavily skewed data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulstream.operators.lookup import salted_join
from haulstream.sources.tables import KeyedTable
from haulstream.sources.topics import MESSAGE_ID, deduplicate_messages
from haulstream.staging import materialize_and_measure

# A Spark bitmap holds 2**_BLOCK_BITS bits.
_BLOCK_BITS = 15
_BLOCK_KEYS = ["offset_block", "topic", "msg_partition"]
# Broadcast a batch's bitmaps if at most this many blocks (64 MB) contain a redelivery.
_BROADCAST_BLOCKS = 8192


class SeenOffsets:
    """Tracks the offsets a consumer has processed, using one bitmap per 32,768 offsets of a partition.

    Full bitmaps compress very well, so the state is a few bytes per block. Only bitmaps are shuffled, unless a
    message is duplicated within one batch: then the batch's offsets and the duplicated messages are shuffled too.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, _BLOCK_KEYS)

    def admit(self, batch: DataFrame, label: str) -> DataFrame:
        """Deduplicate messages within the batch and against earlier batches. Replaying a label returns the same rows."""
        block = F.shiftright("msg_offset", _BLOCK_BITS)
        bit = F.pmod("msg_offset", F.lit(2**_BLOCK_BITS))
        messages = batch.dropna(subset=list(MESSAGE_ID)).withColumn(
            _BLOCK_KEYS[0], block
        )
        self._note(messages, block, bit, label)
        unseen = self._with_marks(messages, label).where(
            ~_is_bit_set("_marks.earlier", bit)
        )
        is_duplicate = F.isnotnull("_marks") & _is_bit_set("_marks.repeated", bit)
        unique, duplicates = (
            unseen.where(cond).select(*batch.columns)
            for cond in (~is_duplicate, is_duplicate)
        )
        return unique.union(deduplicate_messages(duplicates))

    def _note(
        self, messages: DataFrame, block: Column, bit: Column, label: str
    ) -> None:
        """Upsert per-block bitmaps: all offsets ``seen``, and this batch's offsets seen ``earlier`` or ``repeated``."""
        # Each task reads contiguous offset ranges, so it builds few bitmaps. After a shuffle by message, every task
        # would build one per block, and both the task count and the block count grow with the batch size.
        incoming = messages.groupBy(*_BLOCK_KEYS).agg(
            F.bitmap_construct_agg(bit).alias("seen"), F.count("*").alias("rows")
        )
        incoming, has_duplicates = materialize_and_measure(
            incoming, F.bool_or(F.col("rows") > F.bitmap_count("seen"))
        )
        existing = self.table.read(
            matching=incoming.select(*_BLOCK_KEYS), before=label, like=incoming
        )
        combined = incoming.select(*_BLOCK_KEYS, "seen").union(
            existing.select(*_BLOCK_KEYS, "seen")
        )

        duplicates = (
            (messages if has_duplicates else messages.limit(0))
            .groupBy(*MESSAGE_ID)
            .count()
            .where("count > 1")
        )
        combined = combined.unionByName(
            duplicates.withColumn(_BLOCK_KEYS[0], block).select(
                *_BLOCK_KEYS, bit.alias("copied")
            ),
            True,
        )
        bitmaps = (
            combined.repartition(*_BLOCK_KEYS)
            .groupBy(*_BLOCK_KEYS)
            .agg(
                F.bitmap_or_agg("seen").alias("seen"),
                F.when(F.count("seen") > 1, F.bitmap_and_agg("seen")).alias("earlier"),
                F.bitmap_construct_agg("copied").alias("repeated"),
            )
        )
        self.table.upsert(bitmaps.withColumn("batch", F.lit(label)), label)

    def _with_marks(self, messages: DataFrame, label: str) -> DataFrame:
        """Add the ``earlier`` and ``repeated`` bitmaps of each message's block as ``_marks``; empty ones are null."""
        updated_blocks = self.table.written(label).where(F.col("batch") == label)
        bitmap_columns = [
            F.when(F.bitmap_count(name) > 0, F.col(name)).alias(name)
            for name in ("earlier", "repeated")
        ]
        bitmaps = updated_blocks.select(
            *_BLOCK_KEYS, F.struct(*bitmap_columns).alias("_marks")
        )
        bitmaps = bitmaps.where(
            F.isnotnull("_marks.earlier") | F.isnotnull("_marks.repeated")
        )
        num_blocks = bitmaps.coalesce(1).count()
        if num_blocks > _BROADCAST_BLOCKS:
            return salted_join(messages, bitmaps, _BLOCK_KEYS, "left")
        # With no bitmaps, limit(0) lets Spark optimize away both this join and the downstream deduplication.
        return messages.join(
            F.broadcast(bitmaps if num_blocks else bitmaps.limit(0)),
            _BLOCK_KEYS,
            "left",
        )


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires ``update`` output mode.

    Unlike a streaming ``dropDuplicates``, this partially aggregates duplicates before the shuffle.
    """
    # In a streaming query, current_timestamp() is the micro-batch timestamp, which is stable across replays.
    timestamped = stream.withColumn("_batch", F.current_timestamp())
    flagged = timestamped.groupBy(*stream.columns).agg(
        (F.min("_batch") == F.max("_batch")).alias("_is_new")
    )
    return flagged.where("_is_new").drop("_is_new")


def _is_bit_set(bitmap: str, bit: Column) -> Column:
    byte = F.conv(
        F.hex(F.substr(bitmap, F.shiftright(bit, 3) + 1, F.lit(1))), 16, 10
    ).cast("int")
    return F.getbit(byte, bit % 8).eqNullSafe(1)
