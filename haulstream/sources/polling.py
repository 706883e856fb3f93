"""Change data capture (CDC) by polling a table on its timestamp column.

Polling cannot detect deletes, and only captures the last of several updates to a row between two polls.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from haulstream.functions.times import epoch_micros, time_literal
from haulstream.operators.ordered import with_window_measures, row_number
from haulstream.sources.files import Folder
from haulstream.sources.journal import Journal

# A live table, or a sequence of snapshots with one per poll.
PollSource = DataFrame | Sequence[DataFrame]

_EPOCH = datetime(1970, 1, 1)
_TICK = timedelta(microseconds=1)

# Extracts with up to this many rows are coalesced to one partition, so they can be sorted without a shuffle.
_SINGLE_TASK_MAX_ROWS = 20_000


def date_column_name(time_column: str) -> str:
    """Return the name of a time column's optional date column. Spark can skip files by date but not by timestamp."""
    return f"{time_column}_day"


def incremental_extract(
    source_df: DataFrame, time_column: str, watermark: datetime | None
) -> DataFrame:
    """Return rows changed strictly after the watermark, or all rows if it is None. The filter is pushed down."""
    date_column = date_column_name(time_column)
    if watermark is None:
        return source_df.drop(date_column)
    pruned_df = (
        source_df.where(F.col(date_column) >= watermark.date())
        if date_column in source_df.columns
        else source_df
    )
    return pruned_df.where(F.col(time_column) > time_literal(watermark)).drop(
        date_column
    )


def order_changes(
    changes_df: DataFrame, order_by: Sequence[str], at_most: int | None = None
) -> DataFrame:
    """Add a 1-based ``send_no`` to the changes, oldest first, without a single-partition sort."""
    return with_window_measures(
        changes_df, [], order_by, at_most=at_most, send_no=row_number()
    ).select("send_no", *changes_df.columns)


def advance_watermark(
    watermark: datetime | None, max_timestamp: datetime | None
) -> datetime | None:
    """Return the watermark after a poll. It never decreases, and an empty poll leaves it unchanged."""
    return max(filter(None, [watermark, max_timestamp]), default=None)


@dataclass(frozen=True)
class Poll:
    """The rows extracted by one poll, with the watermarks before and after it."""

    number: int
    label: str
    rows: DataFrame
    row_count: int
    mark: datetime | None
    new_mark: datetime | None


class Poller:
    """Polls a table and checkpoints its progress to a directory.

    Each poll persists its extract, delivers it, and only then commits the watermark. After a restart, the same
    extract is redelivered under the same label, even if the table has since changed. A ``lookback`` extends
    each poll that far before the watermark to capture rows that were committed late.

    Empty polls are not delivered, and for a live table they are not checkpointed either. The first poll is the
    exception: it is always delivered so that the sinks are created.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        time_column: str,
        lookback: timedelta = timedelta(0),
        first_mark: datetime | None = None,
    ):
        self.time_column = time_column
        self.lookback = lookback
        self._extracts = Journal(Folder(spark, f"{path}/extracts"), "extract")
        self._marks = Journal(Folder(spark, f"{path}/marks"), "mark")
        if not len(self._marks):
            self._store(0, first_mark)

    def position(self) -> tuple[int, datetime | None]:
        """Return the next poll number and the committed watermark."""
        checkpoint = self._marks.last_note()
        return checkpoint["poll"], checkpoint["mark"] and datetime.fromisoformat(
            checkpoint["mark"]
        )

    def unread(self, source_df: DataFrame, watermark: datetime | None) -> DataFrame:
        """Return the rows changed after the watermark, including those in the lookback window."""
        return incremental_extract(
            source_df, self.time_column, watermark and watermark - self.lookback
        )

    def poll(self, source_df: DataFrame, deliver: Callable[[Poll], None]) -> Poll:
        """Poll the table once and pass the changes to ``deliver``, which should write under the poll's label."""
        poll_number, watermark = self.position()
        changes_df = self.unread(source_df, watermark)
        if len(self._extracts) == poll_number:
            observation = Observation()
            metrics = F.count("*").alias("rows"), epoch_micros(
                F.max(self.time_column)
            ).alias("newest")
            with self._extracts.entry() as (staging_name, metadata):
                changes_df.observe(observation, *metrics).write.parquet(
                    self._extracts.folder.child(staging_name)
                )
                metadata |= observation.get
        extract_stats = self._extracts.last_note()
        extract_df = source_df.sparkSession.read.schema(changes_df.schema).parquet(
            self._extracts.path(poll_number)
        )
        extract_df = (
            extract_df.coalesce(1)
            if extract_stats["rows"] <= _SINGLE_TASK_MAX_ROWS
            else extract_df
        )
        max_timestamp = (
            None
            if extract_stats["newest"] is None
            else _EPOCH + extract_stats["newest"] * _TICK
        )
        poll = Poll(
            poll_number,
            f"poll-{poll_number}",
            extract_df,
            extract_stats["rows"],
            watermark,
            advance_watermark(watermark, max_timestamp),
        )
        if poll.row_count or not poll_number:
            deliver(poll)
        self._store(poll_number + 1, poll.new_mark)
        return poll

    def catch_up(self, source: PollSource, deliver: Callable[[Poll], None]) -> None:
        """Poll a live table once, or poll each snapshot that has not been processed yet."""
        poll_number, watermark = self.position()
        if not isinstance(source, DataFrame):
            for snapshot_df in source[poll_number:]:
                self.poll(snapshot_df, deliver)
        elif (
            not poll_number
            or len(self._extracts) > poll_number
            or not self.unread(source, watermark).isEmpty()
        ):
            self.poll(source, deliver)

    def _store(self, poll_number: int, watermark: datetime | None) -> None:
        with self._marks.entry() as (_, metadata):
            metadata |= {
                "poll": poll_number,
                "mark": watermark and watermark.isoformat(),
            }
