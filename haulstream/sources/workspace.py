"""A directory that holds the tables, topics and checkpoints of one job."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from haulstream.sources.tables import AppendTable, KeyedTable, read_stored_table
from haulstream.sources.topics import FileTopic
from haulstream.staging import new_path


@dataclass(frozen=True)
class Workspace:
    """Opens tables and topics by name under ``root``. Nothing is created until the first write."""

    spark: SparkSession
    root: str

    @classmethod
    def new(cls, spark: SparkSession, prefix: str) -> Workspace:
        """Return a workspace at a unique path in the session's shared directory."""
        return cls(spark, new_path(spark, prefix))

    def path(self, name: str) -> str:
        """Return the path of a directory in the workspace."""
        return f"{self.root}/{name}"

    def table(self, name: str) -> AppendTable:
        """Open an append-only table."""
        return AppendTable(self.spark, self.path(name))

    def keyed_table(
        self, name: str, keys: Sequence[str], sequence: str | None = None
    ) -> KeyedTable:
        """Open a table with one row per key."""
        return KeyedTable(self.spark, self.path(name), keys, sequence)

    def read(self, name: str) -> DataFrame:
        """Read the current rows of an append-only or keyed table."""
        return read_stored_table(self.spark, self.path(name))

    def topic(self, name: str) -> FileTopic:
        """Open a file-backed topic."""
        return FileTopic(self.spark, self.path(name), name)
