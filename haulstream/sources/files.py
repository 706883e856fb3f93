"""File system utilities for tables and topics. They work on any path that Spark can read."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

# Limits both the work per micro-batch and the size of its file list.
FILES_PER_BATCH = 10_000


def stream_files(
    spark: SparkSession, path: str, file_format: str, schema: str
) -> DataFrame:
    """Stream all files under ``path``, including those that arrive with an old modification time."""
    options = {
        "recursiveFileLookup": True,
        "maxFilesPerTrigger": FILES_PER_BATCH,
        "maxFileAge": "36500d",
    }
    return (
        spark.readStream.format(file_format)
        .schema(schema)
        .options(**options)
        .load(path)
    )


class Folder:
    """A directory on a file system that supports atomic rename, which streaming checkpoints also require."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._hadoop_path(self.path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def child(self, name: str) -> str:
        """Return the path of a child entry."""
        return f"{self.path}/{name}"

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._fs.exists(self._root)

    def create(self) -> None:
        """Create the directory if the path does not exist."""
        if not self.exists():
            self._fs.mkdirs(self._root)

    def has(self, name: str) -> bool:
        """Return whether the child entry exists."""
        return self._fs.exists(self._locate(name))

    def has_any(self, prefix: str) -> bool:
        """Return whether any entry name starts with ``prefix``. Listing stops at the first match."""
        entries = self._fs.listStatusIterator(self._root) if self.exists() else None
        while entries and entries.hasNext():
            if entries.next().getPath().getName().startswith(prefix):
                return True
        return False

    def size(self, name: str = "") -> int:
        """Return the recursive size in bytes of an entry, or of this path if no name is given."""
        return self._fs.getContentSummary(self._locate(name)).getLength()

    @contextmanager
    def staged(self, name: str) -> Iterator[str]:
        """Yield a hidden staging name to write to, and rename it to ``name`` if the block succeeds.

        Spark's readers skip hidden paths, so they never see a partial write.
        """
        staging_name = f"_staging-{uuid.uuid4().hex}"
        yield staging_name
        if "/" in name:
            self._fs.mkdirs(self._locate(name).getParent())
        if self.has(name) or not self._fs.rename(
            self._locate(staging_name), self._locate(name)
        ):
            raise FileExistsError(
                f"Could not commit {self.child(name)}; is another job writing there?"
            )

    @contextmanager
    def rewritten(self, staging_name: str) -> Iterator[str]:
        """Move :meth:`staged` output aside for a rewrite and yield its temporary path, which is deleted on success."""
        temp_name = f"_staging-{uuid.uuid4().hex}"
        self._fs.rename(self._locate(staging_name), self._locate(temp_name))
        yield self.child(temp_name)
        self._fs.delete(self._locate(temp_name), True)

    def read_json(self, name: str) -> Any:
        """Read and parse a small JSON file."""
        stream = self._fs.open(self._locate(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, name: str, value: Any) -> None:
        """Atomically create a small JSON file."""
        with self.staged(name) as staging_name:
            stream = self._fs.create(self._locate(staging_name), False)
            try:
                stream.write(json.dumps(value).encode())
            finally:
                stream.close()

    def _locate(self, name: str) -> JavaObject:
        return self._hadoop_path(self.child(name))
