"""Helpers for staging intermediate tables in the shared folder and accessing that folder from tasks."""

from __future__ import annotations

import os
from typing import Any
from urllib.parse import urlsplit

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulstream.session import temporary_defaults
from haulstream.staging import materialize

_SPARK_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    # Upstream shuffle files are no longer needed once the table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def stage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared folder so that executor loss does not trigger upstream recomputation."""
    with temporary_defaults(df.sparkSession, _SPARK_SETTINGS):
        return materialize(df)


def total(df: DataFrame, column: Column | str) -> Any:
    """Return the sum of ``column``, or 0 if ``df`` is empty."""
    return df.agg(F.sum(column)).first()[0] or 0


def qualify_path(spark: SparkSession, path: str) -> str:
    """Resolve ``path`` to a fully qualified URI using Spark's Hadoop configuration."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return (
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(hadoop_path)
        .toUri()
        .toASCIIString()
    )


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI or local path to an Arrow file system and a path within it."""
    return fs.FileSystem.from_uri(uri if urlsplit(uri).scheme else os.path.abspath(uri))
