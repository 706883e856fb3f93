"""Staging directories on shared storage, and intermediate results that survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from haulstream.session import temporary_defaults


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session falls back to a temporary one."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="haulstream-"))
    return context.getCheckpointDir()


def new_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared directory and read them back.

    This truncates the lineage, enables column pruning downstream, and gives the planner accurate size
    statistics, so it broadcasts the result only if it is actually small.
    """
    path = new_path(rows.sparkSession, "stage")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_and_measure(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Run :func:`materialize` and compute the aggregate ``metric`` in the same pass."""
    observation = Observation()
    materialized = materialize(rows.observe(observation, metric.alias("value")))
    return materialized, observation.get["value"]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block, e.g. to write to several sinks. Lost cache blocks are recomputed."""
    # Compression costs more time than it saves for rows that are read only twice.
    with temporary_defaults(
        rows.sparkSession, {"spark.sql.inMemoryColumnarStorage.compressed": "false"}
    ):
        try:
            yield rows.persist()
        finally:
            rows.unpersist()
