"""Join helpers that handle skewed keys."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulstream.llm.storage import total

# Maximum row count for broadcasting a narrow table (a few numeric columns).
BROADCAST_ROWS_SETTING = "spark.haulstream.broadcastRows"
_DEFAULT_BROADCAST_ROWS = 1_000_000

_MIN_ROWS_PER_SALT = 32


def is_broadcastable(df: DataFrame, n_rows: int) -> bool:
    """Return whether ``n_rows``, a count of rows or array elements, is within the broadcast threshold."""
    return n_rows <= int(
        df.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(_DEFAULT_BROADCAST_ROWS))
    )


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Hint a broadcast join if ``df`` passes :func:`is_broadcastable`, otherwise a sort-merge join."""
    return F.broadcast(df) if is_broadcastable(df, n_rows) else df.hint("merge")


def shuffle_hash_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Hint a shuffled hash join with ``df`` as the build side, so the other side is streamed without buffering.

    A hash table cannot spill, so fall back to sort-merge unless the rows per partition pass :func:`is_broadcastable`.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.hint(
        "shuffle_hash"
        if is_broadcastable(df, math.ceil(n_rows / n_partitions))
        else "merge"
    )


def salted_join(
    df: DataFrame,
    aggregates: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to staged per-key aggregates, whose ``load`` column holds each key's row count.

    A hot key, one with more rows than half an average shuffle partition, is split into salt buckets by hashing
    ``salt_columns``. Only the list of hot keys is broadcast; it has at most two keys per shuffle partition.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows_per_salt = max(
        _MIN_ROWS_PER_SALT, math.ceil(total(aggregates, "load") / (2 * n_partitions))
    )
    n_salts = F.ceil(F.col("load") / rows_per_salt).cast("int")
    hot_keys = aggregates.where(F.col("load") > rows_per_salt).select(
        *keys, n_salts.alias("salts")
    )
    # The partition id spreads identical rows across salts and is stable across task retries.
    salt = F.pmod(
        F.hash(*salt_columns, F.spark_partition_id()), F.coalesce("salts", F.lit(1))
    )
    salted = (
        df.join(F.broadcast(hot_keys), list(keys), "left")
        .withColumn("salt", salt)
        .drop("salts")
    )
    replicated = aggregates.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    ).drop("load")
    return salted.join(replicated.hint("merge"), [*keys, "salt"], how).drop("salt")
