"""Skew-aware joins between a large DataFrame and a lookup table that grows with the data.

Adaptive query execution detects skew by compressed size, so it can miss a hot key whose rows are duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulstream.sources.files import Folder

# Broadcast a lookup table if its total file size is within this threshold.
BROADCAST_SETTING = "spark.haulstream.broadcastBytes"
_BROADCAST_BYTES = 10 * 1024 * 1024

# Keys with at least this fraction of the rows are salted, which caps the number of hot keys at 1,000.
_HOT_KEY_FRACTION = 0.001
_MIN_HOT_KEY_ROWS = 256

SALT = "_salt"


class HotKeys:
    """A bounded set of hot keys to salt across all shuffle partitions. Join on the keys and :data:`SALT`."""

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        key_hashes: Sequence[int],
        num_salts: int | None = None,
    ):
        self._is_hot = _key_hash(rows, keys).isin(list(key_hashes))
        self._salts = num_salts or _shuffle_partitions(rows)

    @classmethod
    def listed(cls, hot_keys_df: DataFrame, keys: Sequence[str]) -> HotKeys:
        """Collect hot keys from a small DataFrame, such as the groups that exceed :func:`hot_key_threshold`."""
        return cls(
            hot_keys_df,
            keys,
            [
                key_hash
                for (key_hash,) in hot_keys_df.select(
                    _key_hash(hot_keys_df, keys)
                ).collect()
            ],
        )

    def spread(self, rows: DataFrame, salt_by: Column) -> DataFrame:
        """Salt the large side of a join using ``salt_by``, an integer expression that varies within a key."""
        return rows.withColumn(
            SALT, F.when(self._is_hot, F.pmod(salt_by, self._salts)).otherwise(0)
        )

    def repeat(self, lookup: DataFrame) -> DataFrame:
        """Replicate each hot key's lookup rows once per salt value."""
        max_salt = F.when(self._is_hot, self._salts - 1).otherwise(0)
        return lookup.withColumn(SALT, F.explode(F.sequence(F.lit(0), max_salt)))


def hot_key_threshold(rows: DataFrame, row_count: int) -> int:
    """Return the number of rows above which a key is hot. At most two keys per shuffle partition can exceed it."""
    return max(_MIN_HOT_KEY_ROWS, row_count // (2 * _shuffle_partitions(rows)))


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    unjoined: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Perform an ``inner`` or ``left`` join to a file-backed lookup table, such as a materialized result.

    A small lookup is broadcast. Otherwise a frequent-items sketch finds the hot keys in ``rows``, which are salted
    across all shuffle partitions; only their lookup rows are replicated. Streams cannot be sketched and join unsalted.
    When chaining joins, pass the input of the first as ``unjoined`` so the sketch does not recompute earlier joins.
    """
    if _is_broadcastable(lookup):
        return rows.join(F.broadcast(lookup), list(keys), how)
    if rows.isStreaming:
        return rows.join(lookup, list(keys), how)
    return salted_join(rows, lookup, keys, how, unjoined, tasks)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    unjoined: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Join to a lookup table that is too large to broadcast, salting hot keys. See :func:`lookup_join`.

    Forces a sort-merge join, because Spark estimates exploded rows at the size of their source files and would
    otherwise collect them all on the driver to broadcast them. Callers that know the row count can set ``tasks``
    higher than the session's shuffle partition count.
    """
    tasks = tasks and max(tasks, _shuffle_partitions(rows))
    sketch_input = rows if unjoined is None else unjoined
    (key_hashes,) = (
        sketch_input.select(_key_hash(rows, keys).alias("key"))
        .stat.freqItems(["key"], _HOT_KEY_FRACTION)
        .first()
    )
    hot_keys = HotKeys(rows, keys, key_hashes, tasks)
    # Salt by input partition id, which distributes duplicate rows and is stable across task retries.
    salted = hot_keys.spread(rows, F.spark_partition_id())
    replicated = hot_keys.repeat(lookup)
    if tasks:
        salted = salted.repartition(tasks, *keys, SALT)
        replicated = replicated.repartition(tasks, *keys, SALT)
    return salted.join(replicated.hint("merge"), [*keys, SALT], how).drop(SALT)


def _key_hash(rows: DataFrame, keys: Sequence[str]) -> Column:
    return F.xxhash64(*[F.col(name).cast(rows.schema[name].dataType) for name in keys])


def _shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _is_broadcastable(lookup: DataFrame) -> bool:
    spark = lookup.sparkSession
    files = lookup.inputFiles()
    max_bytes = int(spark.conf.get(BROADCAST_SETTING, str(_BROADCAST_BYTES)))
    file_sizes = (Folder(spark, unquote(file)).size() for file in files)
    return bool(files) and all(
        total_bytes <= max_bytes for total_bytes in accumulate(file_sizes)
    )
