"""Operations on keyed tables: last-write-wins upserts, partial updates and appends with generated ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulstream.operators.ordered import with_window_measures, row_number


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest row per key by ``order_by`` (nulls first), plus ``aggregates`` over all of the key's rows.

    Implemented as an aggregation, so hot keys are reduced before the shuffle and streaming input is supported.
    """
    value_columns = [name for name in df.columns if name not in keys]
    latest = F.max_by(F.struct(*value_columns), F.struct(*order_by)).alias("_latest")
    return (
        df.groupBy(*keys)
        .agg(latest, *[aggregate.alias(name) for name, aggregate in aggregates.items()])
        .select(
            *[name if name in keys else f"_latest.`{name}`" for name in df.columns],
            *aggregates,
        )
    )


def keyed_upsert(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Upsert ``changes`` into ``target`` by key, overwriting entire rows, including with nulls.

    The latest row by ``order_by`` is kept. Ties are resolved in favour of ``changes``.
    """
    combined = target.withColumn("_is_new", F.lit(False)).unionByName(
        changes.withColumn("_is_new", F.lit(True))
    )
    return latest_per_key(combined, keys, [*order_by, "_is_new"]).drop("_is_new")


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join ``df`` to ``keys_df`` on all columns of ``keys_df``, using null-safe equality."""
    distinct_keys = keys_df.distinct().select(
        F.struct(*keys_df.columns).alias("_wanted")
    )
    return df.join(
        distinct_keys, F.struct(*keys_df.columns) == F.col("_wanted"), "left_semi"
    )


def apply_updates(
    target: DataFrame,
    updates: DataFrame,
    key: str,
    order_by: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Overwrite ``columns`` from each key's latest update, including nulls, and add the key's ``update_count``.

    Updates for keys that are not in ``target`` are ignored.
    """
    latest_updates = updates.groupBy(key).agg(
        F.max_by(F.struct(*columns), F.struct(*order_by)).alias("_update"),
        F.count("*").alias("update_count"),
    )
    update = F.col("_update")
    return (
        target.join(latest_updates, key, "left")
        .withColumns(
            {
                name: F.when(update.isNotNull(), update[name]).otherwise(F.col(name))
                for name in columns
            }
        )
        .select(
            *target.columns, F.coalesce("update_count", F.lit(0)).alias("update_count")
        )
    )


def max_id(df: DataFrame, id_column: str) -> int:
    """Return the maximum id, or 0 for an empty table."""
    return df.agg(F.coalesce(F.max(id_column), F.lit(0))).first()[0]


def assign_ids(
    target: DataFrame, new_rows: DataFrame, id_column: str, order_by: Sequence[str]
) -> DataFrame:
    """Assign consecutive ids to ``new_rows``, sorted by ``order_by``, starting after the maximum id in ``target``."""
    numbered = with_window_measures(new_rows, [], order_by, **{id_column: row_number()})
    return numbered.withColumn(id_column, F.col(id_column) + max_id(target, id_column))


def append_with_ids(
    target: DataFrame, new_rows: DataFrame, id_column: str, order_by: Sequence[str]
) -> DataFrame:
    """Append ``new_rows`` to ``target`` with generated ids. Gaps in the existing ids are not filled."""
    return target.unionByName(
        assign_ids(target, new_rows, id_column, order_by), allowMissingColumns=True
    )
