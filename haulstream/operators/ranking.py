"""Sorting and top-k operators with deterministic tie-breaking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sort_by_metric(df: DataFrame, metric: str, keys: Sequence[str]) -> DataFrame:
    """Sort by ``metric`` descending with nulls last, breaking ties by ``keys`` ascending."""
    return df.orderBy(
        F.desc_nulls_last(metric), *[F.asc_nulls_first(key) for key in keys]
    )


def top_k(df: DataFrame, metric: str, keys: Sequence[str], k: int) -> DataFrame:
    """Return the top ``k`` rows in :func:`sort_by_metric` order, with a 1-based ``rank_no``.

    Each task keeps only its local top ``k``, which avoids a full sort, and only ``k`` rows are ranked.
    """
    sort_entry = F.struct(
        F.isnull(metric), -F.col(metric), F.struct(*keys), F.struct("*").alias("row")
    )
    top_df = (
        sort_by_metric(df, metric, keys)
        .limit(k)
        .agg(F.sort_array(F.collect_list(sort_entry)).alias("entries"))
    )
    return top_df.select(F.posexplode("entries.row")).select(
        (F.col("pos") + 1).alias("rank_no"), "col.*"
    )


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the top ``k`` rows per group with their ``rank_no``. Spark applies the group limit before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank_no", rank).where(F.col("rank_no") <= k)
