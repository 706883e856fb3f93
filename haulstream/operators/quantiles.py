"""Exact quantiles per group. Avoids Spark's ``percentile``, which buffers all values of a group in one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulstream.operators.ordered import group_sum, with_window_measures, running_sum
from haulstream.staging import materialize

# Maps a group's size to a zero-based, possibly fractional index into its sorted values.
QuantilePosition = Callable[[Column], Column]


def interpolated_quantile(probability: float) -> QuantilePosition:
    """Return the position of the continuous quantile, which may fall between two values."""
    return lambda count: (count - 1) * probability


def nearest_rank_quantile(numerator: int, denominator: int) -> QuantilePosition:
    """Return the position of the smallest value with at least ``numerator / denominator`` of the group at or below it."""
    return lambda count: F.ceil(count * numerator / denominator) - 1


def exact_quantiles(
    rows: DataFrame, keys: Sequence[str], value: Column, **places: QuantilePosition
) -> DataFrame:
    """Return ``value_count`` and one quantile column per entry in ``places`` for each group with non-null values."""
    value_counts = rows.groupBy(*keys, value.alias("value")).agg(
        F.count("*").alias("copies")
    )
    cumulative_counts = with_window_measures(
        materialize(value_counts).where(F.isnotnull("value")),
        keys,
        ["value"],
        through=running_sum(F.col("copies")),
        total=group_sum(F.col("copies")),
    )

    def value_at(index: Column) -> Column:
        contains_index = (F.col("through") - F.col("copies") <= index) & (
            index < F.col("through")
        )
        return F.max(F.when(contains_index, F.col("value")))

    def compute_quantile(position: QuantilePosition) -> Column:
        index = position(F.col("total"))
        lower = value_at(F.floor(index))
        upper = value_at(F.ceil(index))
        weight = F.max(index % 1)
        return F.when(lower == upper, lower).otherwise(
            lower * (1 - weight) + upper * weight
        )

    return cumulative_counts.groupBy(*keys).agg(
        F.sum("copies").alias("value_count"),
        *[compute_quantile(position).alias(name) for name, position in places.items()],
    )
