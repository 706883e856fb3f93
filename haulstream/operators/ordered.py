"""Ordered window measures that stay parallel under key skew.

A plain ``Window.partitionBy(key)`` sends all rows of a key to one task. This module range-partitions rows into
balanced slices at sampled ``(key, order)`` boundaries and runs the window per key and slice. Only keys that span a
boundary need values from other slices. That yields at most two summary rows per slice, which are accumulated in
order and broadcast back. Sampling affects only partition balance, never the result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from haulstream.staging import materialize

# Inputs of up to this many rows use a plain window, which runs as a single task if there are no partition keys.
PLAIN_WINDOW_SETTING = "spark.haulstream.plainWindowRows"
_PLAIN_WINDOW_ROWS_WITH_KEYS = 50_000
_PLAIN_WINDOW_ROWS_WITHOUT_KEYS = 5_000

# Caps the size of the boundary array, the sample and the broadcast summaries, regardless of input size.
MAX_SLICES = 32_768
_MIN_SLICES = 8
_SAMPLES_PER_SLICE = 32


@dataclass(frozen=True)
class WindowMeasure:
    """A window measure decomposed into a slice-local value and a carry from other slices.

    ``within`` computes the local value. ``summary`` aggregates a slice, and ``carry`` accumulates the summaries across
    the group's slices. ``combine`` merges the local value with the carry, which is null for a group with no boundary.
    """

    within: Callable[[WindowSpec], Column]
    summary: Column
    carry: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def row_number() -> WindowMeasure:
    """Return a measure for the 1-based row number within the group."""
    return WindowMeasure(
        lambda rows: F.row_number().over(rows).cast("long"),
        F.count("*"),
        _sum_before,
        _add_carry,
    )


def running_sum(value: Column) -> WindowMeasure:
    """Return a measure for the cumulative sum of a non-null ``value``, including the current row."""
    return WindowMeasure(
        lambda rows: F.sum(value).over(rows.rowsBetween(Window.unboundedPreceding, 0)),
        F.sum(value),
        _sum_before,
        _add_carry,
    )


def group_sum(value: Column) -> WindowMeasure:
    """Return a measure for the sum of ``value`` over the entire group."""
    return WindowMeasure(
        lambda rows: _sum_all(value, rows),
        F.sum(value),
        _sum_all,
        lambda own, group_total: F.coalesce(group_total, own),
    )


def max_before(value: Column) -> WindowMeasure:
    """Return a measure for the maximum ``value`` over the group's preceding rows; null for the first row."""
    return WindowMeasure(
        lambda rows: _max_before(value, rows), F.max(value), _max_before, F.greatest
    )


def previous_row(*columns: str) -> WindowMeasure:
    """Return a lag measure with the previous row's ``columns`` as a struct; null for the first row."""
    row = F.struct(*columns)
    return WindowMeasure(
        F.lag(row).over,
        F.max_by(row, "_position"),
        lambda last_row, slice_window: F.lag(last_row).over(slice_window),
        F.coalesce,
    )


def next_row(*columns: str) -> WindowMeasure:
    """Return a lead measure with the next row's ``columns`` as a struct; null for the last row."""
    row = F.struct(*columns)
    return WindowMeasure(
        F.lead(row).over,
        F.min_by(row, "_position"),
        lambda first_row, slice_window: F.lead(first_row).over(slice_window),
        F.coalesce,
    )


def with_window_measures(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    at_most: int | None = None,
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, partitioned by ``keys`` and sorted ascending by ``order_by``.

    Without keys, all rows form one group. ``order_by`` must be unique within a group. The key and sort columns
    are read several times, so ``rows`` must be deterministic, and materialized if it is expensive to compute.
    Pass a known upper bound on the row count as ``at_most`` to skip the count.
    """
    row_count = rows.count() if at_most is None else at_most
    num_slices = _slice_count(rows.sparkSession, row_count, has_keys=bool(keys))
    if num_slices == 1:
        group_window = Window.partitionBy(*keys).orderBy(*order_by)
        return rows.withColumns(
            {name: measure.within(group_window) for name, measure in measures.items()}
        )

    group_key = F.struct(*keys) if keys else F.lit(0)
    keyed_rows = rows.withColumn("_group", group_key).withColumn(
        "_position", F.struct("_group", *order_by)
    )
    boundaries = _sample_slice_boundaries(
        keyed_rows, min(1.0, num_slices * _SAMPLES_PER_SLICE / row_count), num_slices
    )

    sliced = (
        _with_slice(keyed_rows, boundaries, num_slices)
        .drop("_group", "_position")
        .repartitionById(num_slices, "_slice")
    )
    local_window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    return (
        sliced.withColumns(
            {name: measure.within(local_window) for name, measure in measures.items()}
        )
        .withColumn("_group", group_key)
        .join(
            F.broadcast(
                _compute_slice_carries(keyed_rows, boundaries, num_slices, measures)
            ),
            ["_group", "_slice"],
            "left",
        )
        .withColumns(
            {
                name: m.combine(F.col(name), F.col("_carry")[name])
                for name, m in measures.items()
            }
        )
        .select(*rows.columns, *measures)
    )


def _slice_count(spark: SparkSession, row_count: int, has_keys: bool) -> int:
    """Return the number of slices: one for small inputs, scaling up to two per shuffle partition."""
    default = (
        _PLAIN_WINDOW_ROWS_WITH_KEYS if has_keys else _PLAIN_WINDOW_ROWS_WITHOUT_KEYS
    )
    plain_window_limit = int(spark.conf.get(PLAIN_WINDOW_SETTING, str(default)))
    if row_count <= plain_window_limit:
        return 1
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(
        _MIN_SLICES * row_count // plain_window_limit,
        2 * shuffle_partitions,
        MAX_SLICES,
    )


def _sample_slice_boundaries(
    keyed_rows: DataFrame, fraction: float, num_slices: int
) -> DataFrame:
    """Return one row with a sorted array of fewer than ``num_slices`` evenly spaced boundaries, materialized for stability."""
    sample = keyed_rows.select("_position").sample(fraction, seed=0)
    sorted_sample = sample.agg(
        F.sort_array(F.collect_list("_position")).alias("sample")
    )
    step = F.ceil(F.size("sample") / num_slices)
    return materialize(
        sorted_sample.select(
            F.filter(
                "sample", lambda _, index: (index > 0) & (index % step == 0)
            ).alias("cuts")
        )
    )


def _with_slice(
    keyed_rows: DataFrame, boundaries: DataFrame, num_slices: int
) -> DataFrame:
    """Add ``_slice``, the number of boundaries at or before the row, using a binary search unrolled for codegen."""
    boundary_array = boundaries.scalar()
    slice_id = F.col("_slice")
    sliced = keyed_rows.withColumn("_slice", F.lit(0))
    for stride in (
        1 << power for power in reversed(range((num_slices - 1).bit_length()))
    ):
        is_at_or_after = F.get(boundary_array, slice_id + stride - 1) <= F.col(
            "_position"
        )
        sliced = sliced.withColumn(
            "_slice", slice_id + F.when(is_at_or_after, stride).otherwise(0)
        )
    return sliced


def _compute_slice_carries(
    keyed_rows: DataFrame,
    boundaries: DataFrame,
    num_slices: int,
    measures: dict[str, WindowMeasure],
) -> DataFrame:
    """Compute the carry values for each slice of every group that contains a slice boundary."""
    boundary_groups = boundaries.select(F.explode("cuts._group").alias("_group"))
    summaries = (
        _with_slice(
            keyed_rows.join(F.broadcast(boundary_groups), "_group", "left_semi"),
            boundaries,
            num_slices,
        )
        .groupBy("_group", "_slice")
        .agg(*[measure.summary.alias(name) for name, measure in measures.items()])
    )
    slice_window = Window.partitionBy("_group").orderBy("_slice")
    carry = F.struct(
        *[
            measure.carry(F.col(name), slice_window).alias(name)
            for name, measure in measures.items()
        ]
    )
    return summaries.select("_group", "_slice", carry.alias("_carry"))


def _sum_before(value: Column, window: WindowSpec) -> Column:
    return F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1))


def _sum_all(value: Column, window: WindowSpec) -> Column:
    return F.sum(value).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )


def _max_before(value: Column, window: WindowSpec) -> Column:
    return F.max(value).over(window.rowsBetween(Window.unboundedPreceding, -1))


def _add_carry(own: Column, carried: Column) -> Column:
    return own + F.coalesce(carried, F.lit(0))
