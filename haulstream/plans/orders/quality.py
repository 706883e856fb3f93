"""Order data quality: rejected rows, timestamp repair and timeline consistency checks."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulstream.feeds import orders as feed
from haulstream.functions.cells import (
    canonical_uuid,
    parse_formatted_timestamp,
    parse_timestamp,
)
from haulstream.sources.datasets import read_table
from haulstream.sources.workspace import Workspace
from haulstream.staging import materialize

# Alternative timestamp formats used by shops.
REPAIR_FORMATS = ("MM/dd/yyyy HH:mm", "yyyy/MM/dd HH:mm:ss", "yyyyMMddTHHmmss")


def order_rejects(raw_df: DataFrame) -> DataFrame:
    """Return the export rows that fail validation, with the first invalid field and the number of invalid fields."""
    checks = [
        F.struct(
            F.lit(name).alias("field_name"),
            error.alias("reason"),
            F.col("source")[name].alias("raw_value"),
        )
        for name, error in feed.field_validation_errors().items()
    ]
    failed_checks = F.filter(
        F.array(*checks), lambda check: check["reason"].isNotNull()
    )
    return (
        feed.get_invalid_rows(raw_df)
        .select("source", failed_checks.alias("faults"))
        .withColumn("first", F.get("faults", 0))
        .select("source.*", "first.*", F.size("faults").alias("failed_fields"))
    )


def repair_order_times(
    raw_df: DataFrame, formats: Sequence[str] = REPAIR_FORMATS
) -> DataFrame:
    """Return export rows rejected only for unparseable timestamps, converting values that match ``formats`` to ISO.

    ``repaired_cells`` counts the converted values. Rows flagged ``recovered`` have no errors left and can be loaded.
    """
    errors = feed.field_validation_errors()
    has_valid_ids = errors["order_id"].isNull() & errors["customer_id"].isNull()
    repairable = feed.get_invalid_rows(raw_df).where(
        has_valid_ids & (F.col(feed.PURCHASED_AT) != feed.PLACEHOLDER)
    )
    unparseable_count = sum(
        errors[name].isNotNull().cast("int") for name in feed.TIMESTAMP_COLUMNS
    )
    repairs = F.array(
        *[
            parse_formatted_timestamp(F.col(name), formats).cast("string")
            for name in feed.TIMESTAMP_COLUMNS
        ]
    )
    with_repairs = repairable.select(
        "source.*", unparseable_count.alias("unreadable"), repairs.alias("repairs")
    )

    repaired_count = F.size(F.array_compact("repairs"))
    timestamp_cols = {
        name: F.coalesce(F.get("repairs", i), name)
        for i, name in enumerate(feed.TIMESTAMP_COLUMNS)
    }
    status_cols = {
        "repaired_cells": repaired_count,
        "recovered": repaired_count == F.col("unreadable"),
    }
    return with_repairs.withColumns(timestamp_cols | status_cols).drop(
        "unreadable", "repairs"
    )


def order_timeline_audit(orders: DataFrame) -> DataFrame:
    """Check stage timestamps against each other and the order status. Return one row per order and failed check."""
    stages = [
        F.col(name)
        for name in (
            feed.PURCHASED_AT,
            feed.APPROVED_AT,
            feed.SHIPPED_AT,
            feed.DELIVERED_AT,
        )
    ]
    stage_pairs = list(combinations(stages, 2))
    is_delivered = F.col("order_status").eqNullSafe("delivered")
    has_delivery_time = F.isnotnull(feed.DELIVERED_AT)
    checks = {
        "out_of_order": reduce(
            or_, [later < earlier for earlier, later in stage_pairs]
        ),
        "skipped_stage": reduce(
            or_,
            [earlier.isNull() & later.isNotNull() for earlier, later in stage_pairs],
        ),
        "delivered_without_time": is_delivered & ~has_delivery_time,
        "time_without_delivered": has_delivery_time & ~is_delivered,
    }
    finding = F.explode(
        F.array(*[F.when(condition, name) for name, condition in checks.items()])
    )
    return orders.select("order_id", finding.alias("finding"), "order_status").where(
        F.isnotnull("finding")
    )


def run_order_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid order rows and report the first invalid field of each."""
    quarantine = Workspace.new(spark, "order-rejects").table("rejects")
    quarantine.append(
        order_rejects(read_table(spark, data_dir, "orders_raw")), "export"
    )
    return quarantine.read().select(
        "row_id", "field_name", "reason", "raw_value", "failed_fields"
    )


def run_order_time_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair orders rejected only for their timestamp format and stage the recovered rows for loading."""
    workspace = Workspace.new(spark, "order-repair")
    repair_results = materialize(
        repair_order_times(read_table(spark, data_dir, "orders_raw"))
    )
    workspace.table("recovered").append(
        repair_results.where(F.col("recovered")), "export"
    )
    workspace.table("still-rejected").append(
        repair_results.where(~F.col("recovered")), "export"
    )
    return repair_results.select(
        "row_id",
        canonical_uuid(F.col("order_id")).alias("order_id"),
        *[parse_timestamp(F.col(name)).alias(name) for name in feed.TIMESTAMP_COLUMNS],
        "repaired_cells",
        "recovered",
    )


def run_order_timeline_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored orders whose timestamps are inconsistent with each other or with the order status."""
    return order_timeline_audit(feed.read_orders(spark, data_dir))
