"""Order feed: convert raw export rows to wire records, and wire records to typed orders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulstream.functions.cells import canonical_uuid, is_uuid, parse_timestamp
from haulstream.functions.records import composite_key
from haulstream.functions.times import (
    days_between,
    month_start,
    order_hour,
    order_weekday,
)
from haulstream.operators import cleaning
from haulstream.operators.cleaning import ValidationResult
from haulstream.operators.keyed import latest_per_key
from haulstream.sources.datasets import read_table

TOPIC = "ecommerce-orders"

PURCHASED_AT = "order_purchase_timestamp"
APPROVED_AT = "order_approved_at"
SHIPPED_AT = "order_delivered_carrier_date"
DELIVERED_AT = "order_delivered_customer_date"
ESTIMATED_DELIVERY_AT = "order_estimated_delivery_date"

KEY_COLUMNS = ("order_id",)
ID_COLUMNS = ("order_id", "customer_id")
TIMESTAMP_COLUMNS = (
    PURCHASED_AT,
    APPROVED_AT,
    SHIPPED_AT,
    DELIVERED_AT,
    ESTIMATED_DELIVERY_AT,
)

# Order fields, in wire schema order. All are non-nullable strings in that schema.
FIELDS = (*ID_COLUMNS, "order_status", *TIMESTAMP_COLUMNS)
COLUMNS = (*FIELDS, "orderhour", "orderdayofweek")

# Sentinel for missing strings in wire records.
PLACEHOLDER = "UNKNOWN"


def clean_orders(
    raw_df: DataFrame, extra_cols: Sequence[str | Column] = ()
) -> DataFrame:
    """Select ``extra_cols`` and the order fields, converting the fields to strings and missing values to null."""
    return cleaning.replace_tokens_with_null(
        cleaning.stringify_codes(raw_df.select(*extra_cols, *FIELDS), FIELDS), FIELDS
    )


def fill_null_fields(df: DataFrame) -> DataFrame:
    """Fill null order fields with the placeholder."""
    return cleaning.fill_required(df, FIELDS, PLACEHOLDER)


def prepare_orders(
    raw_df: DataFrame, extra_cols: Sequence[str | Column] = ()
) -> DataFrame:
    """Conform raw rows to the wire schema and add ``msg_key``. The consumer validates IDs and timestamps."""
    key = composite_key(F.col("order_id"), F.col("customer_id"))
    return fill_null_fields(clean_orders(raw_df, extra_cols)).withColumn("msg_key", key)


def field_validation_errors() -> dict[str, Column]:
    """Map each ID and timestamp field to its error: ``missing``, ``bad_uuid``, ``bad_time``, or null if valid."""

    def validate_field(name: str) -> Column:
        value = F.col(name)
        missing_check = F.when(
            F.coalesce(value == PLACEHOLDER, F.lit(True)),
            "missing" if name in (*ID_COLUMNS, PURCHASED_AT) else None,
        )
        if name in ID_COLUMNS:
            return missing_check.when(~is_uuid(value), "bad_uuid")
        return missing_check.when(parse_timestamp(value).isNull(), "bad_time")

    return {name: validate_field(name) for name in (*ID_COLUMNS, *TIMESTAMP_COLUMNS)}


def first_validation_error() -> Column:
    """Return the first error from :func:`field_validation_errors` as ``<error>:<field>``, or null if valid."""
    return F.coalesce(
        *[
            F.concat(error, F.lit(f":{name}"))
            for name, error in field_validation_errors().items()
        ]
    )


def cast_orders(valid_df: DataFrame) -> DataFrame:
    """Cast valid wire records to their target types and add the purchase hour and weekday."""
    ids = {name: canonical_uuid(F.col(name)) for name in ID_COLUMNS}
    timestamps = {
        name: F.col(name).try_cast("timestamp_ntz") for name in TIMESTAMP_COLUMNS
    }
    typed_df = cleaning.restore_nulls(valid_df, FIELDS, PLACEHOLDER).withColumns(
        ids | timestamps
    )
    purchased_at = F.col(PURCHASED_AT)
    return typed_df.withColumns(
        {
            "orderhour": order_hour(purchased_at),
            "orderdayofweek": order_weekday(purchased_at),
        }
    )


def enrich_orders(df: DataFrame) -> ValidationResult:
    """Validate wire records and convert them to the order table schema.

    Records with a missing or invalid UUID, no purchase timestamp, or any unparseable timestamp are rejected as is.
    """
    checked_df = df.withColumn("reason", first_validation_error())
    valid_df = cleaning.filter_without_pushdown(checked_df, F.isnull("reason")).drop(
        "reason"
    )
    return ValidationResult(
        cast_orders(valid_df),
        cleaning.filter_without_pushdown(checked_df, F.isnotnull("reason")),
    )


def get_invalid_rows(raw_df: DataFrame) -> DataFrame:
    """Return the cleaned rows rejected by :func:`enrich_orders`, with the original row in ``source``."""
    return enrich_orders(
        clean_orders(raw_df.drop("reason"), [F.struct("*").alias("source")])
    ).rejected


def get_latest_orders(
    raw_df: DataFrame, keys: Sequence[str] = KEY_COLUMNS
) -> DataFrame:
    """Return the latest valid row for each order, as determined by ``row_id``."""
    valid_df = enrich_orders(clean_orders(raw_df, ["row_id"])).accepted
    return latest_per_key(valid_df.select("row_id", *COLUMNS), keys, ["row_id"]).drop(
        "row_id"
    )


def read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw export from ``data_dir`` and return deduplicated orders in the order table schema."""
    return get_latest_orders(read_table(spark, data_dir, "orders_raw"))


def purchase_month() -> Column:
    """Return the first day of a stored order's purchase month."""
    return month_start(F.col(PURCHASED_AT)).alias("purchase_month")


def delivered(orders: DataFrame) -> DataFrame:
    """Filter to orders delivered at or after purchase, and add the elapsed time as ``delivery_days``."""
    purchased_at = F.col(PURCHASED_AT)
    delivered_at = F.col(DELIVERED_AT)
    return orders.where(delivered_at >= purchased_at).withColumn(
        "delivery_days", days_between(purchased_at, delivered_at)
    )
