"""Product feed: convert table rows to wire records, and wire records to the repriced change log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulstream.functions.cells import parse_timestamp
from haulstream.functions.numbers import round_cents, wire_price
from haulstream.functions.records import message_key, upper_category
from haulstream.functions.times import iso_timestamp
from haulstream.operators.cleaning import (
    ValidationResult,
    filter_without_pushdown,
    missing_field_reason,
    split_rejects,
)
from haulstream.operators.keyed import latest_per_key
from haulstream.sources.topics import LOG_ORDER

TOPIC = "product_updates"

# Product fields, in wire schema order. All are non-nullable in that schema.
FIELDS = ("product_id", "product_name", "category", "price", "last_updated")

# The order in which price updates become visible, and the columns they set.
COMMIT_ORDER = ("committed_at", "update_id")
UPDATED_COLUMNS = ("price", "last_updated")

DISCOUNTED_CATEGORY = "ELECTRONICS"
DISCOUNT_FACTOR = 0.9


def validate_products(df: DataFrame) -> ValidationResult:
    """Reject rows with a null in any product field."""
    return split_rejects(df, missing_field_reason(FIELDS))


def prepare_products(df: DataFrame) -> ValidationResult:
    """Conform valid rows to the wire schema (float32 price, ISO timestamp string) and add ``msg_key``."""
    valid_df, rejected_df = validate_products(df)
    wire_cols = {
        "msg_key": message_key(F.col("product_id")),
        "price": wire_price(F.col("price")),
        "last_updated": iso_timestamp(F.col("last_updated")),
    }
    return ValidationResult(valid_df.withColumns(wire_cols), rejected_df)


def apply_category_discount(
    df: DataFrame, category: str = DISCOUNTED_CATEGORY, factor: float = DISCOUNT_FACTOR
) -> DataFrame:
    """Multiply prices in ``category`` by ``factor`` and round them to cents. Other prices are not rounded."""
    price = F.col("price")
    discounted_price = F.when(
        F.col("category") == category, round_cents(price * factor)
    )
    return df.withColumn("price", discounted_price.otherwise(price))


def reprice_products(df: DataFrame) -> DataFrame:
    """Uppercase the category and discount electronics. Not idempotent: reapplying compounds the discount."""
    normalized_cols = {
        "category": upper_category(F.col("category")),
        "price": wire_price(F.col("price")),
    }
    return apply_category_discount(df.withColumns(normalized_cols))


def parse_product_records(df: DataFrame) -> DataFrame:
    """Parse ``last_updated`` and ``price`` in wire records, dropping rows without a valid timestamp."""
    typed_cols = {
        "last_updated": parse_timestamp(F.col("last_updated")),
        "price": wire_price(F.col("price")),
    }
    return filter_without_pushdown(
        df.withColumns(typed_cols), F.isnotnull("last_updated")
    )


def deduplicate_product_versions(df: DataFrame) -> DataFrame:
    """Deduplicate on ``product_id`` and ``last_updated``, keeping the latest message."""
    parsed_df = parse_product_records(df).select(*FIELDS, *LOG_ORDER)
    return latest_per_key(parsed_df, ["product_id", "last_updated"], LOG_ORDER).drop(
        *LOG_ORDER
    )
