"""Product change log jobs: current state, price history, and reconciliation against the source table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulstream.feeds.products import (
    FIELDS,
    TOPIC,
    deduplicate_product_versions,
    reprice_products,
)
from haulstream.functions.numbers import wire_price
from haulstream.operators.keyed import latest_per_key
from haulstream.operators.ordered import (
    group_sum,
    next_row,
    with_window_measures,
    previous_row,
    row_number,
)
from haulstream.sources.datasets import read_messages, read_subject, read_table
from haulstream.sources.frames import decode_records
from haulstream.sources.workspace import Workspace
from haulstream.staging import materialize


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return each product's latest version by ``last_updated``, so replayed older versions are ignored."""
    return latest_per_key(
        versions, ["product_id"], ["last_updated"], version_count=F.count("*")
    )


def product_current_state(versions: DataFrame) -> DataFrame:
    """Return the current catalogue with repricing applied."""
    return reprice_products(get_latest_versions(versions))


def product_price_history(versions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each product's price and category. The current period has a null ``valid_to``."""
    tracked_cols = ("category", "price")
    numbered = with_window_measures(
        materialize(
            versions.select(
                "product_id", F.col("last_updated").alias("valid_from"), *tracked_cols
            )
        ),
        ["product_id"],
        ["valid_from"],
        previous=previous_row(*tracked_cols),
        version_no=row_number(),
        versions=group_sum(F.lit(1)),
    )
    changes = materialize(
        numbered.where(~F.col("previous").eqNullSafe(F.struct(*tracked_cols))).drop(
            "previous"
        )
    )
    periods = with_window_measures(
        changes,
        ["product_id"],
        ["valid_from"],
        following=next_row("valid_from", "version_no"),
    )
    version_count = F.coalesce("following.version_no", F.col("versions") + 1) - F.col(
        "version_no"
    )
    return periods.select(
        "product_id",
        "valid_from",
        F.col("following.valid_from").alias("valid_to"),
        *tracked_cols,
        version_count.alias("version_count"),
    )


def product_reconcile(products: DataFrame, versions: DataFrame) -> DataFrame:
    """Return products that differ between the table and the log, exposing deletes and updates that polling missed."""
    row_struct = F.struct(
        "product_name",
        "category",
        wire_price(F.col("price")).alias("price"),
        "last_updated",
    )
    table_row = F.col("stored")
    log_row = F.col("logged")
    finding = (
        F.when(log_row.isNull(), "not_in_log")
        .when(table_row.isNull(), "not_in_table")
        .when(table_row["last_updated"] > log_row["last_updated"], "log_behind")
        .when(table_row["last_updated"] < log_row["last_updated"], "log_ahead")
        .when(table_row != log_row, "values_differ")
    )
    return (
        products.select("product_id", row_struct.alias("stored"))
        .join(
            get_latest_versions(versions).select(
                "product_id", row_struct.alias("logged")
            ),
            "product_id",
            "full",
        )
        .select(
            "product_id",
            finding.alias("finding"),
            table_row["last_updated"].alias("table_updated"),
            log_row["last_updated"].alias("log_updated"),
        )
        .where(F.isnotnull("finding"))
    )


def read_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read deduplicated product versions from the change log in ``data_dir``."""
    messages = read_messages(spark, data_dir, TOPIC)
    return deduplicate_product_versions(
        decode_records(messages, read_subject(spark, data_dir, TOPIC), FIELDS)
    )


def run_product_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the current, repriced catalogue from the change log."""
    table = Workspace.new(spark, "product-state").keyed_table(
        "products", ["product_id"]
    )
    table.replace(product_current_state(read_versions(spark, data_dir)))
    return table.read()


def run_product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a table of price and category validity periods from the change log."""
    table = Workspace.new(spark, "price-history").keyed_table(
        "periods", ["product_id", "valid_from"]
    )
    table.replace(product_price_history(read_versions(spark, data_dir)))
    return table.read()


def run_product_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the product table with its change log."""
    return product_reconcile(
        read_table(spark, data_dir, "products"), read_versions(spark, data_dir)
    )
