"""Product catalogue jobs: adding products, applying price updates, and reporting catalogue value."""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulstream.feeds.products import (
    COMMIT_ORDER,
    FIELDS,
    UPDATED_COLUMNS,
    reprice_products,
)
from haulstream.functions.numbers import wire_price
from haulstream.functions.records import upper_category
from haulstream.operators.keyed import apply_updates, assign_ids, latest_per_key
from haulstream.sources.datasets import read_table
from haulstream.sources.polling import date_column_name
from haulstream.sources.tables import AppendTable, KeyedTable
from haulstream.sources.workspace import Workspace
from haulstream.staging import materialize, new_path


def append_requested_products(catalogue: AppendTable, requests: DataFrame) -> None:
    """Append new products with sequential ids, in request order. Requests already in the catalogue are skipped."""
    existing = catalogue.read()
    pending = requests.join(
        existing.select("request_id").dropna(), "request_id", "left_anti"
    )
    with_ids = assign_ids(
        existing, materialize(pending), "product_id", ["requested_at", "request_id"]
    )
    new_products = with_ids.withColumnRenamed("requested_at", "last_updated")
    catalogue.append(new_products.select(*existing.columns), uuid.uuid4().hex)


def update_prices(catalogue: KeyedTable, updates: DataFrame) -> None:
    """Upsert the price and timestamp from each product's latest committed update. Only updated rows are written."""
    updated = apply_updates(
        catalogue.read().select(*FIELDS),
        updates,
        "product_id",
        COMMIT_ORDER,
        UPDATED_COLUMNS,
    )
    catalogue.upsert(updated.where(F.col("update_count") > 0))


def commit_days(updates: DataFrame) -> list[date]:
    """Return the distinct commit dates in ascending order."""
    return sorted(
        day
        for (day,) in updates.select(F.col("committed_at").cast("date"))
        .distinct()
        .collect()
    )


def daily_states(products: DataFrame, updates: DataFrame) -> DataFrame:
    """Return end-of-day product states, each valid for the dates ``[since, until)``. A null bound is open-ended.

    Updates are first deduplicated per product and day, so a frequently updated product has at most one row per day.
    """
    dated_updates = updates.withColumn("since", F.col("committed_at").cast("date"))
    latest_updates = latest_per_key(
        dated_updates, ["product_id", "since"], COMMIT_ORDER
    )
    changed = (
        products.drop(*UPDATED_COLUMNS)
        .join(latest_updates, "product_id")
        .select(*FIELDS, "since")
    )
    states = products.select(*FIELDS).unionByName(changed, allowMissingColumns=True)
    return states.withColumn(
        "until", F.lead("since").over(Window.partitionBy("product_id").orderBy("since"))
    )


def daily_snapshots(products: DataFrame, updates: DataFrame) -> list[DataFrame]:
    """Return the initial table followed by an end-of-day snapshot for each commit date.

    The join runs once and its output is partitioned by day, so a poll can skip files older than its watermark.
    """
    date_col = date_column_name("last_updated")
    dated_states = daily_states(products, updates).withColumn(
        date_col, F.col("last_updated").cast("date")
    )
    path = new_path(products.sparkSession, "daily-states")
    dated_states.write.partitionBy("since").parquet(path)
    states = products.sparkSession.read.schema(dated_states.schema).parquet(path)

    def get_snapshot(day: date) -> DataFrame:
        started = F.col("since") <= day
        ended = F.col("until") <= day
        return states.where(
            (F.isnull("since") | started) & (F.isnull("until") | ~ended)
        ).select(*FIELDS, date_col)

    return [products.select(*FIELDS), *map(get_snapshot, commit_days(updates))]


def category_daily_prices(products: DataFrame, updates: DataFrame) -> DataFrame:
    """Compute each category's end-of-day product count and average price for every commit date.

    Each product state contributes a positive delta on its start date and a negative delta on its end date. Running
    totals of the deltas give the daily values without copying the catalogue for each day.
    """
    addition = F.struct(F.col("since").alias("price_date"), F.lit(1).alias("sign"))
    removal = F.when(
        F.isnotnull("until"),
        F.struct(F.col("until").alias("price_date"), F.lit(-1).alias("sign")),
    )
    sign = F.col("sign")
    deltas = materialize(
        daily_states(products, updates)
        .select(
            upper_category(F.col("category")).alias("category"),
            "price",
            F.inline(F.array(addition, removal)),
        )
        .where(sign.isNotNull())
        .groupBy("category", "price_date")
        .agg(
            F.sum(sign).alias("products"),
            F.sum(sign * F.isnotnull("price").cast("int")).alias("priced"),
            F.sum(sign * F.col("price")).alias("value"),
            F.count_if(sign > 0).alias("changed"),
        )
    )
    days = F.lit(commit_days(updates)).cast("array<date>")
    calendar = deltas.where(F.isnull("price_date")).select(
        "category", F.explode(days).alias("price_date")
    )
    window = Window.partitionBy("category").orderBy("price_date")
    return (
        deltas.unionByName(calendar, allowMissingColumns=True)
        .select(
            "price_date",
            "category",
            F.sum("products").over(window).alias("product_count"),
            F.sum("priced").over(window).alias("priced_count"),
            F.coalesce(
                F.sum("changed").over(window.rangeBetween(0, 0)), F.lit(0)
            ).alias("changed_count"),
            F.try_divide(
                F.sum("value").over(window).cast("double"), F.sum("priced").over(window)
            ).alias("avg_price"),
            F.isnull("products").alias("from_calendar"),
        )
        .where("from_calendar")
        .drop("from_calendar")
    )


def product_discount_impact(products: DataFrame) -> DataFrame:
    """Compute catalogue value per upper-cased category, before and after the consumer's repricing."""
    with_list_price = products.dropna(subset=["category", "price"]).withColumns(
        {"spelling": F.col("category"), "list_price": wire_price(F.col("price"))}
    )
    return (
        reprice_products(with_list_price)
        .groupBy("category")
        .agg(
            F.count("*").alias("product_count"),
            F.count_distinct("spelling").alias("spelling_count"),
            F.sum("list_price").alias("list_total"),
            F.sum("price").alias("final_total"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
    )


def run_products_append_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalogue, append the requested products with new ids, and read it back."""
    catalogue = Workspace.new(spark, "products-append").table("catalogue")
    products = read_table(spark, data_dir, "products")
    catalogue.append(
        products.withColumn("request_id", F.lit(None).cast("long")), "initial"
    )
    append_requested_products(catalogue, read_table(spark, data_dir, "new_products"))
    return catalogue.read()


def run_products_apply_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalogue, apply the price updates, and read it back."""
    catalogue = Workspace.new(spark, "products-update").keyed_table(
        "catalogue", ["product_id"]
    )
    catalogue.replace(
        read_table(spark, data_dir, "products").withColumn(
            "update_count", F.lit(0).cast("long")
        )
    )
    update_prices(catalogue, read_table(spark, data_dir, "price_updates"))
    return catalogue.read()


def run_category_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each category's end-of-day average price for every commit date."""
    return category_daily_prices(
        read_table(spark, data_dir, "products"),
        read_table(spark, data_dir, "price_updates"),
    )


def run_product_discount_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report catalogue value per category before and after the discount."""
    return product_discount_impact(read_table(spark, data_dir, "products"))
