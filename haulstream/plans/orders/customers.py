"""Customer purchase patterns and retention reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulstream.feeds.orders import PURCHASED_AT, purchase_month, read_orders
from haulstream.functions.numbers import percentage
from haulstream.functions.times import WEEKDAYS, days_between, month_number
from haulstream.operators.ordered import (
    group_sum,
    with_window_measures,
    previous_row,
    row_number,
)
from haulstream.sources.workspace import Workspace
from haulstream.staging import materialize


def orders_by_hour_weekday(orders: DataFrame) -> DataFrame:
    """Count orders and distinct customers for all 168 hours of the week, including hours with no orders."""
    keys = ["orderdayofweek", "orderhour"]
    hours = (
        orders.sparkSession.range(24)
        .select(F.explode(F.lit(list(WEEKDAYS))), F.col("id").cast("int"))
        .toDF(*keys)
    )
    agg_exprs = [
        F.count("*").alias("order_count"),
        F.count_distinct("customer_id").alias("customer_count"),
    ]
    counts = materialize(orders.groupBy(*keys).agg(*agg_exprs))
    shares = counts.withColumn(
        "share_pct",
        percentage(F.col("order_count"), counts.agg(F.sum("order_count")).scalar()),
    )
    return hours.join(shares, keys, "left").fillna(0)


def orders_by_customer(orders: DataFrame) -> DataFrame:
    """Number each customer's orders chronologically and add the days since the previous order."""
    purchases = materialize(
        orders.select(
            "customer_id",
            "order_id",
            "order_status",
            F.col(PURCHASED_AT).alias("purchased_at"),
        )
    )
    sequenced = with_window_measures(
        purchases,
        ["customer_id"],
        ["purchased_at", "order_id"],
        order_no=row_number(),
        previous=previous_row("purchased_at"),
        customer_orders=group_sum(F.lit(1)),
    )
    days_since_previous = days_between(
        F.col("previous.purchased_at"), F.col("purchased_at")
    )
    return sequenced.select(
        "customer_id",
        "order_no",
        "order_id",
        "order_status",
        "purchased_at",
        days_since_previous.alias("days_since_previous"),
        "customer_orders",
    )


def customer_cohorts(orders: DataFrame) -> DataFrame:
    """Compute monthly customer retention, with cohorts defined by month of first purchase."""
    activity = orders.groupBy("customer_id", purchase_month()).count()
    activity = activity.withColumn(
        "cohort_month", F.min("purchase_month").over(Window.partitionBy("customer_id"))
    )
    months_after = month_number(F.col("purchase_month")) - month_number(
        F.col("cohort_month")
    )
    cohorts = activity.groupBy("cohort_month", months_after.alias("months_after")).agg(
        F.sum("count").alias("order_count"), F.count("*").alias("active_customers")
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohorts.withColumn(
        "retention_pct", percentage(F.col("active_customers"), cohort_size)
    )


def run_orders_by_hour_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report order counts by weekday and hour of purchase."""
    return orders_by_hour_weekday(read_orders(spark, data_dir))


def run_orders_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a secondary order table, sorted for lookups by customer, and read it back."""
    table = Workspace.new(spark, "orders-by-customer").keyed_table(
        "orders", ["customer_id", "order_no"]
    )
    table.replace(
        orders_by_customer(read_orders(spark, data_dir)).sortWithinPartitions(
            "customer_id"
        )
    )
    return table.read()


def run_customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customer retention by month of first purchase."""
    return customer_cohorts(read_orders(spark, data_dir))
