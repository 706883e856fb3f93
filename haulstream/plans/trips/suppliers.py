"""Monthly supplier reports: delay trends and fleet size estimates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulstream.feeds.trips import read_trips, start_month
from haulstream.functions.numbers import percentage
from haulstream.functions.times import month_number
from haulstream.plans.trips.reports import delay_counts, delay_percentage, trip_count
from haulstream.sources.workspace import Workspace

# 4,096 registers: a sketch of at most 4 KB with a standard error of 1.6 %.
_HLL_LG_CONFIG_K = 12


def supplier_monthly_trend(trips: DataFrame) -> DataFrame:
    """Compute each supplier's monthly delay rate, with the previous calendar month and rolling three-month rates."""
    monthly_counts = (
        trips.groupBy("supplierid", start_month())
        .agg(*delay_counts())
        .where(F.isnotnull("start_month"))
    )
    supplier_window = Window.partitionBy("supplierid").orderBy("month_no")

    def delay_rate(start_offset: int, end_offset: int) -> Column:
        frame = supplier_window.rangeBetween(start_offset, end_offset)
        return percentage(
            F.sum("delayed_trips").over(frame), F.sum("total_trips").over(frame)
        )

    return (
        monthly_counts.withColumn("month_no", month_number(F.col("start_month")))
        .withColumns(
            {
                "delay_pct": delay_percentage(),
                "previous_pct": delay_rate(-1, -1),
                "three_month_pct": delay_rate(-2, 0),
            }
        )
        .drop("month_no")
    )


def build_fleet_sketches(trips: DataFrame) -> DataFrame:
    """Compute the trip count and HyperLogLog sketches of vehicles and bookings per supplier and month."""
    sketches = trips.groupBy("supplierid", start_month()).agg(
        trip_count().alias("trip_count"),
        F.hll_sketch_agg("vehicle_no", _HLL_LG_CONFIG_K).alias("vehicles"),
        F.hll_sketch_agg("bookingid", _HLL_LG_CONFIG_K).alias("bookings"),
    )
    return sketches.where(F.isnotnull("start_month"))


def estimate_fleet_counts(sketches: DataFrame) -> DataFrame:
    """Estimate each supplier's distinct vehicles and bookings from sketches, per month and overall (null month).

    Sketches for the same month are merged, so incremental loads only need to append new ones.
    """

    def estimate_distinct(sketch_column: str) -> Column:
        merged = F.hll_union_agg(sketch_column)
        # An unmerged sketch's estimate depends on insertion order; a self-union makes it order-independent.
        return F.hll_sketch_estimate(F.hll_union(merged, merged))

    return sketches.groupingSets(
        [["supplierid", "start_month"], ["supplierid"]], "supplierid", "start_month"
    ).agg(
        F.sum("trip_count").alias("trip_count"),
        estimate_distinct("vehicles").alias("vehicle_estimate"),
        estimate_distinct("bookings").alias("booking_estimate"),
    )


def run_supplier_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each supplier's month-over-month delay rate."""
    return supplier_monthly_trend(read_trips(spark, data_dir))


def run_approx_supplier_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store monthly fleet sketches and use them to estimate each supplier's distinct vehicles and bookings."""
    sketch_table = Workspace.new(spark, "supplier-fleet").table("summaries")
    sketch_table.append(build_fleet_sketches(read_trips(spark, data_dir)), "export")
    return estimate_fleet_counts(sketch_table.read())
