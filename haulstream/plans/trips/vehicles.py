"""Vehicle timeline reports. Placeholder plates can cause heavy skew, so timelines are split across tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulstream.feeds.trips import filter_completed_trips, read_trips
from haulstream.functions.cells import parse_point
from haulstream.functions.geo import great_circle_km
from haulstream.functions.numbers import percentage
from haulstream.functions.times import MICROS_PER_HOUR, micros_between
from haulstream.operators.keyed import latest_per_key
from haulstream.operators.ordered import (
    max_before,
    with_window_measures,
    previous_row,
    running_sum,
)
from haulstream.staging import materialize


def vehicle_runs(trips: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate to one run per vehicle and booking: the latest record with a valid interval, plus ``columns``."""
    keys = ["vehicle_no", "bookingid"]
    records = (
        filter_completed_trips(trips)
        .dropna(subset=keys)
        .select(*keys, "row_id", "start_time", "end_time", *columns)
    )
    return materialize(latest_per_key(records, keys, ["row_id"]))


def vehicle_utilization(trips: DataFrame) -> DataFrame:
    """Compute utilization per vehicle, merging overlapping or adjacent trip intervals to avoid double counting."""
    intervals = (
        filter_completed_trips(trips)
        .where(F.isnotnull("vehicle_no"))
        .groupBy("vehicle_no", "start_time")
    )
    intervals = materialize(intervals.agg(F.max("end_time").alias("end_time")))
    windowed = with_window_measures(
        intervals,
        ["vehicle_no"],
        ["start_time"],
        busy_until=max_before(F.col("end_time")),
    )

    start = F.col("start_time")
    busy_until = F.col("busy_until")
    total_micros = micros_between(F.min(start), F.max("end_time"))
    busy_micros = total_micros - F.coalesce(F.sum("idle"), F.lit(0))
    return (
        windowed.withColumn(
            "idle", F.when(start > busy_until, micros_between(busy_until, start))
        )
        .groupBy("vehicle_no")
        .agg(
            (F.count("idle") + 1).alias("spell_count"),
            (busy_micros / MICROS_PER_HOUR).alias("busy_hours"),
            (F.max("idle") / MICROS_PER_HOUR).alias("longest_idle_hours"),
            percentage(busy_micros, total_micros).alias("utilization_pct"),
        )
    )


def vehicle_double_bookings(trips: DataFrame) -> DataFrame:
    """Return runs that overlap other runs of the same vehicle, with their overlap counts.

    A sweep line avoids a self-join: count the runs that start before this one ends, minus those that end by its start.
    """
    # End events sort before start events at the same timestamp, so adjacent runs do not count as overlapping.
    events = vehicle_runs(trips).select(
        "vehicle_no",
        "bookingid",
        F.posexplode(F.array("end_time", "start_time")).alias("is_start", "time"),
    )
    is_start = F.col("is_start")
    running_counts = with_window_measures(
        events,
        ["vehicle_no"],
        ["time", "is_start", "bookingid"],
        starts=running_sum(is_start),
        ends=running_sum(1 - is_start),
    )
    overlap_count = (
        F.sum(F.when(is_start == 1, -F.col("ends")).otherwise(F.col("starts"))) - 1
    )
    return (
        running_counts.groupBy("vehicle_no", "bookingid")
        .agg(
            F.min("time").alias("start_time"),
            F.max("time").alias("end_time"),
            overlap_count.alias("overlap_count"),
        )
        .where(F.col("overlap_count") > 0)
    )


def vehicle_empty_moves(trips: DataFrame) -> DataFrame:
    """Compute each vehicle's count and distance of empty moves from one run's destination to the next run's origin."""
    runs = vehicle_runs(
        trips, "origin_location", "org_lat_lon", "destination_location", "des_lat_lon"
    )
    runs_with_previous = with_window_measures(
        runs,
        ["vehicle_no"],
        ["start_time", "row_id"],
        previous=previous_row("destination_location", "des_lat_lon"),
    )
    is_empty_move = F.col("previous.destination_location") != F.col("origin_location")
    endpoints = {
        "unloaded": F.col("previous.des_lat_lon"),
        "loaded": F.col("org_lat_lon"),
    }
    return (
        runs_with_previous.withColumns(
            {
                name: F.when(is_empty_move, parse_point(lat_lon))
                for name, lat_lon in endpoints.items()
            }
        )
        .groupBy("vehicle_no")
        .agg(
            F.count("*").alias("run_count"),
            F.count_if(is_empty_move).alias("empty_moves"),
            F.coalesce(
                F.sum(great_circle_km(F.col("unloaded"), F.col("loaded"))), F.lit(0.0)
            ).alias("empty_km"),
        )
    )


def run_vehicle_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of time each vehicle spends on trips."""
    return vehicle_utilization(read_trips(spark, data_dir))


def run_vehicle_double_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping bookings for the same vehicle."""
    return vehicle_double_bookings(read_trips(spark, data_dir))


def run_vehicle_empty_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each vehicle's empty (deadhead) distance between trips."""
    return vehicle_empty_moves(read_trips(spark, data_dir))
