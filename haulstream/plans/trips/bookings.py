"""Booking reports. The trip store is append-only, so it may hold multiple records per booking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulstream.feeds.trips import (
    is_delayed,
    read_trips,
    with_trip_timestamps,
    with_route,
)
from haulstream.functions.cells import parse_timestamp
from haulstream.operators.cleaning import filter_without_pushdown
from haulstream.operators.keyed import latest_per_key


def booking_latest_state(trips: DataFrame) -> DataFrame:
    """Return the latest record per booking by ping time, then ``row_id``. Unparseable ping times rank as oldest."""
    records = trips.where(F.isnotnull("bookingid")).select(
        "bookingid",
        "row_id",
        "vehicle_no",
        "status",
        parse_timestamp(F.col("data_ping_time")).alias("ping_time"),
    )
    return latest_per_key(
        records,
        ["bookingid"],
        ["ping_time", "row_id"],
        report_count=F.count("*"),
        ever_delayed=F.bool_or(is_delayed()),
    )


def origin_daily_in_transit(trips: DataFrame) -> DataFrame:
    """Count started, ended and in-transit bookings per origin for each day with activity.

    Each booking uses its latest record with a start time. It remains in transit indefinitely if that record's
    end time is null or precedes the start time.
    """
    start = F.col("start_time")
    end = F.col("end_time")
    records = filter_without_pushdown(
        with_route(with_trip_timestamps(trips)),
        F.isnotnull("bookingid") & start.isNotNull(),
    )
    dates = F.array(start.cast("date"), F.when(end >= start, end.cast("date")))
    records = records.select("bookingid", "row_id", "origin", dates.alias("dates"))
    bookings = latest_per_key(records, ["bookingid"], ["row_id"])
    daily_counts = (
        bookings.select(
            "origin", F.posexplode("dates").alias("is_end", "activity_date")
        )
        .where(F.isnotnull("activity_date"))
        .groupBy("origin", "activity_date")
        .agg(
            F.sum(1 - F.col("is_end")).alias("started_count"),
            F.sum("is_end").alias("ended_count"),
        )
    )
    cumulative_window = Window.partitionBy("origin").orderBy("activity_date")
    return daily_counts.withColumn(
        "in_transit",
        F.sum(F.col("started_count") - F.col("ended_count")).over(cumulative_window),
    )


def run_booking_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest trip record for each booking."""
    return booking_latest_state(read_trips(spark, data_dir))


def run_origin_daily_in_transit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily number of in-transit bookings per origin."""
    return origin_daily_in_transit(read_trips(spark, data_dir))
