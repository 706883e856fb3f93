"""Data quality reports for trip fields, GPS providers and status flags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulstream.feeds import trips as feed
from haulstream.functions.cells import (
    MISSING_TOKENS,
    parse_number,
    parse_point,
    parse_timestamp,
)
from haulstream.functions.geo import valid_position_or_null
from haulstream.functions.numbers import percentage
from haulstream.plans.trips.reports import trip_count
from haulstream.sources.datasets import read_table


def trip_field_profile(raw: DataFrame) -> DataFrame:
    """Profile each export field for missing values, placeholders, cardinality and values that fail type parsing.

    Values are pre-aggregated so that each distinct string is shuffled and validated once.
    """
    unpivoted = raw.select(*feed.FIELDS).unpivot(
        [], list(feed.FIELDS), "field_name", "cell"
    )
    zero_counts = raw.sparkSession.range(1).select(
        F.explode(F.lit(list(feed.FIELDS))), F.lit(None), F.lit(0)
    )
    value_counts = unpivoted.groupBy("field_name", "cell").count().union(zero_counts)

    field, value = F.col("field_name"), F.col("cell")
    is_missing = value.isNull() | value.isin(*MISSING_TOKENS)
    is_populated = ~is_missing & (value != feed.PLACEHOLDER)
    is_typed = field.isin(*feed.NUMERIC_COLUMNS, *feed.POINT_COLUMNS, *feed.TIMES)
    is_unparseable = (
        F.when(field.isin(*feed.NUMERIC_COLUMNS), parse_number(value).isNull())
        .when(field.isin(*feed.POINT_COLUMNS), parse_point(value).isNull())
        .when(field.isin(*feed.TIMES), parse_timestamp(value).isNull())
    )

    def sum_counts_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    return value_counts.groupBy("field_name").agg(
        sum_counts_if(is_missing).alias("missing_cells"),
        sum_counts_if(value == feed.PLACEHOLDER).alias("sentinel_cells"),
        sum_counts_if(is_populated).alias("value_cells"),
        F.count_if(is_populated).alias("distinct_values"),
        F.max(F.when(is_populated, F.length(value))).alias("max_chars"),
        F.when(is_typed, sum_counts_if(is_populated & is_unparseable)).alias(
            "invalid_cells"
        ),
    )


def gps_provider_quality(trips: DataFrame) -> DataFrame:
    """Count missing, partial, out-of-range and usable positions per GPS provider."""
    lat = F.col("curr_lat")
    lon = F.col("curr_lon")
    is_valid = F.col("gps_valid")
    grade = (
        F.when(~is_valid, "no_fix")
        .when((lat == 0) | (lon == 0), "half_fix")
        .when(valid_position_or_null(lat, lon).isNull(), "out_of_range")
        .otherwise("usable")
    )
    grades = ("no_fix", "half_fix", "out_of_range", "usable")
    return (
        trips.withColumn("grade", grade)
        .groupBy("gpsprovider")
        .agg(
            trip_count().alias("trip_count"),
            *[F.count_if(F.col("grade") == name).alias(name) for name in grades],
            percentage(F.count_if(is_valid), trip_count()).alias("gps_valid_pct"),
        )
    )


def trip_status_audit(trips: DataFrame) -> DataFrame:
    """Count trips per supplier whose status flags conflict with each other or with planned and actual arrival times."""
    with_late_flag = trips.withColumn(
        "late",
        parse_timestamp(F.col("actual_eta")) > parse_timestamp(F.col("planned_eta")),
    )
    is_late, status = F.col("late"), F.col("status")
    return with_late_flag.groupBy("supplierid").agg(
        trip_count().alias("trip_count"),
        F.count_if(
            (status == feed.ON_TIME) & (F.col("delay_flag") == feed.DELAY_FLAG)
        ).alias("both_flags"),
        F.count(is_late).alias("timed_trips"),
        F.count_if(is_late & (status == feed.ON_TIME)).alias("late_marked_on_time"),
        F.count_if(is_late & (status == feed.NO_STATUS)).alias("late_unflagged"),
        F.count_if(~is_late & (status == feed.DELAYED)).alias(
            "punctual_marked_delayed"
        ),
    )


def run_trip_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every field of the trip export."""
    return trip_field_profile(read_table(spark, data_dir, "trips_raw"))


def run_gps_provider_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report position data quality for each GPS provider."""
    return gps_provider_quality(feed.read_trips(spark, data_dir))


def run_trip_status_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each supplier's status flags against arrival times."""
    return trip_status_audit(feed.read_trips(spark, data_dir))
