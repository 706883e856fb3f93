"""Geospatial reports on truck positions and standardization of location names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulstream.feeds.trips import filter_valid_positions, read_trips
from haulstream.functions.cells import parse_point
from haulstream.functions.geo import great_circle_km
from haulstream.functions.records import nest_fields
from haulstream.operators.cleaning import filter_without_pushdown
from haulstream.operators.lookup import lookup_join
from haulstream.operators.nearest import nearest_site
from haulstream.operators.spellings import match_spellings
from haulstream.plans.trips.reports import route_delays
from haulstream.staging import materialize


def site_mentions(trips: DataFrame) -> DataFrame:
    """Return a row of ``name``, ``code`` and raw ``lat_lon`` for each named trip origin and destination."""
    origin = nest_fields(
        name="origin_location", code="originlocation_code", lat_lon="org_lat_lon"
    )
    destination = nest_fields(
        name="destination_location",
        code="destinationlocation_code",
        lat_lon="des_lat_lon",
    )
    return trips.select(F.inline(F.array(origin, destination))).where(
        F.isnotnull("name")
    )


def trip_remaining_distance(trips: DataFrame) -> DataFrame:
    """Compute remaining and covered great-circle distances and percentage progress for in-transit trips."""
    in_transit = filter_valid_positions(
        trips.where(F.isnull("actual_eta"))
    ).withColumns(
        {
            "start": parse_point(F.col("org_lat_lon")),
            "goal": parse_point(F.col("des_lat_lon")),
        }
    )
    distances = filter_without_pushdown(in_transit, F.isnotnull("goal")).select(
        "row_id",
        "bookingid",
        great_circle_km(F.col("point"), F.col("goal")).alias("remaining_km"),
        great_circle_km(F.col("start"), F.col("point")).alias("covered_km"),
    )
    total_km = F.col("covered_km") + F.col("remaining_km")
    return distances.withColumn(
        "progress_pct", F.try_divide("covered_km", total_km) * 100
    )


def trip_nearest_site(trips: DataFrame, radius_km: float = 5.0) -> DataFrame:
    """Find the nearest site within ``radius_km`` of each valid position, among all trip origins and destinations."""
    sites = (
        site_mentions(trips)
        .select("name", "lat_lon")
        .distinct()
        .withColumn("point", parse_point(F.col("lat_lon")))
    )
    positions = filter_valid_positions(trips).withColumnRenamed("row_id", "id")
    return nearest_site(
        positions, filter_without_pushdown(sites, F.isnotnull("point")), radius_km
    ).withColumnRenamed("id", "row_id")


def location_name_matching(trips: DataFrame) -> DataFrame:
    """Map each ``location_name`` to its canonical site name, using site codes and coordinates to support matches."""
    return match_spellings(site_mentions(trips), ["code", "lat_lon"]).select(
        F.col("name").alias("location_name"),
        F.col("standard_name").alias("site_name"),
        "mention_count",
        (F.col("name") != F.col("standard_name")).alias("is_variant"),
    )


def standardize_site_names(trips: DataFrame, name_mapping: DataFrame) -> DataFrame:
    """Apply the :func:`location_name_matching` mapping to origins and destinations so typos do not split routes."""
    variants = materialize(
        name_mapping.where("is_variant").select("location_name", "site_name")
    )
    standardized = trips
    for column in ("origin_location", "destination_location"):
        joined = lookup_join(
            standardized,
            variants.withColumnRenamed("location_name", column),
            [column],
            "left",
            unjoined=trips,
        )
        standardized = joined.withColumn(
            column, F.coalesce("site_name", column)
        ).select(*trips.columns)
    return standardized


def run_trip_remaining_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the remaining distance for each in-transit trip."""
    return trip_remaining_distance(read_trips(spark, data_dir))


def run_trip_nearest_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each reported position to the nearest known site within 5 km."""
    return trip_nearest_site(read_trips(spark, data_dir))


def run_location_name_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map misspelled and variant location names to canonical site names."""
    return location_name_matching(read_trips(spark, data_dir))


def run_route_delays_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delays per route after standardizing site names."""
    trips = read_trips(spark, data_dir)
    return route_delays(standardize_site_names(trips, location_name_matching(trips)))
