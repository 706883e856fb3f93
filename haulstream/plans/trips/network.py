"""Graph analysis of trips: locations connected by routes, and vehicles connected by shared drivers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulstream.feeds.trips import ROUTE_COLUMNS, filter_known_routes, read_trips
from haulstream.operators.graph import connected_components, page_rank, shortest_paths
from haulstream.operators.lookup import lookup_join
from haulstream.operators.ranking import sort_by_metric
from haulstream.plans.trips.routes import route_median_distances
from haulstream.staging import materialize

# Many different hired trucks are booked under placeholder plates with this prefix (case-insensitive).
PLACEHOLDER_PLATE_PATTERN = "(?i)^HIRED"


def build_route_edges(trips: DataFrame) -> DataFrame:
    """Build a ``source`` to ``target`` edge for each known route, with its trip count as ``weight``."""
    return materialize(
        filter_known_routes(trips)
        .groupBy(*ROUTE_COLUMNS)
        .count()
        .toDF("source", "target", "weight")
    )


def _count_trips_per_node(edges: DataFrame) -> DataFrame:
    inbound = edges.select(
        F.col("target").alias("node"),
        F.col("weight").alias("inbound"),
        F.lit(0).alias("outbound"),
    )
    endpoints = inbound.union(edges.select("source", F.lit(0), "weight"))
    return endpoints.groupBy("node").agg(
        F.sum("inbound").alias("inbound_trips"),
        F.sum("outbound").alias("outbound_trips"),
    )


def route_network_components(trips: DataFrame) -> DataFrame:
    """Assign each location to its weakly connected component, named after the location that sorts first."""
    edges = build_route_edges(trips)
    components = connected_components(edges)
    component_stats = (
        components.join(_count_trips_per_node(edges), "node")
        .groupBy("component")
        .agg(
            F.min("node").alias("network_name"),
            F.count("*").alias("network_size"),
            F.sum("outbound_trips").alias("network_trips"),
        )
    )
    enriched = lookup_join(components, materialize(component_stats), ["component"])
    return enriched.drop("component").withColumnRenamed("node", "location_name")


def route_shortest_distances(trips: DataFrame, source: str | None = None) -> DataFrame:
    """Compute the shortest-path distance from ``source`` (default: the busiest origin) to every reachable location.

    Each observed route is an edge weighted by its median distance, rounded up to whole kilometres.
    """
    routes = route_median_distances(trips).where(
        F.col("origin") != F.col("destination")
    )
    if source is None:
        origins = routes.groupBy(F.col("origin").alias("node")).agg(
            F.sum("value_count").alias("trips")
        )
        source_nodes = sort_by_metric(origins, "trips", ["node"]).limit(1)
    else:
        source_nodes = trips.sparkSession.range(1).select(F.lit(source).alias("node"))
    # Avoid ``ceil``: it returns a 64-bit integer, which an invalid distance can overflow.
    median = F.col("route_median_km")
    ceil_km = median - median % 1 + F.signum(median % 1)
    edges = routes.select(*ROUTE_COLUMNS, ceil_km).toDF("source", "target", "length")
    return shortest_paths(edges, source_nodes).toDF(
        "location_name", "total_km", "leg_count"
    )


def location_rank(trips: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each location's PageRank centrality, with routes weighted by trip count."""
    edges = build_route_edges(trips)
    return (
        _count_trips_per_node(edges)
        .join(page_rank(edges, iterations), "node")
        .withColumnRenamed("node", "location_name")
    )


def vehicle_driver_pools(trips: DataFrame) -> DataFrame:
    """Group vehicles into pools, the connected components formed by shared driver phone numbers."""
    valid_plate_trips = trips.where(
        ~F.col("vehicle_no").rlike(PLACEHOLDER_PLATE_PATTERN)
    )
    assignments = materialize(
        valid_plate_trips.select(
            "vehicle_no", "driver_mobileno", "supplierid"
        ).distinct()
    )

    # Use a bipartite graph so that a shared phone number adds one edge per vehicle rather than one per vehicle pair.
    vehicle_node = F.concat(F.lit("vehicle "), "vehicle_no")
    phone_node = F.concat(F.lit("phone "), "driver_mobileno")
    components = connected_components(
        assignments.select(
            vehicle_node.alias("source"), phone_node.alias("target")
        ).dropna()
    )
    members = materialize(
        assignments.withColumn("node", vehicle_node)
        .join(components, "node", "left")
        .select(
            "vehicle_no",
            "supplierid",
            F.coalesce("component", "node").alias("component"),
        )
    )
    pool_stats = members.groupBy("component").agg(
        F.min("vehicle_no").alias("pool_name"),
        F.count_distinct("vehicle_no").alias("pool_vehicles"),
        F.count_distinct("supplierid").alias("pool_suppliers"),
    )
    return lookup_join(
        members.drop("supplierid").distinct(), materialize(pool_stats), ["component"]
    ).drop("component")


def run_route_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the route network."""
    return route_network_components(read_trips(spark, data_dir))


def run_route_shortest_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the shortest-path distance from the busiest origin to every reachable location."""
    return route_shortest_distances(read_trips(spark, data_dir))


def run_location_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank locations by their centrality in the route network."""
    return location_rank(read_trips(spark, data_dir))


def run_vehicle_driver_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pools of vehicles that share drivers, including across suppliers."""
    return vehicle_driver_pools(read_trips(spark, data_dir))
