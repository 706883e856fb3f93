"""Reports on directed routes: excess delays, best suppliers, transit times and distance outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulstream.feeds.trips import (
    DISTANCE,
    ROUTE_COLUMNS,
    filter_completed_trips,
    group_by_route,
    filter_known_routes,
    read_trips,
    transit_hours,
    with_route,
)
from haulstream.functions.numbers import percentage
from haulstream.operators.lookup import lookup_join
from haulstream.operators.quantiles import exact_quantiles, interpolated_quantile
from haulstream.operators.ranking import top_k, top_k_per_group
from haulstream.plans.trips.reports import delay_counts, delay_percentage
from haulstream.staging import materialize


def route_excess_delays(trips: DataFrame, limit: int = 100) -> DataFrame:
    """Return the routes with the most delays above the number expected at the overall delay rate.

    Unlike a ranking by percentage, this is not dominated by routes whose only trip was delayed.
    """
    routes = materialize(group_by_route(trips).agg(*delay_counts()))
    global_total, global_delayed = routes.agg(
        F.sum("total_trips"), F.sum("delayed_trips")
    ).first()
    total = F.col("total_trips")
    delayed = F.col("delayed_trips")
    # Scale the excess by the global trip count to keep it an integer, so rounding cannot reorder near ties.
    excess = (
        delayed.cast("decimal(18,0)") * global_total
        - total.cast("decimal(18,0)") * global_delayed
    )
    scored = routes.withColumns(
        {
            "expected_delays": total * (F.lit(global_delayed) / global_total),
            "excess": excess,
        }
    )
    return top_k(
        scored.where(F.col("excess") > 0), "excess", ROUTE_COLUMNS, limit
    ).drop("excess")


def route_best_suppliers(
    trips: DataFrame, per_route: int = 3, min_trips: int = 5
) -> DataFrame:
    """Return each route's most punctual suppliers with at least ``min_trips`` on it, plus the route's delay rate."""
    counts = materialize(
        filter_known_routes(trips)
        .groupBy(*ROUTE_COLUMNS, "supplierid")
        .agg(*delay_counts())
    )
    route_rates = counts.groupBy(*ROUTE_COLUMNS).agg(
        percentage(F.sum("delayed_trips"), F.sum("total_trips")).alias(
            "route_delay_pct"
        )
    )
    candidates = counts.where(
        F.isnotnull("supplierid") & (F.col("total_trips") >= min_trips)
    )
    order_by = [F.asc("delay_pct"), F.desc("total_trips"), F.asc("supplierid")]
    ranked = top_k_per_group(
        candidates.withColumn("delay_pct", delay_percentage()),
        ROUTE_COLUMNS,
        order_by,
        per_route,
    )
    return ranked.join(route_rates, list(ROUTE_COLUMNS)).select(
        *ROUTE_COLUMNS,
        "rank_no",
        "supplierid",
        "total_trips",
        "delay_pct",
        "route_delay_pct",
    )


def route_transit_percentiles(trips: DataFrame) -> DataFrame:
    """Compute the exact median, 90th percentile and maximum transit time per route, in hours."""
    quantiles = {
        "p50_hours": interpolated_quantile(0.5),
        "p90_hours": interpolated_quantile(0.9),
        "max_hours": interpolated_quantile(1.0),
    }
    routes = exact_quantiles(
        with_route(filter_completed_trips(trips)),
        ROUTE_COLUMNS,
        transit_hours(),
        **quantiles,
    )
    return routes.withColumnRenamed("value_count", "trip_count")


def route_median_distances(trips: DataFrame) -> DataFrame:
    """Compute the count (``value_count``) and median (``route_median_km``) of positive distances per known route."""
    valid_trips = filter_known_routes(trips).where(F.col(DISTANCE) > 0)
    return materialize(
        exact_quantiles(
            valid_trips,
            ROUTE_COLUMNS,
            F.col(DISTANCE),
            route_median_km=interpolated_quantile(0.5),
        )
    )


def route_distance_outliers(
    trips: DataFrame, factor: float = 3.0, min_trips: int = 5
) -> DataFrame:
    """Return trips whose distance is null, or more than ``factor`` times longer or shorter than the route median."""
    medians = route_median_distances(trips).where(F.col("value_count") >= min_trips)
    distance = F.col(DISTANCE)
    median = F.col("route_median_km")
    outlier_type = (
        F.when(distance.isNull(), "absent")
        .when(distance > median * factor, "too_long")
        .when(distance < median / factor, "too_short")
    )
    return (
        lookup_join(with_route(trips), medians, ROUTE_COLUMNS)
        .select(
            "row_id",
            outlier_type.alias("finding"),
            distance.alias("distance_km"),
            median,
        )
        .where(F.isnotnull("finding"))
    )


def run_route_excess_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top 100 routes by delays in excess of the overall rate."""
    return route_excess_delays(read_trips(spark, data_dir))


def run_route_best_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the three suppliers with the lowest delay rate on each route."""
    return route_best_suppliers(read_trips(spark, data_dir))


def run_route_transit_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report transit time percentiles per route."""
    return route_transit_percentiles(read_trips(spark, data_dir))


def run_route_distance_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and outlier trip distances, along with the route median."""
    return route_distance_outliers(read_trips(spark, data_dir))
