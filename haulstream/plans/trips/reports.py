"""Trip queries and standard reports. Each report needs one partial aggregation and one small shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulstream.feeds.trips import (
    DELAYED,
    DISTANCE,
    NO_STATUS,
    ROUTE_COLUMNS,
    group_by_route,
    is_delayed,
    read_trips,
    start_month,
)
from haulstream.functions.numbers import percentage, round_cents
from haulstream.functions.records import default_label, nest_fields
from haulstream.operators.ranking import top_k
from haulstream.plans.trips.ingest import run_trips_load


class TripQuery(NamedTuple):
    """Filter criteria for a trip query."""

    status: str | None = None
    vehicle_no: str | None = None
    gps_only: bool = False


# Dispatchers monitor delays, trips with the placeholder plate for hired trucks, and trips with valid GPS but no status.
DEFAULT_TRIP_QUERIES = (
    TripQuery(status=DELAYED),
    TripQuery(vehicle_no="HIRED0000"),
    TripQuery(DELAYED, "HIRED0000", gps_only=True),
    TripQuery(NO_STATUS, "", gps_only=True),
)


def trip_count() -> Column:
    """Count all trips, including those with a null distance."""
    return F.count("*")


def delayed_count() -> Column:
    """Count delayed trips."""
    return F.count_if(is_delayed())


def mean_distance() -> Column:
    """Return the mean of the non-null distances, or null if there are none."""
    return F.avg(DISTANCE)


def min_max_distance() -> list[Column]:
    """Return the ``min_distance`` and ``max_distance`` aggregates, ignoring nulls."""
    return [
        F.min(DISTANCE).alias("min_distance"),
        F.max(DISTANCE).alias("max_distance"),
    ]


def delay_counts() -> list[Column]:
    """Return the ``total_trips`` and ``delayed_trips`` aggregates."""
    return [trip_count().alias("total_trips"), delayed_count().alias("delayed_trips")]


def delay_percentage() -> Column:
    """Compute the percentage of delayed trips from the :func:`delay_counts` columns."""
    return percentage(F.col("delayed_trips"), F.col("total_trips"))


def filter_trips(
    trips: DataFrame,
    status: str | None = None,
    vehicle_no: str | None = None,
    gps_only: bool = False,
) -> DataFrame:
    """Return the trips that match all filters. Filters set to None, an empty string or False are ignored."""
    filters = {"status": status, "vehicle_no": vehicle_no, "gps_valid": gps_only}
    return reduce(
        DataFrame.where,
        [F.col(name) == value for name, value in filters.items() if value],
        trips,
    )


def query_trips(trips: DataFrame, queries: Sequence[TripQuery]) -> DataFrame:
    """Union the query results, tagged with a 1-based ``request_no``. Each filter is pushed down to the table scan."""
    results = [
        filter_trips(trips, *query).select(F.lit(request_no).alias("request_no"), "*")
        for request_no, query in enumerate(queries, start=1)
    ]
    return reduce(DataFrame.unionByName, results)


def supplier_stats(trips: DataFrame, limit: int = 100) -> DataFrame:
    """Return the top suppliers by mean distance, with their trip and delay counts."""
    suppliers = trips.groupBy("supplierid").agg(
        mean_distance().alias("avg_distance"),
        trip_count().alias("total_trips"),
        delayed_count().alias("delayed_count"),
    )
    return top_k(suppliers, "avg_distance", ["supplierid"], limit)


def route_delays(trips: DataFrame) -> DataFrame:
    """Aggregate trip counts, delays and mean distance by directed route. Supports streaming DataFrames."""
    return group_by_route(trips).agg(
        *delay_counts(),
        percentage(delayed_count(), trip_count()).alias("delay_intensity_percentage"),
        mean_distance().alias("average_distance"),
    )


def route_delay_intensity(
    trips: DataFrame, limit: int = 100, nested: bool = False
) -> DataFrame:
    """Return the top routes by delay rate. ``nested`` combines origin and destination into a ``route`` column."""
    report = top_k(
        route_delays(trips), "delay_intensity_percentage", ROUTE_COLUMNS, limit
    )
    if not nested:
        return report
    route = nest_fields(origin="origin", destination="destination")
    return (
        report.withColumn("origin", route)
        .withColumnRenamed("origin", "route")
        .drop("destination")
    )


def fleet_efficiency(
    trips: DataFrame, limit: int = 10, nested: bool = False
) -> DataFrame:
    """Rank market types by descending mean distance. ``nested`` combines min and max into ``distance_range``."""
    markets = trips.groupBy(F.col("markettype").alias("market_type")).agg(
        round_cents(mean_distance()).alias("avg_distance_km"),
        trip_count().alias("trip_count"),
        *min_max_distance(),
    )
    ranked = top_k(markets, "avg_distance_km", ["market_type"], limit)
    report = ranked.withColumn("market_type", default_label(F.col("market_type")))
    if not nested:
        return report
    distance_range = nest_fields(min="min_distance", max="max_distance")
    return report.withColumn("distance_range", distance_range).drop(
        "min_distance", "max_distance"
    )


def standard_reports(trips: DataFrame) -> DataFrame:
    """Union the supplier, route and fleet reports, computing the metrics of all three for every row."""

    def build_report(
        report: str,
        keys: Sequence[str],
        metric: str,
        limit: int,
        mean: Column = mean_distance(),
    ) -> DataFrame:
        aliases = ["group_name", "destination"][: len(keys)]
        aggregated = trips.groupBy(
            *[F.col(key).alias(alias) for key, alias in zip(keys, aliases)]
        ).agg(
            *delay_counts(),
            percentage(delayed_count(), trip_count()).alias("delay_pct"),
            mean.alias("avg_distance"),
            *min_max_distance(),
        )
        return top_k(aggregated, metric, aliases, limit).select(
            F.lit(report).alias("report"), "*"
        )

    routes = build_report(
        "route", ["origin_location", "destination_location"], "delay_pct", 100
    )
    suppliers = build_report("supplier", ["supplierid"], "avg_distance", 100)
    fleets = build_report(
        "fleet", ["markettype"], "avg_distance", 10, round_cents(mean_distance())
    )
    labelled_fleets = fleets.withColumn(
        "group_name", default_label(F.col("group_name"))
    )
    return routes.unionByName(
        suppliers.union(labelled_fleets), allowMissingColumns=True
    )


def trip_report_rollup(trips: DataFrame) -> DataFrame:
    """Aggregate the report metrics by month, market type and supplier, with all subtotals.

    The cube runs on rows pre-aggregated to the finest grain, so trips are scanned and aggregated only once.
    """
    dimensions = {
        "all_months": "start_month",
        "all_markets": "markettype",
        "all_suppliers": "supplierid",
    }
    pre_aggregated = trips.groupBy(start_month(), "markettype", "supplierid").agg(
        *delay_counts(),
        F.sum(DISTANCE).alias("distance"),
        F.count(DISTANCE).alias("measured"),
    )
    cube = pre_aggregated.cube(*dimensions.values()).agg(
        *[(F.grouping(column) == 1).alias(flag) for flag, column in dimensions.items()],
        F.sum("total_trips").alias("total_trips"),
        F.sum("delayed_trips").alias("delayed_trips"),
        F.try_divide(F.sum("distance"), F.sum("measured")).alias("avg_distance"),
    )
    return cube.select(
        *dimensions,
        *dimensions.values(),
        "total_trips",
        "delayed_trips",
        delay_percentage().alias("delay_pct"),
        "avg_distance",
    )


def fleet_distance_bands(trips: DataFrame, band_km: float = 250.0) -> DataFrame:
    """Build a histogram of trip distances per market type. Null and negative distances get a null band."""
    distance = F.col(DISTANCE)
    bands = trips.groupBy(
        default_label(F.col("markettype")).alias("market_type"),
        F.when(distance >= 0, distance - distance % band_km).alias("band_from_km"),
    ).agg(trip_count().alias("trip_count"), delayed_count().alias("delayed_trips"))
    market_total = F.sum("trip_count").over(Window.partitionBy("market_type"))
    return bands.withColumn("share_pct", percentage(F.col("trip_count"), market_total))


def run_trips_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the trip store and run the default dispatcher queries against it."""
    return query_trips(run_trips_load(spark, data_dir), DEFAULT_TRIP_QUERIES)


def run_supplier_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top 100 suppliers by mean trip distance."""
    return supplier_stats(read_trips(spark, data_dir))


def run_route_delay_intensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top 100 routes by delay rate."""
    return route_delay_intensity(read_trips(spark, data_dir))


def run_fleet_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the trip distances of market and owned vehicles."""
    return fleet_efficiency(read_trips(spark, data_dir))


def run_trip_report_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report trips, delays and distance by month, market type and supplier, with all subtotals."""
    return trip_report_rollup(read_trips(spark, data_dir))


def run_fleet_distance_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of trip distances by market type."""
    return fleet_distance_bands(read_trips(spark, data_dir))
