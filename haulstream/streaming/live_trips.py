"""Streaming reports and alerts on the trip topic. Each micro-batch writes only the rows that it changes."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from haulstream.feeds import trips as feed
from haulstream.functions.cells import parse_timestamp
from haulstream.functions.numbers import percentage
from haulstream.functions.times import epoch_micros, hours_between, micros_between
from haulstream.operators.lookup import lookup_join
from haulstream.operators.quantiles import exact_quantiles, nearest_rank_quantile
from haulstream.sources.tables import KeyedTable
from haulstream.sources.topics import LOG_ORDER, log_position
from haulstream.sources.workspace import Workspace
from haulstream.staging import cached
from haulstream.streaming.subscription import Subscription, subscribe

_ENRICHMENT_FIELDS = ("ontime_flag", "delay_flag", *feed.COORDINATE_COLUMNS)


def live_trips(subscription: Subscription, *fields: str) -> DataFrame:
    """Stream decodable messages as trips with only ``fields``, position and status. Redeliveries are included."""
    required_fields = (*fields, *_ENRICHMENT_FIELDS)
    return feed.enrich_trips(
        subscription.records(*required_fields).select(
            "topic", *LOG_ORDER, *required_fields
        )
    )


def _maintain_running_totals(
    subscription: Subscription,
    trips: DataFrame,
    report: KeyedTable,
    to_partials: Callable[[DataFrame], DataFrame],
    merge_partials: Callable[[GroupedData], DataFrame],
) -> StreamingQuery:
    """Incrementally aggregate trips into a report, counting each message exactly once.

    ``to_partials`` maps each trip to partial aggregates, and ``merge_partials`` combines them per report key.
    """

    def write_batch(batch: DataFrame, label: str) -> None:
        partials = to_partials(batch)
        stored = report.read(
            matching=partials.select(*report.keys), before=label, like=partials
        )
        report.upsert(
            merge_partials(
                partials.union(stored.select(*partials.columns)).groupBy(*report.keys)
            ),
            label,
        )

    return subscription.run(trips, subscription.once_each(write_batch))


def _sums(*columns: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in columns]


def _indicator_columns(**conditions: Column) -> list[Column]:
    return [
        condition.cast("long").alias(name) for name, condition in conditions.items()
    ]


def _partial_distance_aggregates() -> list[Column]:
    return [
        F.col(feed.DISTANCE).alias("_distance"),
        *_indicator_columns(_measured=F.isnotnull(feed.DISTANCE)),
    ]


def _mean_distance(name: str) -> list[Column]:
    return [
        F.try_divide(F.sum("_distance"), F.sum("_measured")).alias(name),
        *_sums("_distance", "_measured"),
    ]


def track_route_delays(subscription: Subscription, path: str) -> StreamingQuery:
    """Incrementally update the delay report for all routes."""

    def to_partials(trips: DataFrame) -> DataFrame:
        counts = _indicator_columns(
            total_trips=F.lit(True), delayed_trips=feed.is_delayed()
        )
        return feed.with_route(trips).select(
            *feed.ROUTE_COLUMNS, *counts, *_partial_distance_aggregates()
        )

    def merge_partials(routes: GroupedData) -> DataFrame:
        intensity = percentage(F.sum("delayed_trips"), F.sum("total_trips")).alias(
            "delay_intensity_percentage"
        )
        return routes.agg(
            *_sums("total_trips", "delayed_trips"),
            intensity,
            *_mean_distance("average_distance"),
        )

    trips = live_trips(
        subscription, "origin_location", "destination_location", feed.DISTANCE
    )
    return _maintain_running_totals(
        subscription,
        trips,
        KeyedTable(subscription.spark, path, feed.ROUTE_COLUMNS),
        to_partials,
        merge_partials,
    )


def track_supplier_totals(
    subscription: Subscription, history: DataFrame, path: str
) -> StreamingQuery:
    """Maintain statistics per ``supplierid``, seeded from ``history`` on the first run only."""

    def to_partials(trips: DataFrame, is_live: bool = True) -> DataFrame:
        counts = _indicator_columns(
            total_trips=F.lit(True),
            live_trips=F.lit(is_live),
            delayed_count=feed.is_delayed(),
        )
        min_max_columns = [
            F.col(feed.DISTANCE).alias(name)
            for name in ("min_distance", "max_distance")
        ]
        return trips.select(
            "supplierid", *counts, *_partial_distance_aggregates(), *min_max_columns
        )

    def merge_partials(suppliers: GroupedData) -> DataFrame:
        return suppliers.agg(
            *_sums("total_trips", "live_trips", "delayed_count"),
            *_mean_distance("avg_distance"),
            F.min("min_distance").alias("min_distance"),
            F.max("max_distance").alias("max_distance"),
        )

    report = KeyedTable(subscription.spark, path, ["supplierid"])
    if not report.exists():
        report.replace(
            merge_partials(to_partials(history, is_live=False).groupBy("supplierid")),
            "history",
        )
    return _maintain_running_totals(
        subscription,
        live_trips(subscription, "supplierid", feed.DISTANCE),
        report,
        to_partials,
        merge_partials,
    )


def track_origin_delay_windows(
    subscription: Subscription,
    path: str,
    length: str = "24 hours",
    slide: str = "6 hours",
) -> StreamingQuery:
    """Maintain the delay rate per ``origin`` and sliding ``window_start``. Late messages update past windows."""

    def to_partials(trips: DataFrame) -> DataFrame:
        counts = _indicator_columns(
            report_count=F.lit(True), delayed_reports=feed.is_delayed()
        )
        windowed = feed.with_route(trips).select(
            "origin", F.window("msg_time", length, slide), *counts
        )
        bounds = {f"window_{side}": F.col("window")[side] for side in ("start", "end")}
        return windowed.withColumns(bounds).drop("window")

    def merge_partials(windows: GroupedData) -> DataFrame:
        return windows.agg(
            F.max("window_end").alias("window_end"),
            *_sums("report_count", "delayed_reports"),
            percentage(F.sum("delayed_reports"), F.sum("report_count")).alias(
                "delay_pct"
            ),
        )

    report = KeyedTable(subscription.spark, path, ["origin", "window_start"])
    return _maintain_running_totals(
        subscription,
        live_trips(subscription, "origin_location"),
        report,
        to_partials,
        merge_partials,
    )


def track_vehicle_positions(subscription: Subscription, path: str) -> StreamingQuery:
    """Maintain the latest status and position per ``vehicle_no``. Without a valid GPS fix, the last one is retained."""

    def to_partials(trips: DataFrame) -> DataFrame:
        status_report = F.struct(*LOG_ORDER, "bookingid", "status").alias("_report")
        gps_fix = F.when(
            F.col("gps_valid"), F.struct(*LOG_ORDER, *feed.COORDINATE_COLUMNS)
        ).alias("_fix")
        return trips.select(
            "vehicle_no",
            *_indicator_columns(message_count=F.lit(True)),
            status_report,
            gps_fix,
        )

    def merge_partials(vehicles: GroupedData) -> DataFrame:
        latest = vehicles.agg(
            *_sums("message_count"),
            F.max("_report").alias("_report"),
            F.max("_fix").alias("_fix"),
        )
        status_columns = (
            F.col("_report.msg_time").alias("last_seen"),
            "_report.bookingid",
            "_report.status",
        )
        return latest.select(
            "*",
            *status_columns,
            F.col("_fix.msg_time").alias("fix_time"),
            "_fix.curr_lat",
            "_fix.curr_lon",
        )

    trips = live_trips(subscription, "vehicle_no", "bookingid").where(
        F.isnotnull("vehicle_no")
    )
    return _maintain_running_totals(
        subscription,
        trips,
        KeyedTable(subscription.spark, path, ["vehicle_no"]),
        to_partials,
        merge_partials,
    )


def track_sessions(
    subscription: Subscription, path: str, gap: timedelta = timedelta(minutes=30)
) -> StreamingQuery:
    """Maintain tracking sessions keyed by ``vehicle_no`` and ``session_start``. A late message may merge two sessions.

    Messages are pre-aggregated into time buckets of width ``gap``, so a bucket never spans two sessions. This bounds
    the partial sessions to merge per vehicle by the number of buckets, regardless of message volume.
    """
    sessions = KeyedTable(subscription.spark, path, ["vehicle_no", "session_start"])
    gap_micros = gap // timedelta(microseconds=1)

    def write_batch(batch: DataFrame, label: str) -> None:
        bucketed = batch.select(
            "vehicle_no",
            F.floor(epoch_micros(F.col("msg_time")) / gap_micros).alias("spell"),
            F.col("msg_time").alias("session_start"),
            F.col("msg_time").alias("session_end"),
            F.lit(1).alias("message_count"),
            (~F.col("gps_valid")).cast("int").alias("no_fix_count"),
        )
        partial_sessions = _aggregate_sessions(bucketed)
        stored = sessions.read(
            matching=batch.select("vehicle_no"), before=label, like=partial_sessions
        )
        with cached(
            _merge_sessions(partial_sessions.unionByName(stored), gap_micros)
        ) as merged:
            sessions.reconcile(stored, merged, label)

    trips = live_trips(subscription, "vehicle_no").where(F.isnotnull("vehicle_no"))
    return subscription.run(trips, subscription.once_each(write_batch))


def _aggregate_sessions(partial_sessions: DataFrame) -> DataFrame:
    totals = partial_sessions.groupBy("vehicle_no", "spell").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("message_count").alias("message_count"),
        F.sum("no_fix_count").alias("no_fix_count"),
    )
    return totals.drop("spell")


def _merge_sessions(partial_sessions: DataFrame, gap_micros: int) -> DataFrame:
    vehicle_window = Window.partitionBy("vehicle_no").orderBy("session_start")
    previous_end = F.max("session_end").over(
        vehicle_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = partial_sessions.withColumn(
        "after_silence",
        micros_between(previous_end, F.col("session_start")) > gap_micros,
    )
    return _aggregate_sessions(
        flagged.withColumn("spell", F.count_if("after_silence").over(vehicle_window))
    )


def compute_transit_thresholds(history: DataFrame, min_trips: int = 5) -> DataFrame:
    """Return the p90 transit time as ``limit_hours`` for each route with at least ``min_trips`` completed trips."""
    completed = feed.filter_known_routes(feed.filter_completed_trips(history))
    thresholds = exact_quantiles(
        completed,
        feed.ROUTE_COLUMNS,
        feed.transit_hours(),
        limit_hours=nearest_rank_quantile(9, 10),
    )
    return thresholds.where(F.col("value_count") >= min_trips).drop("value_count")


def alert_slow_trips(
    subscription: Subscription, history: DataFrame, path: str
) -> StreamingQuery:
    """Maintain one alert per ``bookingid``, raised by its first message that exceeds the route's transit threshold.

    Thresholds come from :func:`compute_transit_thresholds` and are fixed on the first run. A late message with an
    earlier log position replaces the alert.
    """
    alerts = KeyedTable(subscription.spark, path, ["bookingid"], sequence="precedence")
    thresholds = subscription.state.keyed_table("limits", feed.ROUTE_COLUMNS)
    if not thresholds.exists():
        thresholds.replace(compute_transit_thresholds(history))

    def write_batch(batch: DataFrame, label: str) -> None:
        slow_trips = lookup_join(batch, thresholds.read(), feed.ROUTE_COLUMNS).where(
            F.col("elapsed_hours") > F.col("limit_hours")
        )
        negated_position = F.transform(log_position(), F.negative).alias("precedence")
        new_alerts = slow_trips.select(
            "bookingid",
            "vehicle_no",
            "msg_time",
            "elapsed_hours",
            "limit_hours",
            negated_position,
        )
        alerts.upsert(new_alerts, label)

    fields = (
        "bookingid",
        "vehicle_no",
        "origin_location",
        "destination_location",
        "trip_start_date",
        "data_ping_time",
    )
    trips = feed.with_route(
        feed.enrich_trips(subscription.records(*fields, *_ENRICHMENT_FIELDS))
    )
    elapsed = hours_between(
        parse_timestamp(F.col("trip_start_date")),
        parse_timestamp(F.col("data_ping_time")),
    )
    trips = trips.select(
        *LOG_ORDER,
        *feed.ROUTE_COLUMNS,
        "bookingid",
        "vehicle_no",
        elapsed.alias("elapsed_hours"),
    )
    return subscription.run(trips.where(F.isnotnull("bookingid")), write_batch)


def run_stream_route_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the route delay report as trip messages arrive."""
    workspace = Workspace.new(spark, "live-routes")
    track_route_delays(
        subscribe(workspace, data_dir, feed.TOPIC), workspace.path("report")
    )
    return workspace.read("report")


def run_stream_supplier_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed supplier statistics from the trip history and update them from the topic."""
    workspace = Workspace.new(spark, "live-suppliers")
    track_supplier_totals(
        subscribe(workspace, data_dir, feed.TOPIC),
        feed.read_trips(spark, data_dir),
        workspace.path("report"),
    )
    return workspace.read("report")


def run_stream_origin_delay_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the delay rate of each origin over a 24-hour sliding window."""
    workspace = Workspace.new(spark, "live-origins")
    track_origin_delay_windows(
        subscribe(workspace, data_dir, feed.TOPIC), workspace.path("report")
    )
    return workspace.read("report")


def run_stream_vehicle_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each vehicle's latest status and last known position."""
    workspace = Workspace.new(spark, "live-vehicles")
    track_vehicle_positions(
        subscribe(workspace, data_dir, feed.TOPIC), workspace.path("vehicles")
    )
    return workspace.read("vehicles")


def run_stream_tracking_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each vehicle's tracking messages by inactivity gap."""
    workspace = Workspace.new(spark, "live-sessions")
    track_sessions(
        subscribe(workspace, data_dir, feed.TOPIC), workspace.path("sessions")
    )
    return workspace.read("sessions")


def run_stream_slow_trip_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert once per booking that exceeds the 90th percentile of historical transit times on its route."""
    workspace = Workspace.new(spark, "slow-trips")
    alert_slow_trips(
        subscribe(workspace, data_dir, feed.TOPIC),
        feed.read_trips(spark, data_dir),
        workspace.path("alerts"),
    )
    return workspace.read("alerts")
