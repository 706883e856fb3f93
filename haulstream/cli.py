"""Move trips, orders and product changes from their sources into tables, and report on them."""

from __future__ import annotations

import argparse
import json
import time
from collections.abc import Sequence
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from haulstream import catalog
from haulstream.feeds import orders, products, trips
from haulstream.plans.orders.ingest import SEQUENCE_COLUMN, order_table
from haulstream.plans.trips import reports
from haulstream.session import build_session
from haulstream.sources.connectors import ConnectorTable, KafkaTopic, read_jdbc_table
from haulstream.sources.registry import Subject, load_subject
from haulstream.sources.tables import AppendSink, UpsertSink, read_stored_table
from haulstream.sources.topics import FileTopic, Topic
from haulstream.streaming import flows, live_orders, live_products, live_trips
from haulstream.streaming.consumers import product_log
from haulstream.streaming.replay import PacedTopic
from haulstream.streaming.subscription import Subscription
from haulstream.streaming.trip_store import TripStore

_TOPICS = {"trips": trips.TOPIC, "orders": orders.TOPIC, "products": products.TOPIC}
_REPORTS = {
    "supplier_stats": reports.supplier_stats,
    "route_delay_intensity": partial(reports.route_delay_intensity, nested=True),
    "fleet_efficiency": partial(reports.fleet_efficiency, nested=True),
}
_LIVE_TABLES = {
    "route_delays": (trips.TOPIC, live_trips.track_route_delays),
    "supplier_totals": (trips.TOPIC, live_trips.track_supplier_totals),
    "origin_delay_windows": (trips.TOPIC, live_trips.track_origin_delay_windows),
    "vehicle_position": (trips.TOPIC, live_trips.track_vehicle_positions),
    "tracking_sessions": (trips.TOPIC, live_trips.track_sessions),
    "slow_trip_alerts": (trips.TOPIC, live_trips.alert_slow_trips),
    "order_status_counts": (orders.TOPIC, live_orders.track_status_counts),
    "unshipped_orders": (orders.TOPIC, live_orders.alert_unshipped_orders),
    "product_dedup": (products.TOPIC, live_products.pass_new_records),
    "price_jumps": (products.TOPIC, live_products.alert_price_jumps),
}
_TABLES_REQUIRING_HISTORY = ("supplier_totals", "slow_trip_alerts")
_PREVIEW_ROWS = 100


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, job in catalog.discover_jobs().items():
            print(f"{name:32}{job.__doc__}")
        return
    if options.command == "follow" and (
        options.name in _TABLES_REQUIRING_HISTORY
    ) != bool(options.history):
        parser.error(
            f"--history goes with {' and '.join(_TABLES_REQUIRING_HISTORY)}, and only with these"
        )
    if (
        options.command == "flow"
        and options.start == "latest"
        and options.feed != "products"
    ):
        parser.error("--start latest goes with the product flow only")
    options.action(SparkSession.getActiveSession() or build_session(), options)


def _handle_run(spark: SparkSession, options: argparse.Namespace) -> None:
    _write_or_show(catalog.discover_jobs()[options.job](spark, options.data), options)


def _handle_flow(spark: SparkSession, options: argparse.Namespace) -> None:
    topic, subject = _open_topic(spark, _TOPICS[options.feed], options)
    sink = _open_sink(spark, options)
    if options.batch_limit:
        topic = PacedTopic(
            topic,
            f"{options.state}/pacing",
            options.batch_limit,
            f"{options.pause} seconds",
        )

    while True:
        if options.feed == "products":
            flows.product_flow(
                _read_product_table(spark, options),
                topic,
                sink,
                subject,
                options.state,
                options.start,
            )
        else:
            flow = flows.trip_flow if options.feed == "trips" else flows.order_flow
            flow(
                options.source,
                topic,
                sink,
                subject,
                options.state,
                options.config.get("headers"),
            )
        if options.every is None:
            return
        time.sleep(options.every)


def _handle_follow(spark: SparkSession, options: argparse.Namespace) -> None:
    topic_name, job = _LIVE_TABLES[options.name]
    interval = None if options.every is None else f"{options.every} seconds"
    subscription = Subscription(
        *_open_topic(spark, topic_name, options), options.state, options.start, interval
    )
    history = [read_stored_table(spark, options.history)] if options.history else []
    job(subscription, *history, options.sink).awaitTermination()


def _report(spark: SparkSession, options: argparse.Namespace) -> None:
    _write_or_show(
        _REPORTS[options.report](
            _open_trip_store(spark, options.store, options).lookup()
        ),
        options,
    )


def _handle_lookup(spark: SparkSession, options: argparse.Namespace) -> None:
    _write_or_show(
        _open_trip_store(spark, options.store, options).lookup(
            options.status, options.vehicle, options.gps_only
        ),
        options,
    )


def _handle_show(spark: SparkSession, options: argparse.Namespace) -> None:
    _write_or_show(read_stored_table(spark, options.table), options)


def _open_trip_store(
    spark: SparkSession, path: str | None, options: argparse.Namespace
) -> TripStore:
    if path:
        return TripStore(spark, "parquet", {"path": path})
    return TripStore(spark, options.connector, options.config.get("sink", {}))


def _open_sink(
    spark: SparkSession, options: argparse.Namespace
) -> AppendSink | UpsertSink:
    if options.feed == "trips":
        return _open_trip_store(spark, options.sink, options)
    if options.sink:
        return (order_table if options.feed == "orders" else product_log)(
            spark, options.sink
        )
    keys = orders.KEY_COLUMNS if options.feed == "orders" else ()
    sink_options = options.config.get("sink", {})
    return ConnectorTable(
        spark,
        options.connector,
        sink_options,
        keys,
        SEQUENCE_COLUMN,
        options.overwrites_by_key,
    )


def _open_topic(
    spark: SparkSession, name: str, options: argparse.Namespace
) -> tuple[Topic, Subject]:
    subject = load_subject(
        spark.read.parquet(options.schemas), name, options.config.get("fields")
    )
    if options.topic:
        return FileTopic(spark, options.topic, name), subject
    kafka_options = {
        "kafka.bootstrap.servers": options.brokers,
        **options.config.get("kafka", {}),
    }
    return KafkaTopic(spark, name, kafka_options), subject


def _read_product_table(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if not options.source.startswith("jdbc:"):
        return spark.read.parquet(options.source)
    columns = options.columns.split(",")
    jdbc_options = options.config.get("jdbc")
    df = read_jdbc_table(
        spark, options.source, options.table, columns[0], columns, options=jdbc_options
    )
    return df.toDF(*products.FIELDS)


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.out:
        df.write.format(options.format).option("ignoreNullFields", False).save(
            options.out
        )
    else:
        df.show(_PREVIEW_ROWS, truncate=False)


def _load_json_file(path: str) -> dict:
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _build_output_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--out",
        help="new folder for the whole result; without it, the first rows are printed",
    )
    parser.add_argument(
        "--format",
        default="parquet",
        choices=["parquet", "json"],
        help="format of --out",
    )
    return parser


def _build_topic_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    transport_group = parser.add_mutually_exclusive_group(required=True)
    transport_group.add_argument("--topic", help="folder that holds the topic")
    transport_group.add_argument(
        "--brokers", help="Kafka bootstrap servers that hold the topic"
    )
    parser.add_argument(
        "--schemas", required=True, help="Parquet table of registered schemas"
    )
    parser.add_argument(
        "--state", required=True, help="folder in which this command keeps its progress"
    )
    parser.add_argument(
        "--every",
        type=int,
        metavar="SECONDS",
        help="keep running; by default, stop when caught up",
    )
    parser.add_argument(
        "--start",
        default="earliest",
        choices=["earliest", "latest"],
        help="where a first run starts",
    )
    _add_config_argument(parser)
    return parser


def _build_store_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    store_group = parser.add_mutually_exclusive_group(required=True)
    store_group.add_argument("--store", help="folder of the trip store")
    store_group.add_argument(
        "--connector", help="Spark format that the flow wrote to instead"
    )
    _add_config_argument(parser)
    return parser


def _add_config_argument(parser: argparse.ArgumentParser) -> None:
    help_text = (
        'JSON file with "kafka", "jdbc" and "sink" options, "headers" and "fields"'
    )
    parser.add_argument("--config", type=_load_json_file, default={}, help=help_text)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="haulstream", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    output = [_build_output_parser()]
    topic = [_build_topic_parser()]
    store = [_build_store_parser()]

    flow = commands.add_parser(
        "flow",
        parents=topic,
        help="move what is new in a source through its topic to its sink",
    )
    flow.add_argument("feed", choices=list(_TOPICS))
    flow.add_argument(
        "--source",
        required=True,
        help="folder of CSV files; for products, a Parquet table or JDBC URL",
    )
    flow.add_argument(
        "--table", default="product", help="name of the product table behind a JDBC URL"
    )
    flow.add_argument(
        "--columns",
        default="id,name,category,price,last_updated",
        help="its columns, in this order",
    )
    sink_group = flow.add_mutually_exclusive_group(required=True)
    sink_group.add_argument(
        "--sink", help="folder of the trip store, order table or product log"
    )
    sink_group.add_argument(
        "--connector", help="Spark format of a database or of files to write to instead"
    )
    flow.add_argument(
        "--overwrites-by-key",
        action="store_true",
        help="vouch that the connector does; orders need it",
    )
    flow.add_argument(
        "--batch-limit",
        type=int,
        metavar="ROWS",
        help="publish at most this many rows at a time",
    )
    flow.add_argument(
        "--pause",
        type=int,
        default=0,
        metavar="SECONDS",
        help="time from one such batch to the next",
    )
    flow.set_defaults(action=_handle_flow)

    follow = commands.add_parser(
        "follow",
        parents=topic,
        help="keep a report or alert table current from a topic",
    )
    follow.add_argument("name", choices=list(_LIVE_TABLES))
    follow.add_argument("--sink", required=True, help="folder of the table")
    follow.add_argument(
        "--history", help="folder of a trip store with the trips from before the topic"
    )
    follow.set_defaults(action=_handle_follow)

    report = commands.add_parser(
        "report", parents=output + store, help="report on a trip store"
    )
    report.add_argument("report", choices=list(_REPORTS))
    report.set_defaults(action=_report)

    lookup = commands.add_parser(
        "lookup", parents=output + store, help="find trips in a trip store"
    )
    lookup.add_argument("--status", help="On Time, Delayed or Unknown")
    lookup.add_argument("--vehicle", help="number plate")
    lookup.add_argument(
        "--gps-only", action="store_true", help="only trips with a GPS signal"
    )
    lookup.set_defaults(action=_handle_lookup)

    show = commands.add_parser(
        "show", parents=output, help="read a store, keyed table or quarantine"
    )
    show.add_argument("table", help="its folder")
    show.set_defaults(action=_handle_show)

    run = commands.add_parser(
        "run", parents=output, help="run one job on a data folder"
    )
    run.add_argument("job", choices=list(catalog.discover_jobs()), metavar="JOB")
    run.add_argument("--data", required=True, help="folder with the input tables")
    run.set_defaults(action=_handle_run)

    commands.add_parser("list", help="list the jobs that run on a data folder")
    return parser
