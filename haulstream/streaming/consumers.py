"""Trip, order and product consumers. Each decodes its topic, applies its feed's rules, and quarantines bad messages."""

from __future__ import annotations

from types import SimpleNamespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from haulstream.feeds import orders, products, trips
from haulstream.functions.records import document_id, message_row_id
from haulstream.plans.orders.ingest import (
    BY_LOG,
    validate_messages,
    order_table,
    upsert_validated,
)
from haulstream.sources.frames import (
    decode_to_latest_schema,
    clear_decoded_payloads,
    split_dead_letters,
)
from haulstream.sources.tables import (
    AppendSink,
    AppendTable,
    UpsertSink,
    json_lines_log,
)
from haulstream.sources.topics import MESSAGE_ID
from haulstream.sources.workspace import Workspace
from haulstream.streaming.subscription import Subscription, subscribe

# JSON keys and data types of a product log record.
PRODUCT_LOG_KEYS = {
    "id": "bigint",
    "name": "string",
    "category": "string",
    "price": "double",
    "last_updated": "string",
}


def product_log(spark: SparkSession, path: str) -> AppendTable:
    """Open the JSON Lines log of repriced product changes."""
    return json_lines_log(
        spark,
        path,
        ", ".join(f"{key} {dtype}" for key, dtype in PRODUCT_LOG_KEYS.items()),
    )


def to_trip_documents(records: DataFrame) -> DataFrame:
    """Convert decoded trip messages to enriched trip store rows, with ids derived from their offsets."""
    topic, partition, offset = map(F.col, MESSAGE_ID)
    id_columns = {
        "doc_id": document_id(topic, partition, offset),
        "row_id": message_row_id(partition, offset),
    }
    numeric_columns = {
        name: F.col(name).cast("double") for name in trips.NUMERIC_COLUMNS
    }
    return (
        trips.enrich_trips(records)
        .withColumns(id_columns | numeric_columns)
        .select(*trips.STORE_COLUMNS)
    )


def consume_trips(
    subscription: Subscription, store: AppendSink, quarantine: AppendSink
) -> StreamingQuery:
    """Enrich each trip message, assign it a document id, and append it to the store exactly once."""

    def write_batch(batch: DataFrame, label: str) -> None:
        records, dead_letters = split_dead_letters(batch)
        quarantine.append(dead_letters, label)
        store.append(to_trip_documents(records), label)

    decoded = decode_to_latest_schema(
        subscription.messages(), subscription.subject, trips.FIELDS
    )
    return subscription.run(
        clear_decoded_payloads(decoded), subscription.once_each(write_batch)
    )


def consume_orders(
    subscription: Subscription,
    table: UpsertSink,
    quarantine: AppendSink,
    ordering: str = BY_LOG,
) -> StreamingQuery:
    """Upsert valid order messages into the order table, keeping the latest per order according to ``ordering``.

    Upserts are idempotent, so only dead letters are checked for redeliveries.
    """
    table.rank_by(ordering)
    deduplicating_quarantine = SimpleNamespace(
        append=subscription.once_each(quarantine.append)
    )

    def write_batch(batch: DataFrame, label: str) -> None:
        upsert_validated(batch, table, deduplicating_quarantine, label, ordering)

    return subscription.run(
        validate_messages(subscription.messages(), subscription.subject), write_batch
    )


def consume_products(
    subscription: Subscription, log: AppendSink, quarantine: AppendSink
) -> StreamingQuery:
    """Reprice each product change and append it to the log exactly once."""

    def write_batch(batch: DataFrame, label: str) -> None:
        records, dead_letters = split_dead_letters(batch)
        quarantine.append(dead_letters, label)
        log.append(
            products.reprice_products(records)
            .select(*products.FIELDS)
            .toDF(*PRODUCT_LOG_KEYS),
            label,
        )

    decoded = decode_to_latest_schema(
        subscription.messages(), subscription.subject, products.FIELDS
    )
    return subscription.run(decoded, subscription.once_each(write_batch))


def run_trips_consume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the trip topic into a trip store."""
    workspace = Workspace.new(spark, "trips-consume")
    store = workspace.table("trips")
    consume_trips(
        subscribe(workspace, data_dir, trips.TOPIC),
        store,
        workspace.table("dead-letters"),
    )
    return store.read().drop("row_id")


def run_orders_consume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the order topic into a table keyed by order."""
    workspace = Workspace.new(spark, "orders-consume")
    table = order_table(spark, workspace.path("orders"))
    consume_orders(
        subscribe(workspace, data_dir, orders.TOPIC),
        table,
        workspace.table("dead-letters"),
    )
    return table.read()


def run_products_consume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the product topic into a repriced JSON Lines log."""
    workspace = Workspace.new(spark, "products-consume")
    log = product_log(spark, workspace.path("log"))
    consume_products(
        subscribe(workspace, data_dir, products.TOPIC),
        log,
        workspace.table("dead-letters"),
    )
    return log.read().toDF(*products.FIELDS)
