"""Forward messages from one topic to another whose schema uses different field names or types."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from haulstream.feeds import products
from haulstream.sources.frames import (
    decode_to_latest_schema,
    encode_frame,
    split_dead_letters,
    value_hex,
)
from haulstream.sources.registry import Field, RecordSchema, Subject, WireNames
from haulstream.sources.tables import AppendSink
from haulstream.sources.topics import Topic, log_position
from haulstream.sources.workspace import Workspace
from haulstream.streaming.subscription import Subscription, subscribe

# A product schema with short field names and a 32-bit id, plus the mapping for its renamed fields.
SHORT_FIELDS = {
    "id": "int",
    "name": "string",
    "category": "string",
    "price": "float",
    "last_updated": "string",
}
SHORT_SCHEMA = RecordSchema(
    200_001, tuple(Field(name, dtype) for name, dtype in SHORT_FIELDS.items())
)
SHORT_NAMES = {"product_id": "id", "product_name": "name"}


def forward_records(
    subscription: Subscription,
    target: Topic,
    schema: RecordSchema,
    wire_names: WireNames,
    quarantine: AppendSink,
) -> StreamingQuery:
    """Re-encode each decodable message with ``schema`` and publish it once to ``target``, preserving its key.

    Fails at startup if a required field is absent from the source schema. A record is quarantined as
    ``missing:<field>`` if a required field is null, and as ``unfit:<field>`` if a value overflows its target type.
    """
    target_schema = Subject((schema,)).with_names(wire_names).latest
    source_names = subscription.subject.latest.names
    subscription.subject.require(target_schema.required)
    shared_fields = [
        field for field in target_schema.fields if field.name in source_names
    ]
    reject_reasons = [
        F.when(
            F.isnull(field.name), f"missing:{field.name}" if field.required else None
        ).when(
            F.col(field.name).try_cast(field.spark_type).isNull(), f"unfit:{field.name}"
        )
        for field in shared_fields
    ]

    def write_batch(batch: DataFrame, label: str) -> None:
        records, dead_letters = split_dead_letters(batch)
        quarantine.append(dead_letters, label)
        message_columns = {
            "msg_value": encode_frame(target_schema, records.columns),
            "source_position": log_position(),
        }
        target.publish(records.withColumns(message_columns), label)

    decoded = decode_to_latest_schema(
        subscription.messages(),
        subscription.subject,
        [field.name for field in shared_fields],
    )
    return subscription.run(
        decoded.withColumn("reason", F.coalesce("reason", *reject_reasons)),
        subscription.once_each(write_batch),
    )


def archive_records(
    subscription: Subscription,
    fields: Sequence[str],
    wire_names: WireNames,
    table: AppendSink,
    quarantine: AppendSink,
) -> StreamingQuery:
    """Append each decodable message once with its key, raw frame and ``fields``, resolved through ``wire_names``."""

    def write_batch(batch: DataFrame, label: str) -> None:
        quarantine.append(split_dead_letters(batch).rejected, label)
        table.append(
            batch.where(F.isnull("reason")).select("msg_key", "msg_value", *fields),
            label,
        )

    decoded = decode_to_latest_schema(
        subscription.messages(), subscription.subject.with_names(wire_names), fields
    )
    return subscription.run(decoded, subscription.once_each(write_batch))


def run_product_topic_bridge(
    spark: SparkSession,
    data_dir: str,
    schema: RecordSchema = SHORT_SCHEMA,
    wire_names: WireNames = SHORT_NAMES,
) -> DataFrame:
    """Forward product changes to a topic with different field names, then consume them using the same mapping."""
    workspace = Workspace.new(spark, "bridge")
    target = workspace.topic("forwarded")
    table = workspace.table("records")
    quarantine = workspace.table("dead-letters")
    forward_records(
        subscribe(workspace, data_dir, products.TOPIC),
        target,
        schema,
        wire_names,
        quarantine,
    )
    target_subscription = Subscription(
        target, Subject((schema,)), workspace.path("far-side")
    )
    archive_records(target_subscription, products.FIELDS, wire_names, table, quarantine)
    upcasts = {
        "product_id": F.col("product_id").cast("long"),
        "price": F.col("price").cast("double"),
    }
    return (
        table.read()
        .withColumns(upcasts)
        .select("msg_key", value_hex(), *products.FIELDS)
    )
