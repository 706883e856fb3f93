"""Encode and decode Confluent wire format frames: magic byte 0, a four-byte big-endian schema id and an Avro record.

PySpark does not bundle the Avro module, so framing, encoding and malformed message detection are implemented
as column expressions. Only the decoding of record bodies goes through Arrow.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from haulstream.operators.cleaning import ValidationResult
from haulstream.sources import avro_reader
from haulstream.sources.avro_writer import encode_record_body
from haulstream.sources.registry import RecordSchema, Subject
from haulstream.sources.topics import MESSAGE_ID

# Serialize the module with each task so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(avro_reader)

MAGIC_BYTE = b"\x00"
HEADER_BYTES = 5


def value_hex() -> Column:
    """Return the message payload as lowercase hex for display."""
    return F.lower(F.hex("msg_value")).alias("value_hex")


def frame_schema_id(payload: Column) -> Column:
    """Extract the schema id from the frame header, or return null if the header is invalid."""
    has_valid_header = (F.length(payload) >= HEADER_BYTES) & (
        F.substring(payload, 1, 1) == F.lit(MAGIC_BYTE)
    )
    return F.when(
        has_valid_header, F.conv(F.hex(F.substring(payload, 2, 4)), 16, 10).cast("long")
    )


def encode_frame(schema: RecordSchema, columns: Sequence[str]) -> Column:
    """Encode a row with the given columns as a frame. The result is null if any required field is null."""
    if missing_cols := [name for name in schema.required if name not in columns]:
        raise ValueError(
            f"Schema {schema.id} requires columns that the rows lack: {', '.join(missing_cols)}"
        )
    return F.concat(
        F.lit(MAGIC_BYTE + schema.id.to_bytes(4, "big")),
        encode_record_body(schema, columns),
    )


def encode_records(df: DataFrame, schema: RecordSchema) -> DataFrame:
    """Replace the schema's columns with a ``msg_value`` column containing the encoded frame."""
    return df.withColumn("msg_value", encode_frame(schema, df.columns)).drop(
        *schema.names
    )


def drop_tombstones(messages_df: DataFrame) -> DataFrame:
    """Drop tombstones. They neither add nor delete anything downstream."""
    return messages_df.where(F.isnotnull("msg_value"))


def decode_to_latest_schema(
    messages_df: DataFrame, subject: Subject, fields: Sequence[str] | None = None
) -> DataFrame:
    """Decode each message with its writer schema and project it to the latest schema, or only to ``fields``.

    All rows are kept, with ``schema_id`` and ``reason`` added. The reason is null for decoded messages and
    tombstones, and otherwise ``too_short``, ``bad_magic``, ``unknown_schema`` or ``bad_body``. Raises ``ValueError``
    if a requested field is not in the latest schema.
    """
    subject.require(fields or ())
    field_types = {field.name: field.spark_type for field in subject.latest.fields}
    record_type = StructType.fromDDL(
        ", ".join(f"`{name}` {field_types[name]}" for name in fields or field_types)
    )
    arrow_type = to_arrow_type(record_type)
    writer_schemas = {
        schema.id: [astuple(field) for field in schema.fields]
        for schema in subject.versions
    }

    @F.arrow_udf(record_type)
    def avro_record(schema_ids: pa.Array, bodies: pa.Array) -> pa.Array:
        return avro_reader.decode(schema_ids, bodies, writer_schemas, arrow_type)

    payload = F.col("msg_value")
    schema_id = F.col("schema_id")
    # Mark the UDF non-deterministic so that filter pushdown does not decode each message twice.
    record = avro_record.asNondeterministic()(
        schema_id, F.substr(payload, F.lit(HEADER_BYTES + 1))
    )
    reason = (
        F.when(payload.isNull() | F.isnotnull("_record"), F.lit(None))
        .when(F.length(payload) < HEADER_BYTES, "too_short")
        .when(schema_id.isNull(), "bad_magic")
        .when(~schema_id.isin(*writer_schemas), "unknown_schema")
        .otherwise("bad_body")
    )
    return (
        messages_df.withColumn("schema_id", frame_schema_id(payload))
        .withColumn("_record", record)
        .select(*messages_df.columns, "schema_id", reason.alias("reason"), "_record.*")
    )


def clear_decoded_payloads(decoded_df: DataFrame) -> DataFrame:
    """Empty the payloads that :func:`decode_to_latest_schema` decoded. Only dead letters still need the raw bytes."""
    is_decoded = F.isnotnull("msg_value") & F.isnull("reason")
    return decoded_df.withColumn(
        "msg_value", F.when(is_decoded, F.lit(b"")).otherwise(F.col("msg_value"))
    )


def split_dead_letters(decoded_df: DataFrame) -> ValidationResult:
    """Split :func:`decode_to_latest_schema` output into valid records and dead letters, which keep their payload."""
    valid_df = (
        drop_tombstones(decoded_df)
        .where(F.isnull("reason"))
        .drop("reason", "msg_value")
    )
    dead_letters_df = decoded_df.where(F.isnotnull("reason"))
    return ValidationResult(
        valid_df,
        dead_letters_df.select(
            *MESSAGE_ID, "msg_time", "msg_key", "reason", "schema_id", "msg_value"
        ),
    )


def decode_records(
    messages_df: DataFrame, subject: Subject, fields: Sequence[str] | None = None
) -> DataFrame:
    """Return the successfully decoded messages, with the payload replaced by the record's fields."""
    return split_dead_letters(
        decode_to_latest_schema(drop_tombstones(messages_df), subject, fields)
    ).accepted
