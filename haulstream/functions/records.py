"""Column expressions for record keys, IDs, labels and nested structures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def message_key(value: Column) -> Column:
    """Cast a single field to a string message key."""
    return value.cast("string")


def composite_key(first: Column, second: Column) -> Column:
    """Concatenate two fields with a hyphen, which can reduce partition skew compared with either field alone."""
    return F.concat(first, F.lit("-"), second)


def key_partition(key: Column, num_partitions: int) -> Column:
    """Return the topic partition for a key: the CRC-32 of its UTF-8 bytes modulo ``num_partitions``."""
    return (F.crc32(F.coalesce(key, F.lit("")).cast("binary")) % num_partitions).cast(
        "int"
    )


def document_id(source: Column, partition: Column, offset: Column) -> Column:
    """Build a 24-digit hex document ID for a message or an export row.

    The ID packs 16 bits of the source name's checksum, the partition and the offset within it. It is stable across
    replays and, unlike a hash, cannot collide within a source of up to 65,536 partitions.
    """
    parts = [
        (F.crc32(source.cast("binary")) % 2**16, 4),
        (F.pmod(partition, 2**16), 4),
        (offset, 16),
    ]
    return F.lower(
        F.concat(*[F.lpad(F.hex(value), width, "0") for value, width in parts])
    )


def message_row_id(partition: Column, offset: Column) -> Column:
    """Build a row ID that is unique within a topic, increases with the offset and exceeds all export row IDs."""
    return F.shiftleft(offset, 16).bitwiseOR(partition).bitwiseOR(2**62)


def upper_category(category: Column) -> Column:
    """Uppercase the category using full Unicode case mapping, without trimming whitespace."""
    return F.upper(category)


def default_label(value: Column, label: str = "Unknown") -> Column:
    """Replace null with a display label. Intended for use after grouping."""
    return F.coalesce(value, F.lit(label))


def nest_fields(**fields: str) -> Column:
    """Build a struct from keyword arguments that map field names to source column names."""
    return F.struct(*[F.col(column).alias(field) for field, column in fields.items()])


def record_json(*columns: str | Column) -> Column:
    """Serialize the columns as a JSON object, including null fields."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})
