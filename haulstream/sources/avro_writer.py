"""Avro binary encoding of flat records as a single Spark expression, so producers run entirely in the JVM."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from haulstream.sources.registry import Field, RecordSchema

# Maps each floating-point type to its byte width and the Java class and method that return its raw bits.
_FLOAT_BITS = {
    "float": (4, "java.lang.Float", "floatToRawIntBits"),
    "double": (8, "java.lang.Double", "doubleToRawLongBits"),
}


def encode_record_body(schema: RecordSchema, columns: Collection[str]) -> Column:
    """Encode a row as Avro binary, matching fields to columns by name. Returns null if a required field is null."""
    exprs = [
        _encode_field_sql(field, f"`{field.name}`" if field.name in columns else "NULL")
        for field in schema.fields
    ]
    return F.expr(f"concat({', '.join(exprs)})")


def _encode_field_sql(field: Field, column: str) -> str:
    value_sql = _value(field.kind, f"CAST({column} AS {field.spark_type})")
    if not field.union:
        return value_sql
    branch_tags = {
        kind: f"X'{2 * index:02x}'" for index, kind in enumerate(field.union)
    }
    return f"coalesce(concat({branch_tags[field.kind]}, {value_sql}), {branch_tags.get('null', 'NULL')})"


def _value(kind: str, value: str) -> str:
    if kind in ("int", "long"):
        return _varint(f"bigint({value})")
    if kind in ("string", "bytes"):
        return f"concat({_varint(f'bigint(octet_length({value}))')}, binary({value}))"
    if kind == "boolean":
        return f"binary(chr(int({value})))"
    if kind == "null":
        return "X''"
    width, java_class, method = _FLOAT_BITS[kind]
    hex_digits = f"right(lpad(hex(bigint(reflect('{java_class}', '{method}', {value}))), 16, '0'), {2 * width})"
    # Latin-1 has one character per byte, so reversing the string gives little-endian byte order.
    return f"if({value} IS NULL, NULL, encode(reverse(decode(unhex({hex_digits}), 'ISO-8859-1')), 'ISO-8859-1'))"


def _varint(number: str) -> str:
    """Build SQL that encodes a zigzag varint: 7-bit groups, least significant first, each with a continuation bit."""
    zigzag = f"(shiftleft({number}, 1) ^ shiftright({number}, 63))"
    byte = f"unhex(hex(({zigzag} >>> _shift & 127) | if({zigzag} >>> _shift >>> 7 = 0, 0, 128)))"
    encoded = f"aggregate(sequence(0, length(bin({zigzag})) - 1, 7), X'', (_bytes, _shift) -> concat(_bytes, {byte}))"
    return f"if({number} >= 0 AND {number} < 64, binary(chr(2 * {number})), {encoded})"
