"""Strict parsers for string columns in raw exports. Malformed values return null instead of raising an error."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Null markers written by spreadsheets and export tools. The whole value must match, including case and whitespace.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Spark's casts are lenient ("1d", "Infinity", "2024-1-1"), so validate the format before casting.
_NUMBER_PATTERN = r"^ *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"
_TIMESTAMP_PATTERN = (
    r"^ *+(?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?)? *+\z"
)
_UUID_PATTERN = (
    r"^(?:urn:uuid:)?[{}]*+(?:\p{XDigit}{32}|-*+(?:\p{XDigit}-*+){32})[{}]*+\z"
)


def nan_to_null(value: Column) -> Column:
    """Replace NaN and infinite values with null so they do not propagate into averages."""
    return F.when(F.abs(value) < float("inf"), value)


def parse_number(cell: Column) -> Column:
    """Parse a decimal string, with optional sign, decimal point and exponent, as a finite double."""
    return F.when(cell.rlike(_NUMBER_PATTERN), nan_to_null(cell.try_cast("double")))


def parse_timestamp(cell: Column) -> Column:
    """Parse an ISO date or datetime, with up to six fractional digits, as ``timestamp_ntz``."""
    return F.when(cell.rlike(_TIMESTAMP_PATTERN), cell.try_cast("timestamp_ntz"))


def parse_formatted_timestamp(cell: Column, formats: Sequence[str]) -> Column:
    """Parse a zero-padded timestamp using the first matching format, such as ``MM/dd/yyyy HH:mm``.

    Fields are extracted by position because ``try_to_timestamp`` would interpret them in the session time zone.
    """
    text = F.trim(cell)

    def extract_field(fmt: str, token: str) -> Column:
        return (
            F.substring(text, fmt.index(token) + 1, len(token)).try_cast("int")
            if token in fmt
            else F.lit(0)
        )

    def try_parse(fmt: str) -> Column:
        pattern = re.sub("[yMdHms]", "[0-9]", re.escape(fmt))
        year, *month_to_minute, second = [
            extract_field(fmt, token)
            for token in ("yyyy", "MM", "dd", "HH", "mm", "ss")
        ]
        is_valid = text.rlike(rf"^{pattern}\z") & (year > 0) & (second < 60)
        return F.when(
            is_valid, F.try_make_timestamp_ntz(year, *month_to_minute, second)
        )

    return F.coalesce(*map(try_parse, formats))


def is_uuid(cell: Column) -> Column:
    """Return whether the value is 32 hex digits, ignoring a ``urn:uuid:`` prefix, surrounding braces and hyphens."""
    return cell.rlike(_UUID_PATTERN)


def canonical_uuid(cell: Column) -> Column:
    """Normalize a UUID to the lowercase 8-4-4-4-12 format."""
    digits = F.btrim(F.substring_index(cell, ":", -1), F.lit("{}"))
    formatted = F.lower(F.replace(digits, F.lit("-"))).cast("binary")
    for position in (21, 17, 13, 9):
        formatted = F.overlay(formatted, F.lit(b"-"), position, 0)
    return F.when(is_uuid(cell), formatted.cast("string"))


def parse_point(cell: Column) -> Column:
    """Parse ``"latitude,longitude"`` as ``struct<lat, lon>``. Out-of-range coordinates return null."""
    lat = parse_number(F.substring_index(cell, ",", 1))
    lon = parse_number(F.substr(cell, F.instr(cell, ",") + 1))
    is_valid = cell.contains(",") & (F.abs(lat) <= 90) & (F.abs(lon) <= 180)
    return F.when(is_valid, F.struct(lat.alias("lat"), lon.alias("lon")))
