"""Date parts, durations and formatting for ``timestamp_ntz`` columns, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def time_literal(value: datetime | None) -> Column:
    """Build a ``timestamp_ntz`` literal. Plain ``lit`` would interpret the value in the system time zone."""
    return F.lit(value and value.isoformat()).cast("timestamp_ntz")


def order_hour(time: Column) -> Column:
    """Return the hour of the day, from 0 to 23."""
    return F.hour(time)


def order_weekday(time: Column) -> Column:
    """Return the full English name of the weekday."""
    return F.get(F.lit(list(WEEKDAYS)), F.weekday(time))


def month_start(time: Column) -> Column:
    """Return the first day of the month as a date."""
    return F.trunc(time.cast("date"), "month")


def month_number(time: Column) -> Column:
    """Return a month index counted from year 0, for computing differences in calendar months."""
    return F.year(time) * 12 + F.month(time)


def iso_timestamp(time: Column) -> Column:
    """Format as ISO 8601 with a ``T`` separator and six fractional digits, omitted if all zero."""
    text = F.replace(time.cast("string"), F.lit(" "), F.lit("T"))
    return F.when(
        text.contains("."), F.rpad(text, len("yyyy-MM-ddTHH:mm:ss.SSSSSS"), "0")
    ).otherwise(text)


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return F.call_function("div", end - start, F.expr("INTERVAL '0.000001' SECOND"))


def epoch_micros(time: Column) -> Column:
    """Return the microseconds since 1970-01-01 00:00."""
    return micros_between(time_literal(datetime(1970, 1, 1)), time)


def hours_between(start: Column, end: Column) -> Column:
    """Return the fractional hours from ``start`` to ``end``."""
    return micros_between(start, end) / MICROS_PER_HOUR


def days_between(start: Column, end: Column) -> Column:
    """Return the fractional days from ``start`` to ``end``."""
    return micros_between(start, end) / MICROS_PER_DAY
