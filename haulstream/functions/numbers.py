"""Numeric column expressions for prices and ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# At or above this magnitude, adjacent doubles are more than a cent apart, so rounding is a no-op.
_CENTS_PRECISION_LIMIT = float(2**46)


def wire_price(price: Column) -> Column:
    """Round-trip a price through float32 to match what consumers receive: 85.85 becomes 85.8499984741211."""
    return price.cast("double").cast("float").cast("double")


def round_cents(value: Column) -> Column:
    """Round the exact binary value of a double to two decimal places, with ties to even.

    ``round`` and ``bround`` use the decimal string representation and misround about 1 in 170 discounted prices.
    Multiplying by 100 can create a tie that the exact value does not have. Splitting the value into its high
    24 bits and the remainder recovers the multiplication's rounding error, whose sign breaks the tie.
    """
    cents = value * 100
    high_part = value.cast("float").cast("double")
    error = (high_part * 100 - cents) + (value - high_part) * 100
    tie_correction = F.when(
        F.abs(cents - F.rint(cents)) == 0.5, F.signum(error) / 2
    ).otherwise(0.0)
    return F.when(
        F.abs(value) < _CENTS_PRECISION_LIMIT, F.rint(cents + tie_correction) / 100
    ).otherwise(value)


def percentage(part: Column, total: Column) -> Column:
    """Return ``part / total * 100``, or 0 if ``total`` is 0."""
    return F.when(total == 0, 0.0).otherwise(part / total * 100)


def clamp(value: Column, lower: float, upper: float) -> Column:
    """Clamp the value to the range ``[lower, upper]``."""
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)
