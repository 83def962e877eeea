"""Arithmetic on sensor values and counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    """Convert a column name or expression to a Column."""
    return F.col(value) if isinstance(value, str) else value


def is_missing(value: Column | str) -> Column:
    """Return true for null and NaN. Infinity does not count as missing."""
    return F.isnull(value) | F.isnan(value)


def is_finite(value: Column | str) -> Column:
    """Return false for null, NaN and positive or negative infinity."""
    return F.coalesce(F.abs(value) < float("inf"), F.lit(False))


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null, since Spark orders NaN above every number."""
    return F.when(~F.isnan(value), as_column(value))


def null_to_zero(value: Column | str) -> Column:
    """Replace null with zero."""
    return F.coalesce(value, F.lit(0))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 for division by zero or a null operand."""
    return null_to_zero(F.try_divide(numerator, denominator))


def round_thousandths(value: Column | str) -> Column:
    """Round half to even at three decimal places, based on the exact binary value.

    Spark's ``round`` and ``bround`` use the shortest decimal representation, so they treat 2.0005
    as a tie even though the double is slightly larger. This function recovers the exact rounding
    error of ``value * 1000`` (Dekker's product) and uses it to resolve such apparent ties.
    """
    value = as_column(value)
    scaled = value * 1000.0
    split_product = value * float(2**27 + 1)
    high_bits = split_product - (split_product - value)
    error = (high_bits * 1000.0 - scaled) + (value - high_bits) * 1000.0
    is_apparent_tie = F.abs(scaled - F.rint(scaled)) == 0.5
    rounded = F.rint(
        F.when(is_apparent_tie, scaled + F.signum(error) * 0.5).otherwise(scaled)
    )
    # At or above 2**53 thousandths, adjacent doubles are more than 0.001 apart, so skip rounding.
    return F.when(F.abs(scaled) < float(2**53), rounded / 1000.0).otherwise(value)
