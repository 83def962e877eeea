"""UTC calendar arithmetic and formatting, computed from microseconds since the epoch."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def floor_divide(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def utc_day(time: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        floor_divide(F.unix_micros(time), MICROS_PER_DAY).cast("int")
    )


def utc_hour(time: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_micros(
        floor_divide(F.unix_micros(time), MICROS_PER_HOUR) * MICROS_PER_HOUR
    )


def elapsed_time(
    start: Column | str, end: Column | str, unit_micros: int = MICROS_PER_HOUR
) -> Column:
    """Return the time from ``start`` to ``end`` in fractional units (hours by default)."""
    return (F.unix_micros(end) - F.unix_micros(start)) / float(unit_micros)


def iso_text(time: Column | str) -> Column:
    """Format a timestamp like ``2025-03-03T07:05:09.000120+00:00``, omitting a zero fraction."""
    micros = F.pmod(F.unix_micros(time), F.lit(MICROS_PER_SECOND))
    fraction = F.when(micros == 0, "").otherwise(
        F.concat(F.lit("."), _zero_pad(micros, 6))
    )
    return F.concat(_format_datetime(time), fraction, F.lit("+00:00"))


def batch_stamp(time: Column | str) -> Column:
    """Format a timestamp like ``20250303T070509Z``, as used in collector file names."""
    return F.concat(F.translate(_format_datetime(time), "-:", ""), F.lit("Z"))


def _format_datetime(time: Column | str) -> Column:
    hour, minute, second = (
        _zero_pad(floor_divide(F.pmod(F.unix_micros(time), F.lit(period)), unit), 2)
        for period, unit in (
            (MICROS_PER_DAY, MICROS_PER_HOUR),
            (MICROS_PER_HOUR, MICROS_PER_MINUTE),
            (MICROS_PER_MINUTE, MICROS_PER_SECOND),
        )
    )
    date = utc_day(time).cast("string")
    return F.concat(date, F.lit("T"), hour, F.lit(":"), minute, F.lit(":"), second)


def _zero_pad(number: Column, width: int) -> Column:
    return F.lpad(number.cast("string"), width, "0")
