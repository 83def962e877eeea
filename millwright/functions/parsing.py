"""Strict parsing of CSV text.

Spark's casts are lenient: they accept ``1d`` as a number and ``2025`` as a timestamp. Each parser
here validates the format first and returns null on a mismatch, so that callers can distinguish
malformed values from missing ones.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens that collectors write for a missing value.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null", "None")

_FIELD_PATTERN = r'(?>"(?:[^"]++|"")*+"|[^",][^,]*+|)'
_NUMBER_PATTERN = r"\A *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?+ *+\z"
_LOCAL_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?+"
_TIMEZONE_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields, preserving quotes. Return null if the quoting is malformed."""
    terminated = F.concat(line, F.lit(","))
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        terminated.rlike(rf"\A(?:{_FIELD_PATTERN},)++\z"),
        F.regexp_extract_all(terminated, F.lit(rf"\G({_FIELD_PATTERN}),"), 1),
    )


def unquote(field: Column) -> Column:
    """Strip enclosing quotes and unescape doubled quotes in a field from ``split_fields``."""
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def null_if_missing(text: Column) -> Column:
    """Replace missing-value tokens with null."""
    return F.when(~text.isin(*MISSING_TOKENS), text)


def parse_number(text: Column) -> Column:
    """Parse a decimal number with optional sign, exponent and surrounding spaces."""
    return F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def parse_whole_number(text: Column) -> Column:
    """Parse an integer-valued number, such as ``1``, ``1.0`` or ``1e0``, that fits in a bigint.

    The check uses the digits, since a double would round ``0.99999999999999999999`` to 1.
    """
    digits = F.regexp_replace(text, r"[eE].*|\D", "")
    significant_digits = F.rtrim(digits, F.lit("0"))
    scale = F.length(F.regexp_extract(text, r"\.(\d*)", 1))
    exponent = F.regexp_extract(F.concat(text, F.lit("e0")), r"[eE]([+-]?\d+)", 1)
    is_integer = scale - F.length(digits) + F.length(
        significant_digits
    ) <= exponent.try_cast("double")
    return F.when(text.rlike(r"\A\d{1,18}\z"), text.try_cast("bigint")).when(
        text.rlike(_NUMBER_PATTERN),
        F.when(significant_digits == "", 0).when(
            is_integer & (F.abs(text.try_cast("double")) < 1e19),
            text.try_cast("decimal(20,0)").try_cast("bigint"),
        ),
    )


def parse_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no time zone."""
    zoned_text = F.when(
        text.rlike(rf"{_LOCAL_TIME_PATTERN}{_TIMEZONE_PATTERN}\z"), text
    ).when(text.rlike(rf"{_LOCAL_TIME_PATTERN}\z"), F.concat(text, F.lit("Z")))
    return zoned_text.try_cast("timestamp")
