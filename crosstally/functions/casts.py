"""Strict string casts that return null unless the input matches the documented format.

Spark's casts are more lenient than the source formats: they accept ``2026-02`` as a date and
``12f`` as a number.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r" \d{2}:\d{2}:[0-5]\d"
_INTEGER_PATTERN = r"[+-]?\d++"
_NUMBER_PATTERN = r"(?i)\s*+[+-]?(?:[\d.]++(?:e[+-]?\d++)?|inf|infinity|nan)\s*+"
_BOOLEAN_PATTERN = r"(?i)(?:true|t|yes|y|1|false|f|no|n|0)"


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def parse_date(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date."""
    return _cast_if_matches(text, _DATE_PATTERN, "date")


def parse_time(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd HH:mm:ss`` timestamp as ``timestamp_ntz``."""
    return _cast_if_matches(text, _TIMESTAMP_PATTERN, "timestamp_ntz")


def parse_fractional_time(text: Column) -> Column:
    """Parse a timestamp like ``parse_time``, allowing fractional seconds."""
    return _cast_if_matches(text, rf"{_TIMESTAMP_PATTERN}(?:\.\d++)?", "timestamp_ntz")


def parse_long(text: Column) -> Column:
    """Parse a decimal integer that fits in 64 bits."""
    return _cast_if_matches(text, _INTEGER_PATTERN, "bigint")


def parse_double(text: Column) -> Column:
    """Parse a decimal number within double range, or an explicit infinity or NaN literal."""
    overflows = (F.abs(text.try_cast("double")) == float("inf")) & text.rlike(r"\d")
    return when(~overflows, _cast_if_matches(text, _NUMBER_PATTERN, "double"))


def parse_flag(text: Column) -> Column:
    """Parse a case-insensitive boolean: ``true/false``, ``t/f``, ``yes/no``, ``y/n`` or ``1/0``."""
    return _cast_if_matches(text, _BOOLEAN_PATTERN, "boolean")
