"""Strict CSV validation and schemaless parsing, neither of which ``from_csv`` supports.

The dialect is RFC 4180: comma delimiters, optional double quotes, embedded quotes doubled.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    transform,
)

# Spark's default escape character is the backslash, which is a literal in this dialect.
CSV_OPTIONS = {"escape": '"'}

# Match a quoted field as adjacent quoted segments: a doubled quote ends one and starts the next.
# Atomic groups keep matching linear and avoid stack overflows on fields of any length.
_FIELD_PATTERN = r'(?>(?>"[^"]*")++|[^",\r\n]*)'
_RECORD_PATTERN = rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"


def is_csv_record(text: Column, field_count: int | None = None) -> Column:
    """Return true if ``text`` is a correctly quoted record with ``field_count`` fields, if set."""
    pattern = (
        _RECORD_PATTERN
        if field_count is None
        else ",".join([_FIELD_PATTERN] * field_count)
    )
    return text.rlike(rf"\A{pattern}\z")


def csv_records(document: Column) -> Column:
    """Extract the well-formed records from a document, skipping empty and malformed lines."""
    return regexp_extract_all(
        document, lit(rf"(?<![^\n])(?=[^\r\n]){_RECORD_PATTERN}(?![^\r\n])"), 0
    )


def csv_fields(record: Column) -> Column:
    """Split a well-formed record into fields and unquote them."""
    fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    return transform(fields, lambda field: regexp_replace(field, r'\A"|"(")|"\z', "$1"))
