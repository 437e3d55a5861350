"""Parse CSV exports of transfer events: one record per line, with headers allowed on any line.

The landed lines table uses the documented column order. Files use the order in their own header.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    col,
    count,
    expr,
    from_csv,
    get,
    lit,
    lower,
    nullif,
    sort_array,
    split,
    struct,
    translate,
    when,
)

from crosstally.functions.casts import parse_date, parse_long, parse_time
from crosstally.functions.columns import all_not_null, evaluate_once
from crosstally.functions.csv_text import CSV_OPTIONS, is_csv_record
from crosstally.operators.joins import lookup_join
from crosstally.scratch import snapshot
from crosstally.tables import EVENT_KEY, RAW_TRANSFERS, REJECTED_LINES, TRANSFER_EXPORT

_HEADER_PATTERN = r'\A(?:bridgeData|"bridgeData")(?:,|\z)'
_ANY_HEADER_PATTERN = r'(?i)\A(?=[\w", ]++\z).*\bbridgeData\b'
_PARSERS = {"date": parse_date, "timestamp_ntz": parse_time, "bigint": parse_long}

# Modification time of a row's source file, in UTC regardless of the session time zone.
MODIFIED_AT = """TIMESTAMP_NTZ '1970-01-01'
    + unix_micros(_metadata.file_modification_time) * INTERVAL '0.000001' SECOND"""


class EmptyExportError(Exception):
    """The exports contain no valid records, so they must not overwrite a non-empty table."""


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Read export files as lines, using the schema of the ``transfer_csv_lines`` table."""
    return _as_landed_lines(spark.read.text(path))


def stream_export_files(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the lines of export files as they land in a directory."""
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _as_landed_lines(reader.text(path))


def _as_landed_lines(text_df: DataFrame) -> DataFrame:
    """Use the file modification time as ``loaded_at``. Splittable files have no line numbers."""
    return text_df.selectExpr(
        "CAST(NULL AS bigint) AS line_id",
        "_metadata.file_name AS file_name",
        f"{MODIFIED_AT} AS loaded_at",
        "value AS line_text",
    )


def with_headers(lines: DataFrame) -> DataFrame:
    """Drop header lines and join each file's ``header`` to its remaining lines.

    ``header`` is the array of column names. It is null if the file has no header, and empty if
    none of its headers has the expected columns or they disagree on the order.
    """
    is_header = col("line_text").rlike(_ANY_HEADER_PATTERN)
    names = split(lower(translate("line_text", '" ', "")), ",")
    has_expected_columns = sort_array(names) == lit(sorted(TRANSFER_EXPORT.columns))
    order = when(has_expected_columns, names)
    header = when(F.min(order) == F.max(order), F.min(order)).otherwise(array())
    headers = snapshot(
        lines.filter(is_header).groupBy("file_name").agg(header.alias("header"))
    )
    return lookup_join(lines.filter(~is_header), headers, ["file_name"])


def parse_export_lines(lines: DataFrame, require_key: bool = False) -> DataFrame:
    """Add the typed export columns to each line, plus a rejection ``reason`` if it is invalid.

    Empty lines and headers are dropped. With ``require_key``, the event key must also be complete.
    """
    line = col("line_text")
    raw_schema = ", ".join(f"{name} string" for name in TRANSFER_EXPORT.columns)
    fields = when(
        is_csv_record(line, len(TRANSFER_EXPORT.columns)),
        from_csv(line, raw_schema, CSV_OPTIONS),
    )
    records = lines.filter((line != "") & ~line.rlike(_HEADER_PATTERN))
    records = records.withColumn("fields", evaluate_once(fields))
    reason = _rejection_reason(require_key)
    if "header" in lines.columns:
        records = records.withColumn("fields", evaluate_once(_align_fields_to_header()))
        reason = when(array_size("header") == 0, "unusable header").otherwise(reason)
    return (
        records.withColumns(
            {name: _parse_field(name) for name in TRANSFER_EXPORT.columns}
        )
        .withColumn("reason", reason)
        .drop("fields", "header")
    )


def _align_fields_to_header() -> Column:
    names = TRANSFER_EXPORT.columns
    values = array(*(f"fields.{name}" for name in names))
    aligned = [
        get(values, array_position("header", name) - 1).alias(name) for name in names
    ]
    can_align = col("fields").isNotNull() & col("header").isNotNull()
    return when(can_align, struct(*aligned)).otherwise(col("fields"))


def _parse_field(name: str) -> Column:
    text = col(f"fields.{name}")
    parse = _PARSERS.get(TRANSFER_EXPORT.types[name])
    return parse(text) if parse else nullif(text, lit(""))


def _rejection_reason(require_key: bool) -> Column:
    csv_error = when(
        is_csv_record(col("line_text")), "wrong number of fields"
    ).otherwise("broken quoting")
    reason = when(col("fields").isNull(), csv_error)
    for name, data_type in TRANSFER_EXPORT.types.items():
        if data_type in _PARSERS:
            parse_failed = expr(f"fields.{name} != '' AND {name} IS NULL")
            reason = reason.when(parse_failed, f"unreadable {name}")
    if require_key:
        reason = reason.when(~all_not_null(*EVENT_KEY), "incomplete event key")
    return reason


def validate_export_lines(lines: DataFrame, require_key: bool = False) -> DataFrame:
    """Parse lines like ``parse_export_lines``, but keep ``line_text`` only for rejected lines."""
    text_if_rejected = when(col("reason").isNotNull(), col("line_text"))
    return parse_export_lines(lines, require_key).withColumn(
        "line_text", text_if_rejected
    )


def split_export_lines(
    lines: DataFrame, require_key: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Return the valid lines as raw transfers, and the rejected lines with their file and reason.

    Both are read from one snapshot, so the exports are scanned and parsed only once.
    """
    validated = snapshot(validate_export_lines(lines, require_key))
    return (
        validated.filter("reason IS NULL").select(RAW_TRANSFERS.columns),
        validated.filter("reason IS NOT NULL").select(REJECTED_LINES.columns),
    )


def count_outcomes_per_file(parsed: DataFrame) -> DataFrame:
    """Count records by file and outcome: ``loaded`` or the rejection reason."""
    return parsed.groupBy(
        "file_name", expr("coalesce(reason, 'loaded') AS outcome")
    ).agg(count("*").alias("line_count"))


def read_transfers(
    spark: SparkSession, path: str, schema: str | None = TRANSFER_EXPORT.schema
) -> DataFrame:
    """Read a trusted export directly for exploration, without quarantining invalid records.

    The header must match ``schema``. Pass a custom schema for a different column order, or
    ``None`` to infer it from the file.
    """
    return spark.read.options(**CSV_OPTIONS).csv(
        path, schema, header=True, inferSchema=schema is None, enforceSchema=False
    )
