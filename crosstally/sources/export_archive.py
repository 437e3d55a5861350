"""Read an archive of CSV exports in which each file's header defines its column names and order.

A file's records use the same line ending as its header, LF or CRLF. Quoted fields may contain line
breaks, so files are not splittable and each is read by a single task.
"""

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    rtrim,
    when,
)

from crosstally.functions.casts import parse_date, parse_fractional_time, parse_long
from crosstally.functions.csv_text import CSV_OPTIONS, csv_fields, is_csv_record
from crosstally.operators.joins import union_all
from crosstally.sources.exports import MODIFIED_AT
from crosstally.tables import RAW_TRANSFERS, TRANSFER_EXPORT

_PARSERS = {
    "date": parse_date,
    "timestamp_ntz": parse_fractional_time,
    "bigint": parse_long,
}
_COLUMN_NAME_PATTERN = (
    rf'(?i)(?:\A|,)"?(?:{"|".join(TRANSFER_EXPORT.columns)})"?(?:,|\z)'
)
_LAST_DATE_PATTERN = r"\A.*(?<!\d)(\d{4}-\d{2}-\d{2})(?!\d)"


def read_layouts(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return one row per non-empty file, with the layout inferred from its first line.

    Each row has the file's lowercase column ``names``, its ``line_end``, and ``missing_columns``,
    the export columns absent from the header.
    """
    line = rtrim("value", lit("\r"))
    # Keep the text of candidate headers only, so just a few short rows per file are shuffled.
    is_header_candidate = line.rlike(_COLUMN_NAME_PATTERN) & is_csv_record(line)
    missing_columns = array_except(lit(TRANSFER_EXPORT.columns), "names")
    return (
        spark.read.text(archive_dir, lineSep="\n", recursiveFileLookup=True)
        .filter("_metadata.file_block_start = 0")
        .select(
            col("_metadata.file_path").alias("file_name"),
            when(is_header_candidate, line).otherwise("").alias("header"),
            when(col("value").endswith("\r"), "\r\n").otherwise("\n").alias("line_end"),
            monotonically_increasing_id().alias("place"),
        )
        .groupBy("file_name", "header", "line_end")
        .agg(F.min("place").alias("place"))
        .groupBy("file_name")
        .agg(
            csv_fields(lower(min_by("header", "place"))).alias("names"),
            min_by("line_end", "place").alias("line_end"),
        )
        .withColumn("missing_columns", array_join(missing_columns, ","))
    )


def read_records(
    spark: SparkSession, archive_dir: str, layouts: DataFrame
) -> DataFrame:
    """Read raw transfers from the files that have every export column.

    Strings are unchanged. Empty or missing fields and unparseable dates or numbers become null.
    ``loaded_at`` is the last ``yyyy-MM-dd`` in the file's path, or else its modification time.
    """
    # Safe to collect: these paths are no larger than the file listing Spark holds for any scan.
    complete_layouts = (
        layouts.filter("missing_columns = ''")
        .groupBy("names", "line_end")
        .agg(collect_list("file_name").alias("file_names"))
        .collect()
    )
    scans = [
        _read_files_with_layout(spark, archive_dir, layout)
        for layout in complete_layouts
    ]
    return union_all(scans or [spark.createDataFrame([], RAW_TRANSFERS.schema)])


def _read_files_with_layout(
    spark: SparkSession, archive_dir: str, layout: Row
) -> DataFrame:
    """Read one layout's files. The path filter prunes the listing, so no others are opened."""
    fields = [f"field_{i}" for i in range(len(layout.names))]
    records = spark.read.options(**CSV_OPTIONS).csv(
        archive_dir,
        ", ".join(f"{field} string" for field in fields),
        header=True,
        multiLine=True,
        # Without an explicit separator, Spark normalizes line breaks inside quoted fields.
        lineSep=layout.line_end,
        recursiveFileLookup=True,
    )
    path = col("_metadata.file_path")
    path_date = parse_date(regexp_extract(path, _LAST_DATE_PATTERN, 1)).cast(
        "timestamp_ntz"
    )
    field_by_name = {
        name: fields[layout.names.index(name)] for name in TRANSFER_EXPORT.columns
    }
    return records.filter(path.isin(layout.file_names)).select(
        *(_parse_field(col(field), name) for name, field in field_by_name.items()),
        coalesce(path_date, expr(MODIFIED_AT)).alias("loaded_at"),
    )


def _parse_field(text: Column, name: str) -> Column:
    parse = _PARSERS.get(TRANSFER_EXPORT.types[name])
    return (parse(text) if parse else nullif(text, lit(""))).alias(name)
