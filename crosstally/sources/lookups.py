"""Manually maintained CSV lookup tables."""

from pyspark.sql import DataFrame, SparkSession

from crosstally import files
from crosstally.functions.csv_text import CSV_OPTIONS
from crosstally.tables import Table


def has_lookup(spark: SparkSession, csv_dir: str, table: Table) -> bool:
    """Return whether ``csv_dir`` contains a CSV file for the table."""
    return files.exists(spark, _path(csv_dir, table))


def read_lookup(spark: SparkSession, csv_dir: str, table: Table) -> DataFrame:
    """Read ``<csv_dir>/<table name>.csv`` with the table's schema; empty fields become null.

    A mismatched header or malformed row fails the read: a typo in a lookup would otherwise
    silently misprice every transfer of a token.
    """
    return spark.read.options(**CSV_OPTIONS).csv(
        _path(csv_dir, table),
        table.schema,
        header=True,
        enforceSchema=False,
        multiLine=True,
        mode="FAILFAST",
    )


def _path(csv_dir: str, table: Table) -> str:
    return f"{csv_dir}/{table.name}.csv"
