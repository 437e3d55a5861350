"""Named aggregates shared across reports. A sum with no non-null values is null, not zero."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, try_divide


def transfer_count() -> Column:
    """Count all transfers in the group."""
    return expr("count(*) AS transfer_count")


def priced_transfer_count() -> Column:
    """Count transfers with a non-null USD volume."""
    return expr("count(volume_usd) AS priced_transfer_count")


def total_volume_usd() -> Column:
    """Sum the non-null USD volumes."""
    return expr("sum(volume_usd) AS total_volume_usd")


def total_volume_eur() -> Column:
    """Sum the non-null EUR volumes."""
    return expr("sum(volume_eur) AS total_volume_eur")


def date_span(column: str) -> tuple[Column, Column]:
    """Return the min and max of a date column as ``first_date`` and ``last_date``."""
    return F.min(column).alias("first_date"), F.max(column).alias("last_date")


def combined_date_span() -> tuple[Column, Column]:
    """Roll up existing ``date_span`` aggregates into an overall date range."""
    return F.min("first_date").alias("first_date"), F.max("last_date").alias(
        "last_date"
    )


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column, keeping its name, to roll up partial aggregates."""
    return [F.sum(column).alias(column) for column in columns]


def share_of_group_total(column: str, *group_cols: str) -> Column:
    """Return each row's share of its group total, or null if the total is zero.

    Use on aggregated rows only.
    """
    return try_divide(column, F.sum(column).over(Window.partitionBy(*group_cols)))
