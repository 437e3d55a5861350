"""Generic data quality checks.

Each ``check_`` function returns its violations; an empty result means it passed. Nulls only fail
the not-null check. ``quality_report`` evaluates a whole suite in a single pass over each model.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    when,
)

from crosstally.functions.columns import all_not_null
from crosstally.functions.dates import seconds_between, time_literal
from crosstally.operators.joins import union_all

AcceptedValues = Sequence[str] | DataFrame


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Return the rows where ``column`` is null."""
    return df.filter(col(column).isNull())


def check_unique(df: DataFrame, *key: str) -> DataFrame:
    """Return the duplicate values of a single-column or composite key, with their ``row_count``."""
    return _count_values(df, *key).filter("row_count > 1")


def check_accepted_values(
    df: DataFrame, column: str, accepted: AcceptedValues
) -> DataFrame:
    """Return values not in ``accepted`` (a list or one-column DataFrame), with ``row_count``."""
    accepted_df = _to_dataframe(df.sparkSession, accepted)
    return check_relationship(_count_values(df, column), column, accepted_df, "value")


def check_relationship(
    child: DataFrame, column: str, parent: DataFrame, key: str
) -> DataFrame:
    """Return the child rows whose non-null foreign key has no match in the parent."""
    parent_keys = parent.select(col(key).alias(column))
    return (
        child.filter(all_not_null(column))
        .join(parent_keys, column, "left_anti")
        .select(child.columns)
    )


def check_expression(df: DataFrame, rule: Column) -> DataFrame:
    """Return the rows where ``rule`` evaluates to false."""
    return df.filter(~rule)


def check_rules(
    df: DataFrame, rules: Mapping[str, Column], name_column: str
) -> DataFrame:
    """Evaluate all rules in one pass; emit a row per violation, with the rule in ``name_column``."""
    failed_rules = array(*(when(~rule, name) for name, rule in rules.items()))
    return df.withColumn(name_column, explode(failed_rules)).filter(
        all_not_null(name_column)
    )


def check_freshness(
    df: DataFrame,
    time_column: str,
    as_of: datetime,
    max_age: timedelta,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the age of each group's latest row and an ``is_stale`` flag, including fresh groups."""
    age_hours = seconds_between(col("newest"), time_literal(as_of)) / 3600
    exceeds_max_age = col("age_hours") > max_age / timedelta(hours=1)
    return (
        df.groupBy(*by)
        .agg(F.max(time_column).cast("timestamp_ntz").alias("newest"))
        .withColumn("age_hours", age_hours)
        .withColumn("is_stale", coalesce(exceeds_max_age, lit(True)))
    )


def _count_values(df: DataFrame, *columns: str) -> DataFrame:
    return (
        df.filter(all_not_null(*columns))
        .groupBy(*columns)
        .agg(count("*").alias("row_count"))
    )


def _to_dataframe(spark: SparkSession, accepted: AcceptedValues) -> DataFrame:
    if isinstance(accepted, DataFrame):
        return accepted.toDF("value")
    values_array = lit(list(accepted)).cast("array<string>")
    return spark.range(1, numPartitions=1).select(explode(values_array).alias("value"))


@dataclass(frozen=True)
class Check:
    """A single check in a suite. ``accepted`` only applies to ``accepted_values`` checks."""

    model: str
    column: str
    kind: Literal["not_null", "unique", "accepted_values"]
    severity: Literal["ERROR", "WARN"] = "ERROR"
    accepted: AcceptedValues = ()


_CHECK_KEY = ["model_name", "column_name", "check_type", "severity"]

# Failures per stats row: the null count for not-null checks, otherwise one per invalid value.
_FAILURE_COUNT_SQL = """CASE
    WHEN check_type = 'not_null' THEN row_count
    WHEN value IS NULL THEN 0
    WHEN check_type = 'unique' THEN int(row_count > 1)
    ELSE int(NOT is_accepted)
END"""


def quality_report(
    models: Mapping[str, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    """Return one row per check with its ``failures`` and ``status`` (PASS or its severity)."""
    spark = next(iter(models.values())).sparkSession
    # Placeholder stats ensure every check appears in the report, even if its model is empty.
    placeholders = array(*(_build_check_stats(check) for check in checks))
    stats_dfs = [spark.range(1, numPartitions=1).select(inline(placeholders))]
    stats_dfs += [
        _aggregate_check_stats(
            models[name], [check for check in checks if check.model == name]
        )
        for name in dict.fromkeys(check.model for check in checks)
    ]
    stats_dfs += [
        _to_dataframe(spark, check.accepted).select(
            inline(array(_build_check_stats(check, value="value", is_accepted=True)))
        )
        for check in checks
        if check.kind == "accepted_values"
    ]
    return (
        union_all(stats_dfs)
        .groupBy(*_CHECK_KEY, "value")
        .agg(
            F.sum("row_count").alias("row_count"),
            bool_or("is_accepted").alias("is_accepted"),
        )
        .groupBy(*_CHECK_KEY)
        .agg(F.sum(expr(_FAILURE_COUNT_SQL)).alias("failures"))
        .withColumn("status", expr("if(failures = 0, 'PASS', severity)"))
        .drop("severity")
    )


def _aggregate_check_stats(model: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Compute row and null counts in one aggregation, grouped by the columns with value checks."""
    null_checks = [check for check in checks if check.kind == "not_null"]
    value_checks = [check for check in checks if check.kind != "not_null"]
    profile = model.groupBy(*dict.fromkeys(check.column for check in value_checks)).agg(
        count("*").alias("row_count"),
        *(
            expr(f"count_if({c.column} IS NULL) AS nulls_in_{c.column}")
            for c in null_checks
        ),
    )
    stats = [
        _build_check_stats(c, row_count=f"nulls_in_{c.column}") for c in null_checks
    ]
    stats += [
        _build_check_stats(c, value=c.column, row_count="row_count")
        for c in value_checks
    ]
    return profile.select(inline(array(*stats)))


def _build_check_stats(
    check: Check, value: str = "NULL", row_count: str = "0", is_accepted: bool = False
) -> Column:
    return expr(
        f"""struct('{check.model}' AS model_name, '{check.column}' AS column_name,
                   '{check.kind}' AS check_type, '{check.severity}' AS severity,
                   string({value}) AS value, bigint({row_count}) AS row_count,
                   {is_accepted} AS is_accepted)"""
    )


@dataclass(frozen=True)
class Verdict:
    """Check counts by status."""

    passes: int
    warnings: int
    errors: int

    @classmethod
    def of(cls, report: DataFrame) -> "Verdict":
        """Count the statuses in a quality report, which has one row per check."""
        statuses = [row.status for row in report.select("status").collect()]
        return cls(
            statuses.count("PASS"), statuses.count("WARN"), statuses.count("ERROR")
        )

    @property
    def passed(self) -> bool:
        """Whether the run has no errors. Warnings do not fail a run."""
        return self.errors == 0

    def __str__(self) -> str:
        outcome = "passed" if self.passed else "FAILED"
        return (
            f"{outcome}: {self.passes} PASS, {self.warnings} WARN, {self.errors} ERROR"
        )
