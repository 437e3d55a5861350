"""Tests for violation detection and null handling in the generic data quality checks."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import col

from crosstally.operators import checks
from tests.builders import NOON, make_df
from tests.comparing import assert_same_rows


@pytest.fixture
def rows(spark):
    values = [("a", 1), ("a", 1), ("a", -2), ("b", None), (None, 3), (None, 3)]
    return make_df(spark, "name string, amount int", values)


def test_not_null(rows):
    assert_same_rows(checks.check_not_null(rows, "name"), [(None, 3), (None, 3)])


def test_unique_on_simple_and_composite_keys(rows):
    assert_same_rows(checks.check_unique(rows, "name"), [("a", 3)])
    assert_same_rows(checks.check_unique(rows, "name", "amount"), [("a", 1, 2)])


def test_accepted_values(rows):
    assert_same_rows(checks.check_accepted_values(rows, "name", ["A", "b"]), [("a", 3)])


def test_relationship(spark, rows):
    parent = make_df(spark, "id string", [("a",), ("a",), (None,)])
    assert_same_rows(
        checks.check_relationship(rows, "name", parent, "id"), [("b", None)]
    )
    bigint_keys = spark.range(1, 4)
    assert_same_rows(
        checks.check_relationship(rows, "amount", bigint_keys, "id"), [("a", -2)]
    )


def test_expression(rows):
    assert_same_rows(checks.check_expression(rows, col("amount") >= 0), [("a", -2)])


def test_rules_report_one_row_per_violation(rows):
    rules = {"positive": col("amount") > 0, "odd": col("amount") % 2 != 0}
    violations = checks.check_rules(rows, rules, "rule")
    assert_same_rows(violations, [("a", -2, "positive"), ("a", -2, "odd")])


def test_freshness_threshold_boundary(spark):
    ages = {"at the limit": 24, "over": 24.5, "future": -1}
    last_seen = [(name, NOON - timedelta(hours=age)) for name, age in ages.items()]
    sources = make_df(
        spark, "name string, seen timestamp_ntz", [*last_seen, ("never", None)]
    )
    freshness = checks.check_freshness(
        sources, "seen", NOON, timedelta(hours=24), by=["name"]
    )
    assert_same_rows(
        freshness.drop("newest"),
        [
            ("at the limit", 24.0, False),
            ("over", 24.5, True),
            ("future", -1.0, False),
            ("never", None, True),
        ],
    )
