"""Test that skew-resistant joins match naive join results and split hot keys."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from crosstally.operators.joins import asof_join, lookup_join
from tests.builders import NOON, make_df
from tests.comparing import assert_same_rows, get_physical_plan

HOUR = timedelta(hours=1)


def test_lookup_join_is_null_safe_only_when_requested(spark):
    left_df = make_df(spark, "key string", [("a",), ("b",), (None,)])
    lookup_df = make_df(spark, "key string, value int", [("a", 1), ("a", 2), (None, 3)])
    common_rows = [("a", 1), ("a", 2), ("b", None)]
    assert_same_rows(
        lookup_join(left_df, lookup_df, ["key"]), [*common_rows, (None, None)]
    )
    assert_same_rows(
        lookup_join(left_df, lookup_df, ["key"], match_nulls=True),
        [*common_rows, (None, 3)],
    )


def test_lookup_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="differ in type"):
        lookup_join(make_df(spark, "id int", [(1,)]), spark.range(2), ["id"])


def test_lookup_join_splits_skewed_partitions_where_a_plain_join_does_not(
    spark, configure
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(0, 50_000, 1, 8).selectExpr(
        "if(id % 4 = 0, id, 0) AS key", "id"
    )
    lookup_df = spark.range(50_000).groupBy(expr("id div 2 AS key")).count()

    def uses_skew_join(joined_df):
        totals_df = joined_df.agg(F.sum("id"), F.sum("count"))
        totals_df.collect()
        return "skew=true" in get_physical_plan(totals_df)

    assert uses_skew_join(lookup_join(skewed_df, lookup_df, ["key"]))
    assert not uses_skew_join(skewed_df.join(lookup_df, "key", "left"))


@pytest.mark.parametrize("rows_per_part", [5, 1_000])
@pytest.mark.parametrize("strictly_before", [False, True])
def test_asof_join_matches_brute_force_reference(spark, strictly_before, rows_per_part):
    rng = random.Random(4)
    keys = ["hot"] * 6 + ["rare", None]
    times = [NOON + step * HOUR / 2 for step in range(60)] + [None]
    left_rows = [(rng.choice([*keys, "absent"]), rng.choice(times)) for _ in range(600)]
    right_values = {(rng.choice(keys), rng.choice(times)): value for value in range(16)}

    def find_latest_match(key, time):
        candidates = [
            (right_time, value)
            for (right_key, right_time), value in right_values.items()
            if key and time and right_time and right_key == key
            if time - 3 * HOUR <= right_time <= time
            if not (strictly_before and right_time == time)
        ]
        return max(candidates, default=(None, None))

    right_rows = [
        (*key_and_time, value) for key_and_time, value in right_values.items()
    ]
    joined_df = asof_join(
        make_df(spark, "key string, at timestamp_ntz", left_rows),
        make_df(spark, "key string, since timestamp_ntz, value int", right_rows),
        ["key"],
        "at",
        "since",
        3 * HOUR,
        strictly_before,
        rows_per_part,
    )
    assert_same_rows(joined_df, [(*row, *find_latest_match(*row)) for row in left_rows])
