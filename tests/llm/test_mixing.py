"""Tests that mix targets follow capped water-filling and are sampled to within half a document."""

import random
from collections import Counter

import pytest

from crosstally.llm.mixing import assign_cyclic_weights, plan_mix, repeat_rows
from tests.builders import make_df
from tests.comparing import assert_same_rows

DOC_SIZE_SCHEMA = "doc_id bigint, source string, size bigint"
WEIGHTS_SCHEMA = "source string, weight double"


def test_cyclic_weights_follow_code_point_order_with_nulls_last(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    names = sorted([f"s{i}" for i in range(40)] + ["", "Z", "é", "\uffff", "😀"]) + [
        None
    ]
    weights = assign_cyclic_weights(
        make_df(spark, "source string", zip(names[::-1] * 2)), (5, 2, 1)
    )
    assert_same_rows(
        weights, [(name, (5.0, 2.0, 1.0)[i % 3]) for i, name in enumerate(names)]
    )


def test_excess_is_redistributed_until_no_source_exceeds_cap(spark):
    rng = random.Random(4)
    sources = ["tiny"] * 2 + ["small"] * 100 + ["hot"] * 700 + [None] * 198
    base_sizes = [(source, rng.randint(1, 99)) for source in sources]
    sizes = base_sizes + [(source, 100 - size) for source, size in base_sizes]
    docs = make_df(
        spark, DOC_SIZE_SCHEMA, [(doc_id, *row) for doc_id, row in enumerate(sizes)]
    )
    weights = make_df(
        spark, WEIGHTS_SCHEMA, [("tiny", 5), ("small", 2), ("hot", 1), (None, 2)]
    )

    plan = plan_mix(docs, weights).collect()
    # "small" starts at 20,000 of 100,000 and only reaches its cap with the excess from "tiny".
    targets = {"tiny": 600, "small": 30_000, "hot": 69_400 / 3, None: 2 * 69_400 / 3}
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    sampled_sizes = Counter()
    for row in plan:
        sampled_sizes[row.source] += row.repeats * row.size
        assert abs(row.repeats - row.target / row.source_size) < 1
    assert sampled_sizes == pytest.approx(targets, abs=50)
    assert_same_rows(plan_mix(docs.repartition(5), weights), plan)
    assert set(plan_mix(docs, weights, seed=1).collect()) != set(plan)


def test_mixing_handles_edge_cases(spark):
    rows = [(1, "a", 10), (1, "a", 10), (None, "a", 5), (2, "a", None)]
    rows += [(3, "bare", 0), (4, "b", 25)]
    docs = make_df(spark, f"{DOC_SIZE_SCHEMA}, target string, draw string", rows)
    plan = plan_mix(
        docs, make_df(spark, WEIGHTS_SCHEMA, [("a", 1), ("bare", 1), ("b", None)])
    )
    assert plan.columns == [
        "doc_id",
        "source",
        "size",
        "target",
        "draw",
        "source_size",
        "repeats",
    ]
    expected = [
        (1, 50.0, 2),
        (1, 50.0, 2),
        (None, 50.0, 2),
        (2, 50.0, 0),
        (3, 0.0, 0),
        (4, 0.0, 0),
    ]
    assert_same_rows(plan.select("doc_id", "target", "repeats"), expected)
    expected_epochs = [(doc_id, epoch) for doc_id in (1, 1, None) for epoch in (1, 2)]
    assert_same_rows(repeat_rows(plan).select("doc_id", "epoch"), expected_epochs)
