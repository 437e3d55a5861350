"""Check the distributed median and regression against NumPy reference implementations."""

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from crosstally.operators.median import exact_median
from crosstally.operators.regression import fit_least_squares
from tests.builders import make_df
from tests.comparing import assert_same_rows


@pytest.mark.parametrize("max_ranked_rows", [1, 100_000])
def test_exact_median_matches_sort_based_reference(spark, max_ranked_rows):
    rng = random.Random(5)
    groups = {
        None: [3.0, 1.0],
        "single": [7.0],
        "constant": [2.5] * 50,
        "far apart": [-1e300, 5e-324, 1e-300, 1e300],
        "around zero": [-1.0, -0.0, 0.0, 0.0, 2.0],
        "infinite": [1.0, math.inf, math.inf, -math.inf, math.inf],
        "nan is greatest": [math.nan, 1.0, 2.0],
        "mostly nan": [math.nan, math.nan, 2.0],
        **{
            f"{size} within {stddev} of {mean}": [
                rng.gauss(mean, stddev) for _ in range(size)
            ]
            for size in (2, 100, 101)
            for stddev in (1e3, 1e-3, 1e-8, 1e-13)
            for mean in (-1, 4)
        },
    }

    def compute_reference_median(values):
        sorted_values = np.sort(values)
        return (
            float(
                sorted_values[(len(values) - 1) // 2] + sorted_values[len(values) // 2]
            )
            / 2
            + 0.0
        )

    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    values_df = make_df(spark, "name string, x double", [*rows, ("no values", None)])
    result = exact_median(values_df, ["name"], "x", "median", max_ranked_rows).collect()
    assert {row.name: (row.value_count, repr(row.median)) for row in result} == {
        name: (len(values), repr(compute_reference_median(values)))
        for name, values in groups.items()
    }


def test_least_squares_matches_numpy_and_returns_null_for_degenerate_fits(spark):
    rng = np.random.default_rng(6)
    x = rng.integers(0, 100, (40, 2)).astype(float)
    y = 3 + x @ [0.5, -2] + rng.normal(size=40)
    rows = [("noisy", a, b, response) for (a, b), response in zip(x, y)]
    rows += [("too few", *row[1:]) for row in rows[:9]]
    rows += [("collinear", a, 3 * a + 1, response) for (a, _), response in zip(x, y)]
    rows += [("constant predictor", 0.1, b, response) for (_, b), response in zip(x, y)]
    rows += [("constant response", a, b, 0.1) for a, b in x]
    fits_df = fit_least_squares(
        make_df(spark, "name string, a double, b double, y double", rows).repartition(
            7
        ),
        ["name"],
        col("y"),
        {"slope_a": col("a"), "slope_b": col("b")},
        min_rows=10,
    )
    coefficients, (residual_sum_squares,), *_ = np.linalg.lstsq(
        np.c_[np.ones(40), x], y
    )
    null_fit = [None] * 4
    assert_same_rows(
        fits_df,
        [
            ("noisy", 40, *coefficients, 1 - residual_sum_squares / (40 * y.var())),
            ("too few", 9, *null_fit),
            ("collinear", 40, *null_fit),
            ("constant predictor", 40, *null_fit),
            ("constant response", 40, 0.1, 0.0, 0.0, None),
        ],
    )
