"""Grouped linear regression, fitting one small model per group.

MLlib fits one model per call. Here a single aggregation computes every group's covariances, and
the normal equations are solved with column expressions on the aggregated rows.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr

# A predictor is collinear if earlier ones leave less than this share of its variance unexplained.
_COLLINEARITY_TOLERANCE = 1e-11


def fit_least_squares(
    df: DataFrame,
    group_keys: Sequence[str],
    response: Column,
    predictors: Mapping[str, Column],
    min_rows: int,
) -> DataFrame:
    """Fit ordinary least squares with an intercept per group. Inputs must not contain nulls.

    Returns ``row_count``, ``intercept``, a coefficient named after each predictor and
    ``r_squared``. The estimates are null if the group has fewer than ``min_rows`` rows or the
    solution is not unique. ``r_squared`` is also null if the response is constant.
    """
    x = range(len(predictors))
    y = len(predictors)
    variables = [*predictors.values(), response]
    equations_df = (
        df.select(
            *group_keys,
            *(v.cast("double").alias(f"v{i}") for i, v in enumerate(variables)),
        )
        .groupBy(*group_keys)
        .agg(
            count("*").alias("row_count"),
            expr(f"count(*) >= {min_rows:d} AS solvable"),
            *(expr(f"avg(v{i}) AS mean{i}") for i in (*x, y)),
            *(_variance(f"v{i}").alias(f"variance{i}") for i in (*x, y)),
            *(
                expr(f"covar_pop(v{i}, v{j}) AS a{i}_{j}")
                for i in (*x, y)
                for j in (*x, y)
            ),
        )
    )
    for pivot in x:
        equations_df = _eliminate(equations_df, pivot, size=y + 1)

    # The last matrix column now holds the coefficients, followed by the residual variance.
    estimates = {
        "intercept": f"mean{y}" + "".join(f" - a{i}_{y} * mean{i}" for i in x),
        **{name: f"a{i}_{y}" for i, name in enumerate(predictors)},
        "r_squared": f"1 - try_divide(a{y}_{y}, variance{y})",
    }
    result_exprs = [
        f"if(solvable, {sql}, NULL) AS {name}" for name, sql in estimates.items()
    ]
    return equations_df.selectExpr(*group_keys, "row_count", *result_exprs)


def _variance(column: str) -> Column:
    """Return the population variance, or null for a constant column.

    Floating-point error across tasks can give a constant column a nonzero variance.
    """
    return expr(f"if(min({column}) < max({column}), var_pop({column}), NULL)")


def _eliminate(equations_df: DataFrame, pivot: int, size: int) -> DataFrame:
    """Apply one Gauss-Jordan step to the covariance matrix in the ``a<row>_<column>`` columns."""
    diagonal = f"a{pivot}_{pivot}"
    updates = {
        "solvable": f"solvable AND {diagonal} > {_COLLINEARITY_TOLERANCE} * variance{pivot}"
    }
    for j in range(pivot + 1, size):
        scaled = f"try_divide(a{pivot}_{j}, {diagonal})"
        for i in range(size):
            updates[f"a{i}_{j}"] = (
                scaled if i == pivot else f"a{i}_{j} - a{i}_{pivot} * {scaled}"
            )
    return equations_df.withColumns({name: expr(sql) for name, sql in updates.items()})
