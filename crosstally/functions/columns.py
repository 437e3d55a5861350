"""General-purpose predicates and projections."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode_outer, expr


def all_not_null(*names: str) -> Column:
    """Return true where all the named columns are non-null.

    Unlike ``dropna``, this keeps NaN and is pushed down to Parquet scans.
    """
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in names))


def is_finite(number: Column) -> Column:
    """Return false for infinite values and for NaN, which Spark orders above infinity."""
    return F.abs(number) < float("inf")


def evaluate_once(expression: Column) -> Column:
    """Wrap an expensive expression so that downstream filters do not re-evaluate it.

    Catalyst pushes a filter below a projection by inlining the projected expression at every
    reference in the filter. It does not inline generator output, so this explodes a
    single-element array. The trade-off is that an unused result is not pruned.
    """
    return explode_outer(array(expression))
