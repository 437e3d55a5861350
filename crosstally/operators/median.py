"""An exact median that avoids collecting a group's values in a single task.

Spark's ``median`` keeps all distinct values of a group in one in-memory map. This module uses a
histogram to find each group's median bin and ranks only the values in that bin.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    floor,
    least,
    lit,
    log2,
    signum,
)

from crosstally.operators.joins import lookup_join
from crosstally.scratch import measured_snapshot

# Bins per doubling of the value, for each refinement pass. Powers of two nest every bin within
# one bin of the previous pass, and the finest bins hold at most a few thousand distinct doubles.
_RESOLUTIONS = (2.0**8, 2.0**24, 2.0**40)

# Upper bound on the absolute base-2 logarithm of any finite, positive double.
_EXPONENT_LIMIT = 1100

MAX_RANKED_ROWS = 100_000


def exact_median(
    df: DataFrame,
    group_keys: Sequence[str],
    value_col: str,
    alias: str,
    max_ranked_rows: int = MAX_RANKED_ROWS,
) -> DataFrame:
    """Compute the median (as ``alias``) and ``value_count`` of non-null ``value_col`` per group.

    An even count gives the mean of the two middle values; groups without values are omitted. Bins
    are refined until no median bin exceeds ``max_ranked_rows``. That usually takes one pass over
    ``df`` and ranking takes another, so it should be materialized.
    """
    values_df = df.select(*group_keys, col(value_col).alias("value")).filter(
        "value IS NOT NULL"
    )
    candidates_df = values_df.withColumns(
        {"below": lit(0), "value_count": lit(None).cast("bigint")}
    )
    for resolution in _RESOLUTIONS:
        bin_id = _bin(col("value"), resolution)
        median_bins_df, max_bin_size = measured_snapshot(
            _find_median_bins(candidates_df.withColumn("bin", bin_id), group_keys),
            F.max("size"),
        )
        candidates_df = lookup_join(
            values_df.withColumn("bin", bin_id),
            median_bins_df,
            [*group_keys, "bin"],
            "inner",
            True,
        )
        if (max_bin_size or 0) <= max_ranked_rows:
            break
    return (
        _find_median_bins(candidates_df.withColumn("bin", col("value")), group_keys)
        .groupBy(*group_keys)
        .agg(F.max("value_count").alias("value_count"), avg("bin").alias(alias))
    )


def _bin(value: Column, resolution: float) -> Column:
    """Assign an order-preserving logarithmic bin. Infinities and NaN get their own bins."""
    exponent = least(log2(F.abs(value)), lit(_EXPONENT_LIMIT))
    return signum(value) * floor((exponent + _EXPONENT_LIMIT) * resolution)


def _find_median_bins(candidates_df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Find the one or two bins per group that contain its middle ranks.

    ``below`` counts the group's values in lower bins and ``value_count`` is the group's total.
    ``candidates_df`` carries both over from the previous, coarser histogram, if any.
    """
    group_window = Window.partitionBy(*group_keys)
    preceding_count = F.sum("size").over(group_window.orderBy("bin")) - col("size")
    return (
        candidates_df.groupBy(*group_keys, "bin")
        .agg(
            count("*").alias("size"),
            F.min("below").alias("below"),
            F.max("value_count").alias("value_count"),
        )
        .withColumns(
            {
                "below": F.min("below").over(group_window) + preceding_count,
                "value_count": coalesce(
                    "value_count", F.sum("size").over(group_window)
                ),
            }
        )
        .filter("2 * below <= value_count AND value_count <= 2 * (below + size)")
    )
