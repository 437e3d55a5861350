"""Skew-resistant joins for data with hot keys."""

from collections.abc import Iterable, Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    last,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from crosstally.functions.columns import all_not_null
from crosstally.functions.dates import interval, period_number
from crosstally.scratch import snapshot

# Target rows per salt bucket when an as-of join splits a skewed key and period.
ROWS_PER_SALT_BUCKET = 200_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Equi-join ``df``, whose join keys may be skewed, with a lookup table of any size.

    Spark broadcasts the lookup table if its measured size is small. Otherwise adaptive query
    execution splits skewed partitions, but only if both sides come directly from a shuffle, which
    is not true of a table just grouped by its join key. Also joining on a hash of the keys forces
    a separate shuffle on each side and provides a cheap leading sort key.
    """
    left_types = dict(df.dtypes)
    right_types = dict(lookup_df.dtypes)
    if mismatched := [key for key in join_keys if left_types[key] != right_types[key]]:
        raise TypeError(
            f"the keys {mismatched} differ in type, so their hashes would not match"
        )
    aliases = {key: f"_table_{key}" for key in join_keys}
    equality_op = "<=>" if match_nulls else "="
    conditions = [
        f"xxhash64({', '.join(aliases)}) = xxhash64({', '.join(aliases.values())})"
    ]
    conditions += [f"{key} {equality_op} {alias}" for key, alias in aliases.items()]
    joined_df = df.join(
        lookup_df.withColumnsRenamed(aliases), expr(" AND ".join(conditions)), how
    )
    return joined_df.drop(*aliases.values())


def asof_join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    left_time_col: str,
    right_time_col: str,
    max_age: timedelta,
    strictly_before: bool = False,
    rows_per_bucket: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Join each left row to the latest right row with the same keys, at most ``max_age`` older.

    ``right_df`` must be unique per key and timestamp. Unmatched left rows are kept with nulls;
    null keys and timestamps never match. ``left_df`` is read twice, so it should be materialized.

    Both sides are unioned and sorted, and the latest right row is forward-filled, so a left row
    never has more than one match. The window is partitioned by key and period of length
    ``max_age``; each right row appears in its own period and the next. For a hot key, a task thus
    sorts about ``rows_per_bucket`` left rows plus two periods of right rows, whose count is also
    bounded when timestamps are whole seconds.
    """
    value_cols = [name for name in right_df.columns if name not in join_keys]
    right_period = period_number(col(right_time_col), max_age)
    probe_df = left_df.withColumns(
        {
            "_time": col(left_time_col),
            "_period": period_number(col(left_time_col), max_age),
        }
    )
    lookup_df = right_df.filter(all_not_null(*join_keys, right_time_col)).select(
        *join_keys,
        col(right_time_col).alias("_time"),
        explode(array(right_period, right_period + 1)).alias("_period"),
        struct(*value_cols).alias("_point"),
    )
    probe_df, lookup_df = _salt_skewed_keys(
        probe_df, lookup_df, [*join_keys, "_period"], rows_per_bucket
    )

    is_left_row = col("_point").isNull()
    fill_window = (
        Window.partitionBy(*join_keys, "_period", "_part")
        .orderBy("_time", is_left_row.desc() if strictly_before else is_left_row.asc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    is_recent = col("_time") - col("_latest")[right_time_col] <= interval(max_age)
    return (
        probe_df.unionByName(lookup_df, allowMissingColumns=True)
        .withColumn("_latest", last("_point", ignorenulls=True).over(fill_window))
        .filter(is_left_row)
        .withColumn("_latest", when(is_recent, col("_latest")))
        .select(*left_df.columns, "_latest.*")
    )


def _salt_skewed_keys(
    df: DataFrame, lookup_df: DataFrame, group_keys: Sequence[str], rows_per_bucket: int
) -> tuple[DataFrame, DataFrame]:
    """Salt skewed groups in ``df`` and replicate their lookup rows to each bucket (``_part``).

    Only groups larger than ``rows_per_bucket`` are tracked, so the hot key table is smaller than
    the input by that factor. Groups are counted by hash; a collision only causes needless salting.
    """
    df, lookup_df = (
        side.withColumn("_group", xxhash64(*group_keys)) for side in (df, lookup_df)
    )
    hot_keys_df = snapshot(
        df.groupBy("_group")
        .agg(ceil(count("*") / rows_per_bucket).alias("_parts"))
        .filter("_parts > 1")
    )
    bucket_count = coalesce("_parts", lit(1))
    salt = pmod(xxhash64(*df.columns), bucket_count)
    all_salts = explode(sequence(lit(0), bucket_count - 1))
    return (
        df.join(hot_keys_df, "_group", "left").withColumn("_part", salt),
        lookup_df.join(hot_keys_df, "_group", "left").withColumn("_part", all_salts),
    )
