"""Wallet transitions between bridges and between integrators across consecutive transfers."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lag, lead

from crosstally.functions.columns import all_not_null
from crosstally.functions.dates import period_start
from crosstally.operators.joins import lookup_join
from crosstally.scratch import release_snapshots, snapshot

# Sort each wallet's transfers within time buckets to avoid skew from high-volume relayers.
_TIME_BUCKET_SIZE = timedelta(minutes=10)
_ORDER_COLUMNS = ["block_time", "tx_hash", "log_index"]
_ORIGIN_KEY = ["dimension", "month_start", "from_member"]


def count_wallet_transitions(transfers: DataFrame) -> DataFrame:
    """Count monthly transitions and distinct wallets for each pair of bridges or integrators.

    A transition is two consecutive transfers of a wallet, ignoring those where the dimension is
    null, and is attributed to the month of the later one. ``move_share`` is the pair's share of
    that month's transitions with the same ``from_member``.
    """
    transitions = snapshot(_find_transitions_within_buckets(transfers))
    pair_counts = snapshot(
        transitions.drop("is_last")
        .unionByName(_find_transitions_between_buckets(transitions))
        .filter("from_member IS NOT NULL")
        .withColumn("month_start", expr("trunc(date(slice), 'month')"))
        .groupBy(*_ORIGIN_KEY, "to_member")
        .agg(
            count("*").alias("move_count"),
            count_distinct("wallet").alias("wallet_count"),
        )
    )
    release_snapshots(transitions)
    totals = pair_counts.groupBy(*_ORIGIN_KEY).agg(
        F.sum("move_count").alias("all_moves")
    )
    return lookup_join(pair_counts, totals, _ORIGIN_KEY).selectExpr(
        *pair_counts.columns, "move_count / all_moves AS move_share"
    )


def _find_transitions_within_buckets(transfers: DataFrame) -> DataFrame:
    """Return transitions within each time bucket; its first row has a null ``from_member``."""
    bucket_window = Window.partitionBy("dimension", "wallet", "slice").orderBy(
        *_ORDER_COLUMNS
    )
    return (
        transfers.filter(all_not_null("tx_from", "block_time"))
        .selectExpr(
            "lower(tx_from) AS wallet",
            *_ORDER_COLUMNS,
            "bridge_name AS bridge",
            "integrator"
        )
        .unpivot(
            ["wallet", *_ORDER_COLUMNS],
            ["bridge", "integrator"],
            "dimension",
            "to_member",
        )
        .filter("to_member IS NOT NULL")
        .withColumn("slice", period_start(col("block_time"), _TIME_BUCKET_SIZE))
        .withColumns(
            {
                "from_member": lag("to_member").over(bucket_window),
                "is_last": lead("to_member").over(bucket_window).isNull(),
            }
        )
        .drop(*_ORDER_COLUMNS)
    )


def _find_transitions_between_buckets(transitions: DataFrame) -> DataFrame:
    """Return the transition into each time bucket from the wallet's previous bucket.

    The window holds one row per bucket, so its size is bounded regardless of transfer count.
    """
    wallet_window = Window.partitionBy("dimension", "wallet").orderBy("slice")
    return (
        transitions.filter("from_member IS NULL OR is_last")
        .groupBy("dimension", "wallet", "slice")
        .agg(
            expr("max(to_member) FILTER (WHERE from_member IS NULL) AS to_member"),
            expr("max(to_member) FILTER (WHERE is_last) AS last_member"),
        )
        .withColumn("from_member", lag("last_member").over(wallet_window))
        .drop("last_member")
    )
