"""Market share of volume by chain, bridge and integrator.

Transfers are aggregated first. Bridge shares use window functions over the aggregated rows;
integrator cardinality grows with the data, so their totals are joined instead.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    rank,
    row_number,
    trunc,
    try_divide,
    when,
)

from crosstally.functions.measures import (
    share_of_group_total,
    sum_columns,
    total_volume_eur,
    total_volume_usd,
    transfer_count,
)
from crosstally.operators.joins import lookup_join
from crosstally.scratch import snapshot

DIMENSIONS = {
    "chain": "source_chain",
    "bridge": "bridge_name",
    "integrator": "integrator",
}

# Exclusive upper bound of each size band in USD; all larger transfers are institutional.
SIZE_BANDS = {"dust": 10, "retail": 1_000, "large": 100_000}


def volume_share(valued_df: DataFrame) -> DataFrame:
    """Compute the share of daily USD volume for each chain, bridge and integrator."""
    dimension_exprs = [
        f"{column} AS {dimension}" for dimension, column in DIMENSIONS.items()
    ]
    volumes_df = (
        valued_df.selectExpr("block_date", "volume_usd", *dimension_exprs)
        .unpivot(["block_date", "volume_usd"], list(DIMENSIONS), "dimension", "member")
        .groupBy("dimension", "member", "block_date")
        .agg(transfer_count(), total_volume_usd())
    )
    return _with_volume_share(volumes_df, "total_volume_usd", "dimension", "block_date")


def bridge_share_shift(valued_df: DataFrame) -> DataFrame:
    """Compute weekly share, rank and share change per bridge, and the week's Herfindahl index."""
    week_window = Window.partitionBy("week_start")
    shares_df = snapshot(
        valued_df.filter("bridge_name IS NOT NULL AND volume_usd > 0")
        .groupBy("bridge_name", trunc("block_date", "week").alias("week_start"))
        .agg(total_volume_usd())
        .withColumn(
            "volume_share", share_of_group_total("total_volume_usd", "week_start")
        )
    )
    previous_week_df = shares_df.selectExpr(
        "bridge_name",
        "date_add(week_start, 7) AS week_start",
        "volume_share AS own_share",
    )
    # A missing previous share defaults to zero if other bridges were active that week.
    default_shares_df = previous_week_df.selectExpr(
        "week_start", "0D AS absent_share"
    ).distinct()
    return (
        shares_df.join(previous_week_df, ["bridge_name", "week_start"], "left")
        .join(default_shares_df, "week_start", "left")
        .select(
            *shares_df.columns,
            coalesce("own_share", "absent_share").alias("previous_share"),
        )
        .withColumns(
            {
                "share_change": expr("volume_share - previous_share"),
                "volume_rank": rank().over(
                    week_window.orderBy(desc("total_volume_usd"))
                ),
                "week_concentration": F.sum(expr("volume_share * volume_share")).over(
                    week_window
                ),
            }
        )
    )


def bridge_size_bands(valued_df: DataFrame) -> DataFrame:
    """Compute the distribution of each bridge's transfers and volume across size bands."""
    volume = col("volume_usd")
    band = when(volume.isNull(), "unpriced")
    for name, upper_bound in SIZE_BANDS.items():
        band = band.when(volume < upper_bound, name)
    return (
        valued_df.groupBy(
            "bridge_name", band.otherwise("institutional").alias("size_band")
        )
        .agg(transfer_count(), total_volume_usd())
        .withColumn(
            "transfer_share", share_of_group_total("transfer_count", "bridge_name")
        )
        .withColumn(
            "volume_share", share_of_group_total("total_volume_usd", "bridge_name")
        )
    )


def monthly_volume_report(valued_df: DataFrame) -> DataFrame:
    """Report monthly volume and distinct senders by chain and bridge, with subtotals and a total.

    Only the finest grain is computed from the transfers. Each sender is flagged once per grouping
    level, so distinct sender counts can be rolled up by summing like the other measures.
    """
    month = "month_start"
    chain = "source_chain"
    bridge = "bridge_name"
    detail_level = expr(
        """CASE WHEN grouping(source_chain) = 0 AND grouping(bridge_name) = 0 THEN 'chain_bridge'
                WHEN grouping(source_chain) = 0 THEN 'chain'
                WHEN grouping(bridge_name) = 0 THEN 'bridge'
                ELSE 'total' END AS detail_level"""
    )
    grouping_sets = [[month, chain, bridge], [month, chain], [month, bridge], [month]]
    measure_cols = ["transfer_count", "total_volume_usd", "total_volume_eur"]

    def flag_first_sender_row(*group_keys: str) -> Column:
        window = Window.partitionBy(month, "sender", *group_keys).orderBy(chain, bridge)
        return (col("sender").isNotNull() & (row_number().over(window) == 1)).cast(
            "long"
        )

    sender_flags = {
        "total": flag_first_sender_row(),
        "chain": flag_first_sender_row(chain),
        "bridge": flag_first_sender_row(bridge),
    }
    sender_count = expr(
        """CASE grouping_id() WHEN 0 THEN sum(chain_bridge) WHEN 1 THEN sum(chain)
                WHEN 2 THEN sum(bridge) ELSE sum(total) END AS sender_count"""
    )
    return (
        _with_month_start(valued_df)
        .groupBy(month, "sender", chain, bridge)
        .agg(transfer_count(), total_volume_usd(), total_volume_eur())
        .withColumns(sender_flags)
        .groupBy(month, chain, bridge)
        .agg(
            *sum_columns(*measure_cols, *sender_flags),
            count("sender").alias("chain_bridge"),
        )
        .groupingSets(grouping_sets, month, chain, bridge)
        .agg(detail_level, sender_count, *sum_columns(*measure_cols))
        .select(
            month,
            "detail_level",
            chain,
            bridge,
            measure_cols[0],
            "sender_count",
            *measure_cols[1:],
        )
    )


def integrator_scorecard(valued_df: DataFrame) -> DataFrame:
    """Compute monthly volume, active wallets and new wallets per integrator.

    A wallet counts as new for the integrator that routed its first transfer.
    """
    sort_key = expr(
        "struct(block_date, block_time IS NULL, block_time, tx_hash, log_index)"
    )
    per_wallet_df = (
        _with_month_start(valued_df)
        .groupBy("sender", "integrator", "month_start")
        .agg(
            transfer_count(),
            count_if("has_source_swaps").alias("swap_count"),
            count_if("has_destination_call").alias("destination_call_count"),
            total_volume_eur(),
            F.min(sort_key).alias("earliest"),
        )
    )
    # Window partitions stay small: even a relayer now has only one row per integrator and month.
    is_new_wallet = col("earliest") == F.min("earliest").over(
        Window.partitionBy("sender")
    )
    measure_cols = [
        "transfer_count",
        "swap_count",
        "destination_call_count",
        "total_volume_eur",
    ]
    monthly_df = (
        per_wallet_df.withColumn("new_wallet", when(is_new_wallet, col("sender")))
        .groupBy("integrator", "month_start")
        .agg(
            *sum_columns(*measure_cols),
            count("sender").alias("wallet_count"),
            count("new_wallet").alias("new_wallet_count"),
        )
    )
    return _with_volume_share(monthly_df, "total_volume_eur", "month_start").select(
        "integrator",
        "month_start",
        *measure_cols,
        "volume_share",
        "wallet_count",
        "new_wallet_count",
    )


def largest_transfers(valued_df: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` largest transfers per chain and day, with their share of that day's volume.

    Spark applies the rank limit before the shuffle, so each task shuffles at most ``k`` rows per
    chain and day, regardless of skew.
    """
    group_keys = ["source_chain", "block_date"]
    detail_cols = [
        "tx_hash",
        "log_index",
        "sender",
        "bridge_name",
        "token_address",
        "volume_usd",
    ]
    priced_df = snapshot(
        valued_df.filter("volume_usd > 0").select(*group_keys, *detail_cols)
    )
    window = Window.partitionBy(*group_keys).orderBy(
        desc("volume_usd"), "tx_hash", "log_index"
    )
    return (
        priced_df.withColumn("size_rank", row_number().over(window))
        .filter(col("size_rank") <= k)
        .join(priced_df.groupBy(*group_keys).agg(total_volume_usd()), group_keys)
        .selectExpr(
            *group_keys,
            "size_rank",
            *detail_cols,
            "volume_usd / total_volume_usd AS share_of_day",
        )
    )


def _with_volume_share(df: DataFrame, volume_col: str, *group_keys: str) -> DataFrame:
    df = snapshot(df)
    totals_df = df.groupBy(*group_keys).agg(F.sum(volume_col).alias("group_volume"))
    return lookup_join(df, totals_df, group_keys, match_nulls=True).select(
        *df.columns, try_divide(volume_col, "group_volume").alias("volume_share")
    )


def _with_month_start(valued_df: DataFrame) -> DataFrame:
    dated_df = valued_df.filter("block_date IS NOT NULL")
    return dated_df.withColumn("month_start", trunc("block_date", "month"))
