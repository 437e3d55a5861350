"""Profiles and cohorts of sending wallets.

One relayer may send a third of all transfers. To limit skew, a wallet's rows are always partially
aggregated before they are shuffled to a single task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    count,
    count_if,
    expr,
    lower,
    row_number,
    trunc,
)

from crosstally.functions.columns import all_not_null
from crosstally.functions.measures import sum_columns, total_volume_usd, transfer_count


def wallet_summary(valued: DataFrame) -> DataFrame:
    """Summarize each sender's activity, volume, chain count and most-used bridge.

    Aggregates by wallet and bridge first, then by wallet. The sets shuffled between the two stages
    hold distinct dates and chains, so their size is bounded regardless of transfer count.
    """
    transaction_window = Window.partitionBy("sender", "tx_hash").orderBy("log_index")
    bridge_totals = (
        valued.filter("sender IS NOT NULL")
        .withColumn("opens_transaction", row_number().over(transaction_window) == 1)
        .groupBy("sender", "bridge_name")
        .agg(
            transfer_count(),
            count_if("opens_transaction").alias("transaction_count"),
            total_volume_usd(),
            F.min("block_time").alias("first_seen"),
            F.max("block_time").alias("last_seen"),
            collect_set("block_date").alias("days"),
            collect_set("source_chain").alias("chains"),
        )
    )
    return bridge_totals.groupBy("sender").agg(
        *sum_columns("transfer_count", "transaction_count"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        expr(
            "bigint(size(array_distinct(flatten(collect_list(days))))) AS active_days"
        ),
        expr(
            "bigint(size(array_distinct(flatten(collect_list(chains))))) AS chains_used"
        ),
        *sum_columns("total_volume_usd"),
        expr("""min_by(bridge_name, struct(-transfer_count, bridge_name))
               FILTER (WHERE bridge_name IS NOT NULL) AS top_bridge"""),
    )


def wallet_retention(raw_transfers: DataFrame) -> DataFrame:
    """Compute weekly active wallets and retention for each weekly cohort of new wallets."""
    # Each wallet's set is bounded at one entry per calendar week.
    active_weeks = (
        raw_transfers.filter(all_not_null("evt_tx_from", "evt_block_date"))
        .groupBy(lower("evt_tx_from"))
        .agg(collect_set(trunc("evt_block_date", "week")).alias("weeks"))
    )
    # Every wallet is active in its cohort's first week, so the maximum is the cohort size.
    cohort_size = F.max("active_wallets").over(Window.partitionBy("cohort_week"))
    return (
        active_weeks.selectExpr(
            "array_min(weeks) AS cohort_week", "explode(weeks) AS week"
        )
        .groupBy(
            "cohort_week", expr("int(datediff(week, cohort_week) div 7) AS weeks_since")
        )
        .agg(count("*").alias("active_wallets"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention_rate", expr("active_wallets / cohort_size"))
    )
