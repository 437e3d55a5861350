"""Wallet analytics jobs: activity, retention, clustering and fund tracing."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from crosstally import tables
from crosstally.operators import (
    estimates,
    fund_tracing,
    staging,
    switching,
    versions,
    wallets,
)
from crosstally.plans.models import Models


def wallet_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every sending wallet: activity, volume, reach and most-used bridge."""
    return wallets.wallet_summary(Models.over(spark, data_dir).valued())


def wallet_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly wallet retention by first-transfer cohort."""
    return wallets.wallet_retention(Models.over(spark, data_dir).raw_transfers)


def wallet_switching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count wallet transitions between bridges and between integrators, including repeat use."""
    transfers = versions.with_precedence(Models.over(spark, data_dir).raw_transfers)
    unpacked = staging.unpack_transfers(transfers, parse_once=True, keep=["precedence"])
    return switching.count_wallet_transitions(
        versions.newest(unpacked, tables.VALUED_FACT.key)
    )


def approx_active_wallets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily, weekly and monthly active wallets of each chain."""
    return estimates.active_wallets(Models.over(spark, data_dir).raw_transfers)


def approx_heavy_senders(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find senders, such as relayers and bots, with a large share of a chain's raw events."""
    return estimates.find_frequent_senders(
        Models.over(spark, data_dir).raw_transfers, min_share
    )


def approx_integrator_overlap(
    spark: SparkSession, data_dir: str, k: int = 15
) -> DataFrame:
    """Estimate the wallet overlap between the top ``k`` integrators."""
    return estimates.estimate_integrator_overlap(
        Models.over(spark, data_dir).raw_transfers, k
    )


def multi_hop_journeys(
    spark: SparkSession, data_dir: str, max_wait_hours: float = 24
) -> DataFrame:
    """Link consecutive transfers into journeys to avoid counting forwarded funds as new."""
    models = Models.over(spark, data_dir)
    return fund_tracing.multi_hop_journeys(
        models.transfers,
        models.read(tables.CHAIN_IDS),
        timedelta(hours=max_wait_hours),
    )


def journey_adjusted_volume(
    spark: SparkSession, data_dir: str, max_wait_hours: float = 24
) -> DataFrame:
    """Split each chain's daily volume into new and pass-through funds."""
    models = Models.over(spark, data_dir)
    return fund_tracing.journey_adjusted_volume(
        models.valued(), models.read(tables.CHAIN_IDS), timedelta(hours=max_wait_hours)
    )


def return_transfers(
    spark: SparkSession,
    data_dir: str,
    max_wait_hours: float = 24,
    tolerance: float = 0.1,
) -> DataFrame:
    """Find round-trip transfers, which inflate volume with no net movement of funds."""
    models = Models.over(spark, data_dir)
    return fund_tracing.return_transfers(
        models.valued(),
        models.read(tables.CHAIN_IDS),
        timedelta(hours=max_wait_hours),
        tolerance,
    )


def wallet_clusters(
    spark: SparkSession, data_dir: str, max_neighbours: int = 50
) -> DataFrame:
    """Cluster addresses linked by transfers into likely owners, excluding service addresses."""
    raw = Models.over(spark, data_dir).raw_transfers
    transfers = staging.unpack_transfers(raw, parse_once=True)
    return fund_tracing.wallet_clusters(transfers, max_neighbours)


def wallet_flow_rank(
    spark: SparkSession, data_dir: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Rank addresses by their direct and indirect inflow of bridged value."""
    return fund_tracing.rank_wallets_by_flow(
        Models.over(spark, data_dir).valued(), iterations, damping
    )


def trace_large_transfers(
    spark: SparkSession, data_dir: str, threshold_usd: float = 10_000
) -> DataFrame:
    """Trace which wallets the funds of large transfers could have reached, and how soon."""
    return fund_tracing.trace_large_transfers(
        Models.over(spark, data_dir).valued(), threshold_usd
    )
