"""Reports on flows, market share, trends and sentiment. All use deduplicated events."""

from pyspark.sql import DataFrame, SparkSession

from crosstally import tables
from crosstally.operators import (
    attribution,
    estimates,
    flows,
    market_share,
    sentiment,
    trends,
)
from crosstally.plans.models import Models


def chain_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transfer count and volume by source and destination chain."""
    models = Models.over(spark, data_dir)
    return flows.chain_flows(models.valued(eur=True), models.read(tables.CHAIN_IDS))


def chain_net_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each chain's daily and cumulative net bridge flow in EUR."""
    models = Models.over(spark, data_dir)
    return flows.chain_net_flows(models.valued(eur=True), models.read(tables.CHAIN_IDS))


def volume_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of daily USD volume for each chain, bridge and integrator."""
    return market_share.volume_share(Models.over(spark, data_dir).valued())


def bridge_share_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report week-over-week changes in bridge market share and concentration."""
    return market_share.bridge_share_shift(Models.over(spark, data_dir).valued())


def bridge_size_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each bridge's transfers into size bands to compare retail and institutional use."""
    return market_share.bridge_size_bands(Models.over(spark, data_dir).valued())


def approx_bridge_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of transfer size per bridge and month."""
    return estimates.estimate_bridge_quantiles(Models.over(spark, data_dir).valued())


def monthly_volume_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Produce the monthly report by chain and bridge, with subtotals and distinct senders."""
    return market_share.monthly_volume_report(
        Models.over(spark, data_dir).valued(eur=True)
    )


def integrator_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly volume, active wallets, new wallets and feature usage per integrator."""
    return market_share.integrator_scorecard(
        Models.over(spark, data_dir).valued(eur=True)
    )


def largest_transfers(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the top ``k`` transfers by volume for each chain and day."""
    return market_share.largest_transfers(Models.over(spark, data_dir).valued(), k)


def chain_volume_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each chain's EUR volume with rolling 7-day, week-over-week and month-to-date stats."""
    return trends.chain_volume_trend(Models.over(spark, data_dir).valued(eur=True))


def volume_growth_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each chain's weekly EUR volume growth to quantity, price, FX and token turnover."""
    return attribution.attribute_volume_growth(
        Models.over(spark, data_dir).valued(eur=True)
    )


def chain_activity_anomalies(
    spark: SparkSession, data_dir: str, baseline_days: int = 14, tolerance: float = 5
) -> DataFrame:
    """Flag days when a chain's transfer count spikes or drops relative to its recent baseline."""
    events = Models.over(spark, data_dir).events
    return trends.chain_activity_anomalies(events, baseline_days, tolerance)


def volume_by_sentiment(
    spark: SparkSession, data_dir: str, by: str | None = None
) -> DataFrame:
    """Aggregate bridged volume by the day's Fear & Greed sentiment."""
    valued = Models.over(spark, data_dir).valued(eur=True, sentiment=True)
    return sentiment.aggregate_volume_by_sentiment(valued, by)


def bridge_preference_by_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare bridge usage by Fear & Greed sentiment."""
    valued = Models.over(spark, data_dir).valued(sentiment=True)
    return sentiment.bridge_preference_by_sentiment(valued)


def sentiment_volume_correlation(
    spark: SparkSession, data_dir: str, max_lag_days: int = 7
) -> DataFrame:
    """Correlate each chain's daily USD volume with same-day and lagged sentiment."""
    models = Models.over(spark, data_dir)
    scores = models.read(tables.RAW_FEAR_GREED)
    return sentiment.sentiment_volume_correlation(models.valued(), scores, max_lag_days)
