"""Jobs for price and exchange rate series, token metadata, and alternative valuations."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from crosstally import tables
from crosstally.operators import exposure, market_data, staging, tokens, valuation
from crosstally.plans.models import Models
from crosstally.sources import price_feed
from crosstally.sources.warehouse import Warehouse


def daily_token_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce the raw prices to one per chain, token and day to prevent join fan-out."""
    models = Models.over(spark, data_dir)
    return tokens.with_decimals(models.daily_prices, models.token_decimals)


def price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the gaps in each token's price history as date ranges to backfill."""
    return market_data.price_gaps(Models.over(spark, data_dir).daily_prices)


def price_spikes(
    spark: SparkSession, data_dir: str, min_factor: float = 3
) -> DataFrame:
    """Find single-day price outliers, which misvalue all of a token's transfers that day."""
    return market_data.price_spikes(
        Models.over(spark, data_dir).daily_prices, min_factor
    )


def forward_fill_eur_rates(
    spark: SparkSession, data_dir: str, end: date = date(2026, 2, 15)
) -> DataFrame:
    """Forward-fill daily exchange rates through ``end`` to cover weekends and holidays."""
    return market_data.forward_fill_fx(
        Warehouse(spark, data_dir).read(tables.RAW_EUR_RATES), end
    )


def price_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a deduplicated intraday series per token from overlapping price responses."""
    return price_feed.price_ticks(
        Warehouse(spark, data_dir).read(tables.PRICE_RESPONSES)
    )


def daily_price_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily OHLC candles per token from ticks, since the raw table lacks that detail."""
    return market_data.build_daily_candles(price_ticks(spark, data_dir))


def intraday_valuation(
    spark: SparkSession, data_dir: str, max_age_hours: float = 24
) -> DataFrame:
    """Value each transfer at the latest price as of its block time, alongside its daily value."""
    valued_df = Models.over(spark, data_dir).valued()
    ticks_df = price_ticks(spark, data_dir)
    return valuation.intraday_valuation(
        valued_df, ticks_df, timedelta(hours=max_age_hours)
    )


def carry_forward_valuation(
    spark: SparkSession, data_dir: str, max_age_days: int = 7
) -> DataFrame:
    """Fill gaps in the price feed by valuing transfers at their token's most recent price."""
    models = Models.over(spark, data_dir)
    return valuation.carry_forward_valuation(
        models.valued(), models.daily_prices, max_age_days
    )


def price_gap_exposure(
    spark: SparkSession, data_dir: str, max_plausible_usd: float = 100_000_000
) -> DataFrame:
    """Estimate unpriced transfer volume using the same asset's price on other chains."""
    models = Models.over(spark, data_dir)
    return exposure.estimate_price_gap_exposure(
        models.valued(eur=True),
        models.daily_prices,
        models.token_decimals,
        models.native_tokens,
        max_plausible_usd,
    )


def token_metadata(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the token dimension: symbol and decimals of every transferred token, priced or not."""
    models = Models.over(spark, data_dir)
    warehouse = Warehouse.for_output(spark, warehouse_dir)
    staged_df = staging.stage_transfers(
        models.raw_transfers, models.native_tokens, parse_once=True
    )
    warehouse.replace(
        tables.TOKEN_DIMENSION, tokens.token_metadata(staged_df, models.token_decimals)
    )
    return warehouse.read(tables.TOKEN_DIMENSION)


def exact_token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum raw amounts per token without floating-point error, for on-chain reconciliation."""
    return tokens.exact_token_totals(Models.over(spark, data_dir).events)
