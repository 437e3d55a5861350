"""Prices, exchange rates and sentiment at the daily grain required for valuation."""

from datetime import date

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    lag,
    lead,
    least,
    lit,
    lower,
    max_by,
    min_by,
    sequence,
    struct,
    when,
    year,
)

from crosstally.functions.columns import all_not_null, is_finite
from crosstally.tables import PRICE_KEY


def daily_prices(raw_prices_df: DataFrame) -> DataFrame:
    """Compute the mean and count of valid prices per chain, token and day.

    The raw table has no time of day, so a closing price cannot be derived from it.
    """
    price = col("price_usd")
    return (
        raw_prices_df.filter(all_not_null(*PRICE_KEY) & (price > 0) & is_finite(price))
        .withColumn("token_address", lower("token_address"))
        .groupBy(*PRICE_KEY)
        .agg(avg(price).alias("price_usd"), count("*").alias("point_count"))
    )


def compute_daily_tick_means(ticks_df: DataFrame) -> DataFrame:
    """Compute the mean tick price per token and UTC day."""
    return _group_by_token_day(ticks_df).agg(avg("price_usd").alias("price_usd"))


def build_daily_candles(ticks_df: DataFrame) -> DataFrame:
    """Build OHLC candles per token and UTC day, with the previous calendar day's close."""
    candles_df = _group_by_token_day(ticks_df).agg(
        min_by("price_usd", "price_time").alias("open_usd"),
        F.max("price_usd").alias("high_usd"),
        F.min("price_usd").alias("low_usd"),
        max_by("price_usd", "price_time").alias("close_usd"),
        count("*").alias("tick_count"),
    )
    is_consecutive_day = (
        datediff("price_date", _over_token_window(lag("price_date"))) == 1
    )
    return candles_df.withColumn(
        "previous_close_usd",
        when(is_consecutive_day, _over_token_window(lag("close_usd"))),
    )


def forward_fill_prices(prices_df: DataFrame, max_age_days: int) -> DataFrame:
    """Forward-fill daily prices for up to ``max_age_days``, with one row per ``valid_on`` day.

    Filling the gaps on the price side turns an as-of join into an equi-join.
    """
    if max_age_days < 0:
        raise ValueError("max_age_days must not be negative")
    last_day = least(
        date_add("price_date", max_age_days),
        date_sub(_over_token_window(lead("price_date")), 1),
    )
    return (
        prices_df.withColumn("last_day", last_day)
        .withColumn("valid_on", explode(sequence("price_date", "last_day")))
        .drop("last_day")
    )


def price_gaps(prices_df: DataFrame) -> DataFrame:
    """Find the missing date ranges between each token's daily prices."""
    return (
        prices_df.withColumn("resumed_on", _over_token_window(lead("price_date")))
        .selectExpr(
            "chain",
            "token_address",
            "date_add(price_date, 1) AS first_missing_date",
            "date_sub(resumed_on, 1) AS last_missing_date",
            "datediff(resumed_on, price_date) - 1 AS missing_days",
        )
        .filter("missing_days > 0")
    )


def price_spikes(prices_df: DataFrame, min_factor: float) -> DataFrame:
    """Find daily prices at least ``min_factor`` times higher or lower than both adjacent prices.

    A sustained jump is treated as a real price move. ``spike_factor`` is relative to the adjacent
    price that is closer in value.
    """
    spike_factor = expr(
        """greatest(price_usd / greatest(previous_price_usd, next_price_usd),
                    least(previous_price_usd, next_price_usd) / price_usd)"""
    )
    return (
        prices_df.select(
            *PRICE_KEY,
            "price_usd",
            _over_token_window(lag("price_usd")).alias("previous_price_usd"),
            _over_token_window(lead("price_usd")).alias("next_price_usd"),
        )
        .filter(all_not_null("previous_price_usd", "next_price_usd"))
        .withColumn("spike_factor", spike_factor)
        .filter(col("spike_factor") >= min_factor)
    )


def _group_by_token_day(ticks_df: DataFrame) -> GroupedData:
    return ticks_df.withColumn("price_date", col("price_time").cast("date")).groupBy(
        *PRICE_KEY
    )


def _over_token_window(window_func: Column) -> Column:
    """Apply a window function per token in date order. The daily grain keeps partitions small."""
    return window_func.over(
        Window.partitionBy("chain", "token_address").orderBy("price_date")
    )


def filter_valid_rates(raw_rates_df: DataFrame) -> DataFrame:
    """Keep rows with a non-null date and rate."""
    return raw_rates_df.filter(all_not_null("rate_date", "usd_to_eur"))


def build_rate_intervals(
    raw_rates_df: DataFrame, end_date: date | None = None
) -> DataFrame:
    """Return the mean rate per ``observed_date`` and the ``last_day`` of its validity interval."""
    daily_rates_df = (
        filter_valid_rates(raw_rates_df)
        .groupBy(col("rate_date").alias("observed_date"))
        .agg(avg("usd_to_eur").alias("usd_to_eur"))
    )
    if end_date:
        daily_rates_df = daily_rates_df.filter(col("observed_date") <= end_date)
    # Partition by year. A sentinel row at the next year's first observation ends each partition.
    daily_rates_df = daily_rates_df.withColumn("year", year("observed_date"))
    sentinels_df = (
        daily_rates_df.groupBy("year")
        .agg(F.min("observed_date").alias("observed_date"))
        .withColumn("year", lag("year").over(Window.orderBy("year")))
    )
    next_date = lead("observed_date").over(
        Window.partitionBy("year").orderBy("observed_date")
    )
    return (
        daily_rates_df.unionByName(sentinels_df, allowMissingColumns=True)
        .withColumn(
            "last_day", coalesce(date_sub(next_date, 1), lit(end_date), "observed_date")
        )
        .filter("usd_to_eur IS NOT NULL")
        .drop("year")
    )


def forward_fill_fx(raw_rates_df: DataFrame, end_date: date | None = None) -> DataFrame:
    """Forward-fill daily rates from the first observation through ``end_date``.

    Each day uses the mean rate of the latest observed date on or before it. ``end_date`` defaults
    to the last observed date.
    """
    return (
        build_rate_intervals(raw_rates_df, end_date)
        .withColumn("rate_date", explode(sequence("observed_date", "last_day")))
        .withColumn("age_days", datediff("rate_date", "observed_date"))
        .select("rate_date", "usd_to_eur", "observed_date", "age_days")
    )


def aggregate_daily_sentiment(raw_sentiment_df: DataFrame) -> DataFrame:
    """Return the reading with the highest valid score (0 to 100) for each ``block_date``."""
    reading = struct(
        col("index_value").cast("int").alias("fear_greed_score"),
        col("value_classification").alias("fear_greed_label"),
    )
    return (
        raw_sentiment_df.filter(
            "index_date IS NOT NULL AND index_value BETWEEN 0 AND 100"
        )
        .groupBy(col("index_date").alias("block_date"))
        .agg(F.max(reading).alias("reading"))
        .select("block_date", "reading.*")
    )
