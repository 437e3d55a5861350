"""Transfer valuation in USD and EUR.

``enrich_transfers`` does not deduplicate events or prices, so it reflects exactly what was loaded.
The other functions take deduplicated events and join one price, one rate and one score to each.
In both cases, transfers that cannot be valued are kept with null volumes.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    least,
    lower,
    try_divide,
    when,
)

from crosstally.functions.columns import is_finite
from crosstally.functions.measures import transfer_count
from crosstally.functions.tokens import amount_adjusted, volume_eur, volume_usd
from crosstally.operators import market_data
from crosstally.operators.joins import asof_join, lookup_join
from crosstally.operators.tokens import with_decimals
from crosstally.scratch import measured_snapshot, snapshot
from crosstally.tables import ENRICHED_FACT

_TOKEN_KEY = ["source_chain", "token_address"]
_TOKEN_DAY_KEY = [*_TOKEN_KEY, "block_date"]

# Number of most-transferred tokens whose prices are broadcast, and the broadcast's row limit.
POPULAR_TOKENS = 500
MAX_BROADCAST_PRICES = 500_000


def enrich_transfers(
    transfers: DataFrame, prices: DataFrame, rates: DataFrame, sentiment: DataFrame
) -> DataFrame:
    """Join the four staging models into the enriched fact table. ``transfers`` may be a stream.

    Duplicate prices or rates fan out a transfer into one row per combination of matches.
    """
    prices = prices.selectExpr(
        "chain AS source_chain",
        "token_address AS sending_asset_id",
        "price_date AS block_date",
        "price_usd",
        "decimals",
    )
    rates = rates.selectExpr("rate_date AS eur_rate_date", "usd_to_eur")
    enriched = (
        lookup_join(
            transfers, prices, ["source_chain", "sending_asset_id", "block_date"]
        )
        .join(rates, expr("block_date = eur_rate_date"), "left")
        .join(sentiment, expr("block_date = fear_greed_date"), "left")
        .withColumn(
            "amount_adjusted", amount_adjusted(col("amount_raw"), col("decimals"))
        )
        .transform(_with_volume_usd)
        .transform(_with_volume_eur)
    )
    available_columns = set(enriched.columns)
    return enriched.select(
        [name for name in ENRICHED_FACT.columns if name in available_columns]
    )


def enrich_with_partial_broadcast(
    transfers: DataFrame, prices: DataFrame, rates: DataFrame, sentiment: DataFrame
) -> DataFrame:
    """Return the same rows as ``enrich_transfers`` without shuffling transfers of hot tokens.

    The full price table is too large to broadcast, so only the most-transferred tokens use a
    broadcast join and the rest use the regular join. ``transfers`` is scanned three times, which
    is worthwhile when all columns are needed.
    """
    transfer_keys = ["source_chain", "sending_asset_id"]
    price_keys = ["chain", "token_address"]
    token_counts = (
        transfers.groupBy(transfer_keys).count().orderBy(desc("count"), *transfer_keys)
    )
    hot_tokens = broadcast(
        snapshot(token_counts.limit(POPULAR_TOKENS).select(transfer_keys))
    )
    hot_prices, price_count = measured_snapshot(
        lookup_join(prices, hot_tokens.toDF(*price_keys), price_keys, "left_semi"),
        count("*"),
    )
    if price_count > MAX_BROADCAST_PRICES:
        return enrich_transfers(transfers, prices, rates, sentiment)
    hot_transfers = lookup_join(
        transfers, hot_tokens, transfer_keys, "left_semi", match_nulls=True
    )
    other_transfers = lookup_join(
        transfers, hot_tokens, transfer_keys, "left_anti", match_nulls=True
    )
    hot_enriched = enrich_transfers(
        hot_transfers, broadcast(hot_prices), rates, sentiment
    )
    return hot_enriched.unionByName(
        enrich_transfers(other_transfers, prices, rates, sentiment)
    )


def value_in_usd(
    staged: DataFrame, prices: DataFrame, token_decimals: DataFrame
) -> DataFrame:
    """Value staged events at the daily price from ``market_data.daily_prices``.

    Negative and non-finite amounts are treated as invalid and produce a null volume.
    """
    transfers = staged.withColumns(
        {"sender": lower("tx_from"), "token_address": lower("sending_asset_id")}
    )
    amount = col("amount_raw")
    valid_amount = when((amount >= 0) & is_finite(amount), amount)
    adjusted = with_decimals(transfers, token_decimals).withColumn(
        "amount_adjusted", amount_adjusted(valid_amount, col("decimals"))
    )
    return _with_volume_usd(
        lookup_join(adjusted, _rename_price_keys(prices, "price_usd"), _TOKEN_DAY_KEY)
    )


def with_eur(valued: DataFrame, raw_rates: DataFrame) -> DataFrame:
    """Convert ``volume_usd`` at the last rate published on or before the transfer's date."""
    # Explode rate intervals by month, so an outlier date cannot inflate the table much.
    months = explode(
        expr("sequence(trunc(observed_date, 'MM'), last_day, INTERVAL 1 MONTH)")
    )
    rate_intervals = market_data.build_rate_intervals(raw_rates).withColumn(
        "rate_month", months
    )
    latest_rate_date = (
        market_data.filter_valid_rates(raw_rates).agg(F.max("rate_date")).scalar()
    )
    rate_date = when(
        col("block_date").isNotNull(), least("block_date", latest_rate_date)
    )
    join_condition = "rate_month = trunc(rate_date, 'MM') AND rate_date BETWEEN observed_date AND last_day"
    return _with_volume_eur(
        valued.withColumn("rate_date", rate_date)
        .join(rate_intervals, expr(join_condition), "left")
        .select(*valued.columns, "usd_to_eur")
    )


def with_sentiment(valued: DataFrame, raw_sentiment: DataFrame) -> DataFrame:
    """Add the sentiment score and label for each transfer's date, aggregated to one per day."""
    daily_sentiment = market_data.aggregate_daily_sentiment(raw_sentiment)
    return valued.join(daily_sentiment, "block_date", "left")


def carry_forward_valuation(
    valued: DataFrame, prices: DataFrame, max_age_days: int
) -> DataFrame:
    """Value each transfer at its token's daily price, forward-filled up to ``max_age_days``."""
    filled_prices = market_data.forward_fill_prices(prices, max_age_days)
    transfers = valued.select(
        "tx_hash", "log_index", *_TOKEN_DAY_KEY, "amount_adjusted"
    )
    priced = lookup_join(
        transfers,
        _rename_price_keys(filled_prices, "price_date", "price_usd", day="valid_on"),
        _TOKEN_DAY_KEY,
    )
    return _with_volume_usd(priced).selectExpr(
        "tx_hash",
        "log_index",
        "block_date",
        "price_date",
        "datediff(block_date, price_date) AS price_age_days",
        "price_usd",
        "volume_usd",
    )


def intraday_valuation(
    valued: DataFrame, ticks: DataFrame, max_age: timedelta
) -> DataFrame:
    """Value each transfer at the latest tick as of its block time and at its daily price."""
    event_columns = ["tx_hash", "log_index", "block_time"]
    transfers = snapshot(
        valued.select(*event_columns, *_TOKEN_KEY, "amount_adjusted", "price_usd")
    )
    ticks = ticks.selectExpr(
        "chain AS source_chain",
        "token_address",
        "price_time",
        "price_usd AS tick_price_usd",
    )
    amount = col("amount_adjusted")
    return asof_join(
        transfers, ticks, _TOKEN_KEY, "block_time", "price_time", max_age
    ).select(
        *event_columns,
        "price_time",
        "tick_price_usd",
        volume_usd(amount, col("tick_price_usd")).alias("intraday_volume_usd"),
        volume_usd(amount, col("price_usd")).alias("daily_volume_usd"),
        try_divide("tick_price_usd", "price_usd").alias("price_ratio"),
    )


def restate_volumes(valued: DataFrame, new_prices: DataFrame) -> DataFrame:
    """Return USD volume before and after applying ``new_prices``, per affected chain and date."""
    repriced_volume = volume_usd(col("amount_adjusted"), col("new_price_usd"))
    return (
        lookup_join(
            valued,
            _rename_price_keys(new_prices, "price_usd AS new_price_usd"),
            _TOKEN_DAY_KEY,
        )
        .withColumn("repriced_usd", repriced_volume)
        .groupBy("source_chain", "block_date")
        .agg(
            transfer_count(),
            count("repriced_usd").alias("repriced_count"),
            expr(
                "count(repriced_usd) FILTER (WHERE volume_usd IS NULL) AS newly_priced_count"
            ),
            F.sum("volume_usd").alias("old_volume_usd"),
            F.sum(coalesce("repriced_usd", "volume_usd")).alias("new_volume_usd"),
        )
        .filter("repriced_count > 0")
    )


def _rename_price_keys(
    prices: DataFrame, *value_exprs: str, day: str = "price_date"
) -> DataFrame:
    """Rename a price table's join keys to match the transfer columns."""
    return prices.selectExpr(
        "chain AS source_chain", "token_address", f"{day} AS block_date", *value_exprs
    )


def _with_volume_usd(rows: DataFrame) -> DataFrame:
    return rows.withColumn(
        "volume_usd", volume_usd(col("amount_adjusted"), col("price_usd"))
    )


def _with_volume_eur(rows: DataFrame) -> DataFrame:
    return rows.withColumn(
        "volume_eur", volume_eur(col("volume_usd"), col("usd_to_eur"))
    )
