"""Estimate the volume of unpriced transfers from the same asset's price on other chains."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, when

from crosstally.functions.measures import transfer_count
from crosstally.functions.tokens import volume_eur, volume_usd
from crosstally.operators.joins import lookup_join
from crosstally.operators.median import exact_median
from crosstally.operators.tokens import deduplicate_tokens
from crosstally.scratch import snapshot

_ASSET_DAY_KEY = ["source_chain", "symbol", "block_date"]


def estimate_price_gap_exposure(
    valued: DataFrame,
    prices: DataFrame,
    token_decimals: DataFrame,
    native_tokens: DataFrame,
    max_plausible_usd: float,
) -> DataFrame:
    """Return priced volume and estimated unpriced volume per chain, symbol and day.

    Missing prices are imputed with the peer price: the symbol's median daily price on all other
    chains. Estimates above ``max_plausible_usd`` indicate invalid amounts, so they are counted
    but excluded from the sums.
    """
    token_symbols = deduplicate_tokens(token_decimals).select("token_address", "symbol")
    native_symbols = native_tokens.selectExpr(
        "chain_name AS source_chain", "native_symbol"
    )
    measure_cols = [
        "amount_adjusted",
        "price_usd",
        "volume_usd",
        "usd_to_eur",
        "volume_eur",
    ]
    transfers = snapshot(
        lookup_join(valued, token_symbols, ["token_address"])
        .join(native_symbols, "source_chain", "left")
        .withColumn(
            "symbol", expr("coalesce(symbol, if(is_native_token, native_symbol, NULL))")
        )
        .select(*_ASSET_DAY_KEY, *measure_cols)
    )
    peer_prices = _compute_peer_prices(
        transfers, lookup_join(prices, token_symbols, ["token_address"], "inner")
    )

    volume_at_peer_price = volume_usd(col("amount_adjusted"), col("peer_price_usd"))
    estimated_volume = when(col("price_usd").isNull(), volume_at_peer_price)
    recovered_volume = when(estimated_volume <= max_plausible_usd, estimated_volume)
    return (
        lookup_join(transfers, peer_prices, _ASSET_DAY_KEY)
        .groupBy(*_ASSET_DAY_KEY)
        .agg(
            F.max("peer_price_usd").alias("peer_price_usd"),
            transfer_count(),
            count("volume_usd").alias("priced_count"),
            F.sum("volume_eur").alias("priced_volume_eur"),
            count(recovered_volume).alias("recovered_count"),
            F.sum(recovered_volume).alias("recovered_volume_usd"),
            volume_eur(F.sum(recovered_volume), F.max("usd_to_eur")).alias(
                "recovered_volume_eur"
            ),
            count_if(estimated_volume > max_plausible_usd).alias("implausible_count"),
        )
    )


def _compute_peer_prices(transfers: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute the median price on other chains for each source chain, symbol and day.

    Transfer keys are deduplicated first, so each price fans out per chain, not per transfer.
    """
    daily_prices = prices.selectExpr(
        "chain", "symbol", "price_date AS block_date", "price_usd"
    )
    other_chain_prices = snapshot(
        lookup_join(
            daily_prices,
            transfers.select(_ASSET_DAY_KEY).distinct(),
            ["symbol", "block_date"],
            "inner",
        )
        .filter("chain != source_chain")
        .select(*_ASSET_DAY_KEY, "price_usd")
    )
    return exact_median(
        other_chain_prices, _ASSET_DAY_KEY, "price_usd", "peer_price_usd"
    )
