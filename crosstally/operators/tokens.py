"""Discovery, decimals, metadata and exact totals for transferred tokens."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, lower

from crosstally.functions import uint256
from crosstally.functions.columns import all_not_null
from crosstally.functions.measures import date_span, transfer_count
from crosstally.functions.tokens import DEFAULT_DECIMALS
from crosstally.operators.joins import lookup_join
from crosstally.operators.staging import with_payload
from crosstally.operators.versions import max_row_per_key


def distinct_tokens(raw_transfers: DataFrame) -> DataFrame:
    """Return the distinct ``chain`` and lowercased ``raw_address`` pairs of transferred tokens."""
    return (
        with_payload(raw_transfers, "sendingAssetId")
        .selectExpr("chain", "lower(payload.sendingAssetId) AS raw_address")
        .filter("raw_address IS NOT NULL")
        .distinct()
    )


def deduplicate_token_decimals(token_decimals: DataFrame) -> DataFrame:
    """Return the maximum non-null ``decimals`` for each lowercased address."""
    return (
        token_decimals.filter("decimals IS NOT NULL")
        .groupBy(lower("token_address").alias("token_address"))
        .agg(F.max("decimals").alias("decimals"))
    )


def deduplicate_tokens(token_decimals: DataFrame) -> DataFrame:
    """Keep the row with the most decimals per lowercased address, breaking ties by max symbol."""
    normalized = token_decimals.withColumn("token_address", lower("token_address"))
    return max_row_per_key(normalized, ["token_address"], ["decimals", "symbol"])


def with_decimals(
    df: DataFrame, token_decimals: DataFrame, default_decimals: int = DEFAULT_DECIMALS
) -> DataFrame:
    """Add ``decimals`` by ``token_address``, which must be lowercase. Preserves the row count."""
    return lookup_join(
        df, deduplicate_token_decimals(token_decimals), ["token_address"]
    ).withColumn("decimals", coalesce("decimals", lit(default_decimals)))


def token_metadata(
    staged: DataFrame,
    token_decimals: DataFrame,
    default_decimals: int = DEFAULT_DECIMALS,
) -> DataFrame:
    """Build the token dimension: symbol, decimals and first and last date per chain and token."""
    key_columns = ["source_chain", "token_address"]
    tokens = (
        staged.withColumn("token_address", lower("sending_asset_id"))
        .filter(all_not_null(*key_columns))
        .groupBy(*key_columns)
        .agg(
            bool_or("is_native_token").alias("sent_as_native"), *date_span("block_date")
        )
    )
    return tokens.join(
        deduplicate_tokens(token_decimals), "token_address", "left"
    ).selectExpr(
        *key_columns,
        "symbol",
        f"coalesce(decimals, {default_decimals:d}) AS decimals",
        "decimals IS NULL AS decimals_assumed",
        "sent_as_native",
        "first_date",
        "last_date",
    )


def exact_token_totals(events: DataFrame) -> DataFrame:
    """Compute the sum and maximum of on-chain amounts per chain and asset at full precision."""
    padded_amount = col("digits")
    return (
        with_payload(events, "sendingAssetId", "minAmount")
        .withColumn("digits", uint256.zero_pad(col("payload.minAmount")))
        .groupBy(
            col("chain").alias("source_chain"),
            lower("payload.sendingAssetId").alias("sending_asset_id_raw"),
        )
        .agg(
            transfer_count(),
            count(padded_amount).alias("usable_count"),
            uint256.exact_sum(padded_amount).alias("total_amount"),
            uint256.exact_max(padded_amount).alias("max_amount"),
        )
    )
