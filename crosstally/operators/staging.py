"""Staging: one cleaned and typed model per raw table, without deduplication or gap filling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lower, when

from crosstally.functions.casts import parse_double, parse_flag
from crosstally.functions.columns import evaluate_once
from crosstally.functions.json_text import parse_json_object
from crosstally.functions.tokens import DEFAULT_DECIMALS, ZERO_ADDRESS
from crosstally.operators.joins import lookup_join

# The documented fields of an event's JSON payload.
PAYLOAD_KEYS = (
    "transactionId",
    "bridge",
    "integrator",
    "referrer",
    "sendingAssetId",
    "receiver",
    "minAmount",
    "destinationChainId",
    "hasSourceSwaps",
    "hasDestinationCall",
)

STAGED_TRANSFER_COLUMNS = """
    tx_hash log_index transaction_id block_time block_date block_number source_chain
    contract_address destination_chain_id sending_asset_id sending_asset_id_raw is_native_token
    amount_raw bridge_name integrator referrer receiver has_source_swaps has_destination_call
    tx_from tx_to tx_index
""".split()


def payload(*keys: str) -> Column:
    """Parse the given payload fields into a struct of strings, or null if not a JSON object."""
    fields_ddl = ", ".join(f"{key}: string" for key in keys)
    return parse_json_object(col("bridgedata"), f"struct<{fields_ddl}>")


def with_payload(raw_df: DataFrame, *keys: str) -> DataFrame:
    """Add the ``payload`` column, parsed once per row regardless of downstream filters."""
    return raw_df.withColumn("payload", evaluate_once(payload(*keys)))


def unpack_transfers(
    raw_df: DataFrame, parse_once: bool = False, keep: Sequence[str] = ()
) -> DataFrame:
    """Rename envelope columns and parse the payload into typed columns; invalid values are null.

    By default, a query that uses no payload column does not read the payload at all. Set
    ``parse_once`` when filtering on payload columns, or each filter parses it again. The
    columns in ``keep`` are passed through.
    """
    parsed = payload(*PAYLOAD_KEYS)
    typed_cols = {
        "amount_raw": parse_double(col("payload.minAmount")),
        "has_source_swaps": parse_flag(col("payload.hasSourceSwaps")),
        "has_destination_call": parse_flag(col("payload.hasDestinationCall")),
    }
    return (
        raw_df.withColumn("payload", evaluate_once(parsed) if parse_once else parsed)
        .withColumns(typed_cols)
        .selectExpr(
            "evt_tx_hash AS tx_hash",
            "evt_index AS log_index",
            "payload.transactionId AS transaction_id",
            "evt_block_time AS block_time",
            "evt_block_date AS block_date",
            "evt_block_number AS block_number",
            "chain AS source_chain",
            "lower(contract_address) AS contract_address",
            "try_cast(payload.destinationChainId AS int) AS destination_chain_id",
            "lower(payload.sendingAssetId) AS sending_asset_id_raw",
            "payload.bridge AS bridge_name",
            "payload.integrator",
            "payload.referrer",
            "lower(payload.receiver) AS receiver",
            *typed_cols,
            "evt_tx_from AS tx_from",
            "evt_tx_to AS tx_to",
            "evt_tx_index AS tx_index",
            *keep,
        )
    )


def stage_transfers(
    raw_df: DataFrame,
    native_tokens_df: DataFrame,
    parse_once: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpack events and map native tokens to their wrapped token address for pricing.

    Chains without a wrapped token keep the zero address. ``native_tokens_df`` must have one row
    per chain. ``raw_df`` may be a streaming DataFrame.
    """
    wrapped_df = native_tokens_df.selectExpr(
        "chain_name AS source_chain", "wrapped_native_token_address"
    )
    wrapped_address = when(col("is_native_token"), col("wrapped_native_token_address"))
    return (
        unpack_transfers(raw_df, parse_once, keep)
        .join(wrapped_df, "source_chain", "left")
        .withColumn(
            "is_native_token", col("sending_asset_id_raw").eqNullSafe(ZERO_ADDRESS)
        )
        .withColumn(
            "sending_asset_id", coalesce(wrapped_address, "sending_asset_id_raw")
        )
        .selectExpr(*STAGED_TRANSFER_COLUMNS, *keep)
    )


def stage_prices(
    raw_df: DataFrame,
    token_decimals_df: DataFrame,
    default_decimals: int = DEFAULT_DECIMALS,
) -> DataFrame:
    """Keep positive prices and join token decimals. Duplicate lookup rows fan out the result."""
    prices_df = raw_df.filter("price_usd > 0").withColumns(
        {"token_address": lower("token_address"), "raw_address": lower("raw_address")}
    )
    lookup_df = token_decimals_df.selectExpr(
        "lower(token_address) AS token_address", "decimals"
    )
    return lookup_join(prices_df, lookup_df, ["token_address"]).selectExpr(
        "chain",
        "token_address",
        "raw_address",
        "try_cast(price_date AS date) AS price_date",
        "try_cast(price_usd AS double) AS price_usd",
        f"coalesce(decimals, {default_decimals:d}) AS decimals",
    )


def stage_fx_rates(raw_df: DataFrame) -> DataFrame:
    """Keep rows with a non-null rate. Weekend and holiday gaps are not filled."""
    return raw_df.filter("usd_to_eur IS NOT NULL").selectExpr(
        "try_cast(rate_date AS date) AS rate_date",
        "try_cast(eur_usd_rate AS double) AS eur_usd_rate",
        "try_cast(usd_to_eur AS double) AS usd_to_eur",
    )


def stage_sentiment(raw_df: DataFrame) -> DataFrame:
    """Keep rows with a non-null score. Scores that cannot be cast to a 32-bit int become null."""
    return raw_df.filter("index_value IS NOT NULL").selectExpr(
        "try_cast(index_date AS date) AS fear_greed_date",
        "try_cast(index_value AS int) AS fear_greed_score",
        "value_classification AS fear_greed_label",
    )
