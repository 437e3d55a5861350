"""Names, schemas and partitioning for every table that the jobs read or write."""

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Table:
    """Definition of a Parquet table.

    Attributes:
        name: Table name. Data is stored at ``<name>.parquet``, a directory or a single file.
        schema: Flat schema as a DDL string.
        partition_by: Date column used for partitioning and partition overwrites.
        key: Primary key columns, for tables that support upserts.
        is_indexed: Whether key lookups use a ``KeyIndex``, as the table grows with transfer volume.
        is_summary: Whether each date has few rows at any input size, and so needs only one file.
    """

    name: str
    schema: str
    partition_by: str | None = None
    key: tuple[str, ...] = ()
    is_indexed: bool = False
    is_summary: bool = False

    @property
    def types(self) -> dict[str, str]:
        """The data type of each column, in schema order."""
        return dict(field.split() for field in self.schema.split(","))

    @property
    def columns(self) -> list[str]:
        """The column names, in schema order."""
        return list(self.types)


EVENT_KEY = ("evt_tx_hash", "evt_index")
PRICE_KEY = ("chain", "token_address", "price_date")

# Landing tables: written by the export and fetch services, and read-only here.

TRANSFER_EXPORT = Table(
    "transfer_export",
    """bridgedata string, chain string, contract_address string, evt_block_date date,
    evt_block_time timestamp_ntz, evt_block_number bigint, evt_index bigint, evt_tx_hash string,
    evt_tx_from string, evt_tx_to string, evt_tx_index bigint""",
)
TRANSFER_CSV_LINES = Table(
    "transfer_csv_lines",
    "line_id bigint, file_name string, loaded_at timestamp_ntz, line_text string",
)
PRICE_RESPONSES = Table(
    "price_responses",
    """response_id bigint, fetched_at timestamp_ntz, chain string, token_address string,
    raw_address string, status int, body string""",
)
FX_RESPONSES = Table(
    "fx_responses",
    "response_id bigint, fetched_at timestamp_ntz, status int, body string",
)
SENTIMENT_RESPONSES = replace(FX_RESPONSES, name="sentiment_responses")

# Manually maintained lookups. The first three have one row per chain; the last grows per token.

CHAIN_NATIVE_TOKENS = Table(
    "chain_native_tokens",
    "chain_name string, wrapped_native_token_address string, native_symbol string, notes string",
)
CHAIN_PLATFORMS = Table("chain_platforms", "chain string, platform_id string")
CHAIN_IDS = Table("chain_ids", "chain_name string, chain_id bigint")
TOKEN_DECIMALS = Table(
    "token_decimals", "token_address string, symbol string, decimals int, notes string"
)
LOOKUPS = (CHAIN_NATIVE_TOKENS, CHAIN_PLATFORMS, CHAIN_IDS, TOKEN_DECIMALS)

# Raw tables: typed, but with all source duplicates and gaps preserved.

RAW_TRANSFERS = Table(
    "raw_transfers",
    f"{TRANSFER_EXPORT.schema}, loaded_at timestamp_ntz",
    partition_by="evt_block_date",
)
RAW_TOKEN_PRICES = Table(
    "raw_token_prices",
    "chain string, token_address string, raw_address string, price_date date, price_usd double",
)
RAW_EUR_RATES = Table(
    "raw_eur_rates", "rate_date date, eur_usd_rate double, usd_to_eur double"
)
RAW_FEAR_GREED = Table(
    "raw_fear_greed", "index_date date, index_value bigint, value_classification string"
)
RAW_DATE_COLUMNS = {
    RAW_TRANSFERS: "evt_block_date",
    RAW_TOKEN_PRICES: "price_date",
    RAW_EUR_RATES: "rate_date",
    RAW_FEAR_GREED: "index_date",
}

# The rate load also records the source of each rate; older rate tables lack this column.
LOADED_EUR_RATES = replace(
    RAW_EUR_RATES, schema=f"{RAW_EUR_RATES.schema}, is_fallback boolean"
)

# Quarantine tables for input rejected or skipped during ingestion.

REJECTED_LINES = Table(
    "rejected_transfer_lines", f"{TRANSFER_CSV_LINES.schema}, reason string"
)
UNMERGED_LINES = replace(REJECTED_LINES, name="unmerged_transfer_lines")
REJECTED_FILES = Table(
    "refused_export_files", "file_name string, missing_columns string"
)
KEYLESS_TRANSFERS = Table("keyless_transfers", RAW_TRANSFERS.schema)
SKIPPED_TOKENS = Table(
    "skipped_tokens", "chain string, raw_address string, address string, reason string"
)

# History tables maintained by upserts.

TRANSFER_EVENTS = Table(
    "transfer_events",
    f"{RAW_TRANSFERS.schema}, change_type string",
    partition_by="evt_block_date",
    key=EVENT_KEY,
    is_indexed=True,
)
PRICE_HISTORY = Table(
    "token_price_history",
    """chain string, token_address string, price_date date, price_usd double,
    previous_price_usd double, change_type string""",
    partition_by="price_date",
    key=PRICE_KEY,
)

# Facts, dimensions and marts.

ENRICHED_FACT = Table(
    "fct_transfers_enriched",
    """tx_hash string, log_index bigint, transaction_id string, block_time timestamp_ntz,
    block_date date, block_number bigint, source_chain string, destination_chain_id int,
    contract_address string, bridge_name string, integrator string, referrer string,
    has_source_swaps boolean, has_destination_call boolean, sending_asset_id string,
    sending_asset_id_raw string, is_native_token boolean, receiver string, amount_raw double,
    price_usd double, decimals int, amount_adjusted double, volume_usd double, volume_eur double,
    usd_to_eur double, eur_rate_date date, fear_greed_score int, fear_greed_label string,
    tx_from string, tx_to string, tx_index bigint""",
    partition_by="block_date",
)
VALUED_FACT = Table(
    "fct_transfers_valued",
    """tx_hash string, log_index bigint, block_time timestamp_ntz, block_date date,
    source_chain string, destination_chain_id int, bridge_name string, integrator string,
    sender string, receiver string, token_address string, is_native_token boolean,
    has_source_swaps boolean, has_destination_call boolean, amount_adjusted double,
    price_usd double, volume_usd double, usd_to_eur double, volume_eur double,
    fear_greed_score int, fear_greed_label string""",
    partition_by="block_date",
    key=("tx_hash", "log_index"),
    is_indexed=True,
)
# The stored valued fact also includes each event's load time, used to compare versions.
VERSIONED_VALUED_FACT = replace(
    VALUED_FACT, schema=f"{VALUED_FACT.schema}, loaded_at timestamp_ntz"
)
TOKEN_DIMENSION = Table(
    "dim_tokens",
    """source_chain string, token_address string, symbol string, decimals int,
    decimals_assumed boolean, sent_as_native boolean, first_date date, last_date date""",
)
CHAIN_MART = Table(
    "agg_daily_volume_by_chain",
    """source_chain string, block_date date, total_volume_usd double, total_volume_eur double,
    transfer_count bigint, priced_transfer_count bigint, unpriced_transfer_count bigint,
    avg_volume_usd double, native_token_transfers bigint, erc20_transfers bigint,
    fear_greed_score int, fear_greed_label string""",
    is_summary=True,
)
BRIDGE_MART = Table(
    "agg_daily_volume_by_bridge",
    """bridge_name string, block_date date, total_volume_usd double, total_volume_eur double,
    transfer_count bigint, source_chain_count bigint, avg_volume_usd double,
    median_volume_usd double, fear_greed_score int, fear_greed_label string""",
    is_summary=True,
)
INTEGRATOR_MART = Table(
    "agg_daily_volume_by_integrator",
    """integrator string, block_date date, total_volume_usd double, total_volume_eur double,
    transfer_count bigint, chains_used bigint, bridges_used bigint, avg_volume_usd double,
    fear_greed_score int, fear_greed_label string""",
)
QUALITY_REPORT = Table(
    "quality_report",
    "model_name string, column_name string, check_type string, failures bigint, status string",
)
CATCH_UP_LOG = Table(
    "catch_up_log",
    """run_number int, high_water_mark timestamp_ntz, new_transfer_rows bigint,
    dates_rebuilt bigint, fact_rows bigint, total_volume_eur double""",
)

# Tables maintained by streaming jobs. Logs and side tables get one partition per micro-batch.

STREAMED_EVENTS = replace(
    TRANSFER_EVENTS, name="streamed_events", schema=RAW_TRANSFERS.schema
)
STREAM_REJECTED_LINES = replace(REJECTED_LINES, name="stream_rejected_lines")
STREAMED_FACT = replace(ENRICHED_FACT, name="fct_transfers_streamed")
EVENT_VERSIONS = replace(
    TRANSFER_EVENTS,
    name="event_versions",
    schema=f"{RAW_TRANSFERS.schema}, volume_usd double, volume_eur double",
)
RETRACTED_VERSIONS = Table(
    "withdrawn_versions",
    "evt_tx_hash string, evt_index bigint, evt_block_date date, version_batch_id bigint",
)
LIVE_CHAIN_VOLUME = Table(
    "live_daily_volume_by_chain",
    """source_chain string, block_date date, transfer_count bigint, priced_transfer_count bigint,
    total_volume_usd double, total_volume_eur double""",
    partition_by="block_date",
    is_summary=True,
)
LATE_TRANSFERS = Table("late_transfers", RAW_TRANSFERS.schema)
BRIDGE_EVENTS = Table(
    "bridge_sightings",
    """bridge_name string, evt_tx_hash string, evt_index bigint, evt_block_time timestamp_ntz,
    event_date date""",
    partition_by="event_date",
)
HOURLY_BRIDGE_ACTIVITY = Table(
    "hourly_bridge_activity",
    """bridge_name string, hour_start timestamp_ntz, transfer_count bigint,
    last_event_time timestamp_ntz, event_date date""",
    partition_by="event_date",
    is_summary=True,
)
LATEST_PRICES = Table(
    "latest_token_prices",
    """chain string, token_address string, price_time timestamp_ntz, price_usd double,
    price_date date""",
    partition_by="price_date",
    key=("chain", "token_address"),
)
WALLET_ACTIONS = Table(
    "wallet_actions",
    """wallet string, evt_tx_hash string, evt_index bigint, evt_block_time timestamp_ntz,
    event_date date""",
    partition_by="event_date",
)
WALLET_SESSIONS = Table(
    "wallet_sessions",
    """wallet string, session_start timestamp_ntz, session_end timestamp_ntz,
    action_count bigint, last_batch_id bigint, start_date date""",
    partition_by="start_date",
)
