"""Streaming job entry points.

Each job processes the files that have arrived since its last run on the same ``warehouse_dir``, at
most ``files_per_batch`` per micro-batch, then stops and returns its table. Results are independent
of arrival order, batch boundaries and restarts. Input tables must be append-only: a replacement
is treated as a redelivery of all its rows.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from crosstally import tables
from crosstally.operators.versions import max_row_per_key
from crosstally.plans.models import Models
from crosstally.sources import exports, price_feed
from crosstally.sources.warehouse import Warehouse
from crosstally.streaming import batches
from crosstally.streaming.runner import append_stream, apply_stream


def stream_transfer_exports(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
    exports_dir: str | None = None,
) -> DataFrame:
    """Ingest CSV exports as they arrive, keeping the latest version of each event.

    Reads the files in ``exports_dir`` if given, otherwise the landing table of CSV lines.
    """
    warehouse = Warehouse.for_output(spark, warehouse_dir)
    if exports_dir:
        lines = exports.stream_export_files(spark, exports_dir, files_per_batch)
    else:
        lines = Warehouse(spark, data_dir).read_stream(
            tables.TRANSFER_CSV_LINES, files_per_batch
        )
    process_batch = partial(
        batches.merge_export_lines, warehouse, by_header=bool(exports_dir)
    )
    return apply_stream(lines, warehouse, tables.STREAMED_EVENTS, process_batch)


def stream_transfer_fact(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Price transfers as they arrive and append them to an enriched fact table.

    All fact columns are stored, but only the identifying and valuation columns are returned.
    """
    models = Models.over(spark, data_dir)
    warehouse = Warehouse.for_output(spark, warehouse_dir)
    raw_df = models.store.read_stream(tables.RAW_TRANSFERS, files_per_batch)
    return append_stream(models.enrich(raw_df), warehouse, tables.STREAMED_FACT).select(
        "tx_hash",
        "log_index",
        "block_time",
        "block_date",
        "source_chain",
        "bridge_name",
        "integrator",
        "sending_asset_id",
        "volume_usd",
        "volume_eur",
        "fear_greed_score",
    )


def stream_daily_chain_volume(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain a daily chain volume mart, counting each event once despite later corrections."""
    models = Models.over(spark, data_dir)
    warehouse = Warehouse.for_output(spark, warehouse_dir)
    raw_df = models.store.read_stream(tables.RAW_TRANSFERS, files_per_batch)
    process_batch = partial(batches.recount_chain_volume, warehouse, models)
    return apply_stream(raw_df, warehouse, tables.LIVE_CHAIN_VOLUME, process_batch)


def stream_hourly_bridge_activity(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
    max_delay_hours: float = 24,
) -> DataFrame:
    """Aggregate hourly activity per bridge, quarantining late-arriving rows."""
    warehouse = Warehouse.for_output(spark, warehouse_dir)
    raw_df = Warehouse(spark, data_dir).read_stream(
        tables.RAW_TRANSFERS, files_per_batch
    )
    process_batch = partial(
        batches.recount_bridge_hours, warehouse, timedelta(hours=max_delay_hours)
    )
    return apply_stream(
        raw_df, warehouse, tables.HOURLY_BRIDGE_ACTIVITY, process_batch
    ).drop("event_date")


def stream_latest_prices(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update each token's latest price as responses arrive.

    The running maximum is kept in Spark's state store, which is bounded at one row per token.
    """
    warehouse = Warehouse.for_output(spark, warehouse_dir)
    responses = Warehouse(spark, data_dir).read_stream(
        tables.PRICE_RESPONSES, files_per_batch
    )
    precedence = ["price_time", *price_feed.QUOTE_PRECEDENCE]
    latest_prices = max_row_per_key(
        price_feed.extract_valid_quotes(responses), price_feed.TOKEN_KEY, precedence
    )
    process_batch = partial(batches.store_latest_prices, warehouse)
    return apply_stream(
        latest_prices, warehouse, tables.LATEST_PRICES, process_batch
    ).drop("price_date")


def stream_wallet_sessions(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
    gap_minutes: float = 30,
) -> DataFrame:
    """Group each wallet's transfers into sessions; a late event may merge two sessions."""
    warehouse = Warehouse.for_output(spark, warehouse_dir)
    raw_df = Warehouse(spark, data_dir).read_stream(
        tables.RAW_TRANSFERS, files_per_batch
    )
    # Spark does not prune columns across the foreachBatch boundary, so drop the payload here.
    projected_df = raw_df.select("evt_tx_from", *tables.EVENT_KEY, "evt_block_time")
    process_batch = partial(
        batches.extend_wallet_sessions, warehouse, timedelta(minutes=gap_minutes)
    )
    sessions = apply_stream(
        projected_df, warehouse, tables.WALLET_SESSIONS, process_batch
    )
    return sessions.drop("last_batch_id", "start_date")
