"""Jobs that load landed exports, feed responses and lookups."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from crosstally import tables
from crosstally.operators import profiling, tokens
from crosstally.operators.joins import union_all
from crosstally.plans.ingestion import loads
from crosstally.scratch import snapshot
from crosstally.sources import exports, fx_feed, price_feed
from crosstally.sources.fx_feed import FallbackCalendar
from crosstally.sources.lookups import has_lookup, read_lookup
from crosstally.sources.warehouse import Warehouse


def load_transfers(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    exports_dir: str | None = None,
) -> DataFrame:
    """Load the CSV exports into the raw transfer table, quarantining malformed lines.

    Reads the files in ``exports_dir`` if given, otherwise the landed table of CSV lines.
    """
    warehouse = Warehouse.for_output(spark, warehouse_dir)
    loads.RawTableLoader(Warehouse(spark, data_dir), warehouse, exports_dir).transfers()
    return warehouse.read(tables.RAW_TRANSFERS)


def backfill_export_archive(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the raw transfer table from a directory of CSV exports with differing schemas.

    Columns are mapped by each file's header, and unknown columns are dropped. A file missing a
    required column is rejected entirely and listed in ``refused_export_files``. If no records load,
    the existing table is unchanged. A file's ``export_date``, used as its load time, is the last
    ``yyyy-MM-dd`` in its path.
    """
    loaded = loads.load_archived_transfers(
        data_dir, Warehouse.for_output(spark, warehouse_dir)
    )
    return loaded.selectExpr(
        *tables.TRANSFER_EXPORT.columns, "date(loaded_at) AS export_date"
    )


def ingest_token_prices(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the raw price table with the landed price series of every transferred token.

    If no prices can be decoded, the existing table is unchanged. Returns the table after the load.
    """
    landed = Warehouse(spark, data_dir)
    warehouse = Warehouse.for_output(spark, warehouse_dir)
    loads.RawTableLoader(landed, warehouse).prices(landed.read(tables.RAW_TRANSFERS))
    return warehouse.read_or_empty(tables.RAW_TOKEN_PRICES)


def ingest_eur_rates(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    fallback_start: date = FallbackCalendar.start,
    fallback_end: date = FallbackCalendar.end,
    fallback_rate: float = FallbackCalendar.eur_usd_rate,
) -> DataFrame:
    """Load the latest exchange-rate response, falling back to a constant rate if it is unusable."""
    warehouse = Warehouse.for_output(spark, warehouse_dir)
    fallback = FallbackCalendar(fallback_start, fallback_end, fallback_rate)
    loads.RawTableLoader(
        Warehouse(spark, data_dir), warehouse, fallback=fallback
    ).rates()
    return warehouse.read(tables.LOADED_EUR_RATES)


def ingest_fear_greed(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load sentiment history from the latest valid response; a failed feed changes nothing."""
    warehouse = Warehouse.for_output(spark, warehouse_dir)
    loads.RawTableLoader(Warehouse(spark, data_dir), warehouse).sentiment()
    return warehouse.read_or_empty(tables.RAW_FEAR_GREED)


def ingest_all_sources(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    exports_dir: str | None = None,
    sources: tuple[str, ...] = loads.SOURCES,
    fallback_start: date = FallbackCalendar.start,
    fallback_end: date = FallbackCalendar.end,
    fallback_rate: float = FallbackCalendar.eur_usd_rate,
) -> DataFrame:
    """Load the selected sources and return the row count and date range of each raw table."""
    warehouse = Warehouse.for_output(spark, warehouse_dir)
    fallback = FallbackCalendar(fallback_start, fallback_end, fallback_rate)
    loads.RawTableLoader(
        Warehouse(spark, data_dir), warehouse, exports_dir, fallback
    ).run(sources)
    return union_all(
        profiling.profile_date_coverage(
            warehouse.read_or_empty(table), date_column
        ).selectExpr(
            f"'{table.name}' AS table_name",
            "total_rows AS row_count",
            "earliest",
            "latest",
        )
        for table, date_column in tables.RAW_DATE_COLUMNS.items()
    )


def load_lookup_tables(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store ``chain_native_tokens.csv`` and ``token_decimals.csv`` as tables, and list their rows.

    ``chain_platforms.csv`` and ``chain_ids.csv`` are stored too if they are in the folder. All
    files are read in full before any table is replaced, so a bad edit breaks nothing.
    """
    warehouse = Warehouse.for_output(spark, warehouse_dir)
    required_lookups = (tables.CHAIN_NATIVE_TOKENS, tables.TOKEN_DECIMALS)
    validated_lookups = {
        table: snapshot(read_lookup(spark, data_dir, table))
        for table in tables.LOOKUPS
        if table in required_lookups or has_lookup(spark, data_dir, table)
    }
    for table, df in validated_lookups.items():
        warehouse.replace(table, df)
    native_tokens, token_decimals = (
        warehouse.read(table).withColumn("lookup_name", lit(table.name))
        for table in required_lookups
    )
    column_mapping = {
        "wrapped_native_token_address": "token_address",
        "native_symbol": "symbol",
    }
    return (
        native_tokens.withColumnsRenamed(column_mapping)
        .unionByName(token_decimals, allowMissingColumns=True)
        .select("lookup_name", "chain_name", *tables.TOKEN_DECIMALS.columns)
    )


def distinct_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct chain and asset address pairs in the raw transfers."""
    return tokens.distinct_tokens(Warehouse(spark, data_dir).read(tables.RAW_TRANSFERS))


def plan_price_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each transferred token with its price request or skip reason."""
    landed = Warehouse(spark, data_dir)
    return loads.build_price_requests(landed, landed.read(tables.RAW_TRANSFERS))


def skipped_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the transferred tokens that the price load skips, with the reason for each."""
    landed = Warehouse(spark, data_dir)
    request_results = loads.build_price_requests_with_responses(
        landed, landed.read(tables.RAW_TRANSFERS)
    )
    return price_feed.skipped_tokens(request_results)


def replay_fx_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rates that each landed response would have loaded, including fallbacks."""
    responses = Warehouse(spark, data_dir).read(tables.FX_RESPONSES)
    return fx_feed.decode_fx_feed(responses, FallbackCalendar())


def export_file_audit(
    spark: SparkSession, data_dir: str, exports_dir: str | None = None
) -> DataFrame:
    """Count loaded and rejected records per file to identify which need re-exporting."""
    lines = loads.load_export_lines(Warehouse(spark, data_dir), exports_dir)
    return exports.count_outcomes_per_file(exports.parse_export_lines(lines))


def price_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize price responses, distinguishing outages and rate limits from unknown tokens."""
    return price_feed.summarize_response_outcomes(
        Warehouse(spark, data_dir).read(tables.PRICE_RESPONSES)
    )
