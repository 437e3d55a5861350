"""Warehouse refresh jobs. Each is safe to rerun or to restart after an interruption."""

from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from crosstally import tables
from crosstally.functions.dates import time_literal
from crosstally.operators import market_data, valuation, versions
from crosstally.plans.ingestion import loads
from crosstally.plans.lineage import Lineage
from crosstally.plans.modelling import builds
from crosstally.plans.models import Models
from crosstally.plans.quality import suite
from crosstally.plans.refresh import catch_up, publishing
from crosstally.plans.running import log, run_concurrently
from crosstally.scratch import snapshot
from crosstally.sources import exports, price_feed
from crosstally.sources.fx_feed import FallbackCalendar
from crosstally.sources.releases import ReleaseStore
from crosstally.sources.upserts import upsert
from crosstally.sources.warehouse import Warehouse, date_filter
from crosstally.tables import Table


def end_to_end_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    exports_dir: str | None = None,
    strict: bool = False,
    fallback_start: date = FallbackCalendar.start,
    fallback_end: date = FallbackCalendar.end,
    fallback_rate: float = FallbackCalendar.eur_usd_rate,
) -> DataFrame:
    """Build and test the marts from landed exports and responses, and return the chain mart.

    The marts are built from the valued fact, because freshly fetched prices have many ticks per
    day and would cause join fan-out in the enriched fact. Failed quality tests are reported but
    drop no rows; with ``strict`` they raise ``QualityError`` after all tables are written.
    """
    landing = Warehouse(spark, data_dir)
    warehouse = Warehouse.for_output(spark, warehouse_dir)
    lookups = [
        tables.CHAIN_NATIVE_TOKENS,
        tables.CHAIN_PLATFORMS,
        tables.TOKEN_DECIMALS,
    ]
    if landing.exists(tables.CHAIN_IDS):
        lookups.append(tables.CHAIN_IDS)
    fallback = FallbackCalendar(fallback_start, fallback_end, fallback_rate)
    run_concurrently(
        spark,
        loads.RawTableLoader(landing, warehouse, exports_dir, fallback).run,
        lambda: builds.copy_lookups(landing, warehouse, *lookups),
    )
    # A feed that has never been loaded leaves the transfers unvalued instead of failing the run.
    models = Models(warehouse, missing_is_empty=True)
    lineage = Lineage.of_inputs(warehouse, tables.VALUED_FACT)
    builds.write_fact(
        warehouse, tables.VERSIONED_VALUED_FACT, lineage, models.versioned()
    )
    builds.write_marts(warehouse, tables.VALUED_FACT)
    outputs = {
        table.name: warehouse.read(table)
        for table in (tables.VALUED_FACT, *builds.MARTS)
    }
    suite.run_suite(
        models, warehouse, tables.VALUED_FACT, models.staging_views | outputs, strict
    )
    return outputs[tables.CHAIN_MART.name].select(
        "source_chain",
        "block_date",
        "transfer_count",
        "priced_transfer_count",
        "total_volume_usd",
        "total_volume_eur",
        "fear_greed_score",
    )


def publish_warehouse_release(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the raw tables, the enriched fact and its marts as one release; return a summary.

    The release becomes visible only after every table is written and the marts' transfer counts
    reconcile with the fact's row count. On failure, readers keep the last successful release.
    """
    releases = ReleaseStore(Warehouse.for_output(spark, warehouse_dir))
    publishing.publish(Models.over(spark, data_dir), releases)
    return publishing.summarize_current_release(releases)


def scheduled_catch_up(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild the dates with new transfers or late-arriving market data, and log the run.

    The warehouse tracks read progress for each source, so a scheduler passes no dates. After
    every run the enriched fact and its marts match a full rebuild. Returns the log of all runs.
    """
    models = Models.over(spark, data_dir)
    warehouse = Warehouse.for_output(spark, warehouse_dir)
    lineage = Lineage.of_inputs(models.store, tables.ENRICHED_FACT)
    catch_up.run(models, warehouse)
    lineage.record(warehouse, *builds.MARTS, tables.ENRICHED_FACT)
    return warehouse.read(tables.CATCH_UP_LOG)


def merge_transfer_exports(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    exports_dir: str | None = None,
) -> DataFrame:
    """Upsert newly landed exports, including overlaps and corrections, into the events table.

    The table is seeded with the deduplicated raw transfers; ``change_type`` records whether a row
    was since inserted, updated or kept. Lines that are malformed or have an incomplete event key
    are quarantined.
    """
    models = Models.over(spark, data_dir)
    warehouse = Warehouse.for_output(spark, warehouse_dir)
    lines = loads.load_export_lines(models.store, exports_dir)
    incoming, rejected = exports.split_export_lines(lines, require_key=True)
    if not warehouse.is_built(tables.TRANSFER_EVENTS):
        events = versions.get_latest_events(models.raw_transfers)
        _seed_table(warehouse, tables.TRANSFER_EVENTS, events)
    warehouse.replace(tables.UNMERGED_LINES, rejected)
    upsert(warehouse, tables.TRANSFER_EVENTS, incoming, versions.merge_events)
    return warehouse.read(tables.TRANSFER_EVENTS)


def upsert_token_prices(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the feed's rolling window into the daily price history, preserving older dates.

    The history is seeded with the daily mean raw prices, which ``previous_price_usd`` retains.
    """
    models = Models.over(spark, data_dir)
    warehouse = Warehouse.for_output(spark, warehouse_dir)
    if not warehouse.is_built(tables.PRICE_HISTORY):
        seed_prices = models.daily_prices.withColumn(
            "previous_price_usd", col("price_usd")
        )
        _seed_table(warehouse, tables.PRICE_HISTORY, seed_prices)
    upsert(
        warehouse,
        tables.PRICE_HISTORY,
        snapshot(_read_landed_prices(models)),
        versions.merge_prices,
    )
    return warehouse.read(tables.PRICE_HISTORY)


def restate_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revalue past transfers at the newly landed prices; report the affected dates per chain."""
    models = Models.over(spark, data_dir)
    return valuation.restate_volumes(models.valued(), _read_landed_prices(models))


def _seed_table(warehouse: Warehouse, table: Table, df: DataFrame) -> None:
    warehouse.replace(table, df.withColumn("change_type", lit("kept")))


def _read_landed_prices(models: Models) -> DataFrame:
    return market_data.compute_daily_tick_means(
        price_feed.price_ticks(models.read(tables.PRICE_RESPONSES))
    )


def incremental_fact_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoff: datetime = datetime(2026, 1, 25),
) -> DataFrame:
    """Rebuild only the enriched fact and mart partitions affected by new or late-arriving rows.

    Each table's lineage records which raw rows it contains and advances only after all writes.
    A restart therefore reprocesses the same dates, and a run without new data rewrites nothing.
    ``cutoff`` applies only if the fact is not built yet: it is then bootstrapped from the rows
    loaded before that time.
    """
    models = Models.over(spark, data_dir)
    warehouse = Warehouse.for_output(spark, warehouse_dir)
    fact = tables.ENRICHED_FACT
    target_lineage = Lineage.of_inputs(models.store, fact)
    raw = models.raw_transfers
    if not warehouse.is_built(fact):
        _write_rows_before(cutoff, models, warehouse, fact, models.enrich)
    stored_lineage = Lineage.of_table(warehouse, fact)
    marts = builds.MARTS_BY_DATE
    marts_in_sync = all(
        Lineage.of_table(warehouse, mart) == stored_lineage for mart in marts
    )
    if not (marts_in_sync and all(map(warehouse.is_built, marts))):
        builds.write_marts(warehouse, fact, by_date=True)

    dates = set.union(*stored_lineage.backlog(raw))
    log.info("rebuilding %d days", len(dates))
    if dates:
        empty_dates = dates - set(target_lineage.dates)
        affected_transfers = raw.filter(date_filter("evt_block_date", dates))
        warehouse.replace_partitions(
            fact, models.enrich(affected_transfers), empty_dates
        )
        builds.refresh_marts(warehouse, warehouse.read(fact), dates, empty_dates)
    lineage = stored_lineage.caught_up(target_lineage, dates)
    lineage.record(warehouse, *marts, fact)
    return warehouse.read(tables.CHAIN_MART).select(
        "block_date",
        "source_chain",
        "transfer_count",
        "total_volume_usd",
        "total_volume_eur",
        date_filter("block_date", lineage.rebuilt_dates)
        .eqNullSafe(True)
        .alias("was_rebuilt"),
    )


def incremental_valued_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutoff: datetime = datetime(2026, 1, 25),
) -> DataFrame:
    """Incrementally refresh the valued fact by valuing only unprocessed rows.

    These are the rows past its high-water mark, plus any backfilled behind it. A row replaces the
    stored version of its event, even in another date partition, unless that version was loaded
    later. Other events keep their volumes even if new prices have landed. ``cutoff`` applies only
    if the fact is not built yet: it is then bootstrapped from the rows loaded before that time.
    """
    models = Models.over(spark, data_dir)
    warehouse = Warehouse.for_output(spark, warehouse_dir)
    fact = tables.VERSIONED_VALUED_FACT
    target_lineage = Lineage.of_inputs(models.store, fact)
    raw = models.raw_transfers

    def value_latest_events(transfers: DataFrame) -> DataFrame:
        return models.versioned(versions.get_latest_events(transfers))

    if not warehouse.is_built(fact):
        _write_rows_before(cutoff, models, warehouse, fact, value_latest_events)
    stored_lineage = Lineage.of_table(warehouse, fact)
    new_row_dates, backfill_dates = stored_lineage.backlog(raw)
    pending = raw.filter(
        date_filter("evt_block_date", new_row_dates) & stored_lineage.is_past_mark
    )
    if backfill_dates:
        # A backfilled row may be superseded by another version of its event, on any date.
        pending = pending.union(
            raw.filter(date_filter("evt_block_date", backfill_dates))
        )
        pending = raw.join(
            pending.select(*tables.EVENT_KEY), list(tables.EVENT_KEY), "left_semi"
        )
    if new_row_dates or backfill_dates:
        upsert(
            warehouse,
            fact,
            snapshot(value_latest_events(pending)),
            versions.merge_valued,
        )
    stored_lineage.caught_up(target_lineage, new_row_dates | backfill_dates).record(
        warehouse, fact
    )
    return warehouse.read(tables.VALUED_FACT)


def _write_rows_before(
    cutoff: datetime,
    models: Models,
    warehouse: Warehouse,
    fact: Table,
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    lineage = Lineage.of_inputs(models.store, fact, before=cutoff)
    transfers = models.read(tables.RAW_TRANSFERS).filter(
        col("loaded_at") < time_literal(cutoff)
    )
    warehouse.replace(fact, transform(transfers))
    lineage.record(warehouse, fact)
