"""Loaders for the ingestion jobs. Each fully overwrites its table, so reruns are idempotent."""

from collections.abc import Callable, Collection
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, expr, lit

from crosstally import files, tables
from crosstally.functions.measures import transfer_count
from crosstally.operators import profiling
from crosstally.operators.tokens import distinct_tokens
from crosstally.plans.running import log, write_report, run_concurrently
from crosstally.scratch import measured_snapshot, release_snapshots, snapshot
from crosstally.sources import (
    export_archive,
    exports,
    fx_feed,
    price_feed,
    sentiment_feed,
)
from crosstally.sources.warehouse import Warehouse

SOURCES = ("transfers", "prices", "rates", "sentiment")


def load_export_lines(landed: Warehouse, exports_dir: str | None) -> DataFrame:
    """Read CSV lines from the files in ``exports_dir`` if given, or else from the landed table."""
    if exports_dir:
        return exports.with_headers(
            exports.read_export_files(landed.spark, exports_dir)
        )
    return landed.read(tables.TRANSFER_CSV_LINES)


def build_price_requests(landed: Warehouse, raw_transfers: DataFrame) -> DataFrame:
    """Build the price request plan for the transferred tokens."""
    return price_feed.plan_price_requests(
        distinct_tokens(raw_transfers),
        landed.read(tables.CHAIN_PLATFORMS),
        landed.read(tables.CHAIN_NATIVE_TOKENS),
    )


def build_price_requests_with_responses(
    landed: Warehouse, raw_transfers: DataFrame
) -> DataFrame:
    """Build the price request plan and join each request to its landed price series."""
    request_plan = build_price_requests(landed, raw_transfers)
    return price_feed.join_latest_responses(
        request_plan, landed.read(tables.PRICE_RESPONSES)
    )


def load_archived_transfers(archive_dir: str, warehouse: Warehouse) -> DataFrame:
    """Overwrite the raw transfers with the archive's records, if any, and return those records."""
    spark = warehouse.spark
    raw_table = tables.RAW_TRANSFERS
    layouts = snapshot(export_archive.read_layouts(spark, archive_dir))
    warehouse.replace(tables.REJECTED_FILES, layouts.filter("missing_columns != ''"))
    records = export_archive.read_records(spark, archive_dir, layouts)
    if has_records := not records.isEmpty():
        warehouse.replace(raw_table, records)
    else:
        log.warning(
            "no record in %s loads; the stored transfers stay as they are", archive_dir
        )
    load_summary = layouts.agg(
        expr("count_if(missing_columns = '') AS files_loaded"),
        expr("count_if(missing_columns != '') AS files_refused"),
        lit(has_records).alias("table_replaced"),
    )
    write_report(warehouse, "archive_loaded", load_summary)
    release_snapshots(layouts)
    return (
        warehouse.read(raw_table)
        if has_records
        else warehouse.read_or_empty(raw_table).limit(0)
    )


@dataclass(frozen=True)
class RawTableLoader:
    """Loads source data from ``landed`` into the raw tables of ``warehouse``."""

    landed: Warehouse
    warehouse: Warehouse
    exports_dir: str | None = None
    fallback: fx_feed.FallbackCalendar = fx_feed.FallbackCalendar()

    def transfers(self) -> None:
        """Write valid export lines partitioned by date and quarantine the rest.

        Each line is parsed and written once, partitioned by validation result, and the accepted
        partition is promoted to the table. If no lines are accepted and the existing table has
        rows, the table is unchanged and the load fails.
        """
        warehouse = self.warehouse
        raw_table = tables.RAW_TRANSFERS
        lines = exports.validate_export_lines(
            load_export_lines(self.landed, self.exports_dir)
        )
        with warehouse.draft(raw_table) as staging_dir:
            lines.withColumn("accepted", col("reason").isNull()).write.parquet(
                staging_dir, partitionBy=["accepted", raw_table.partition_by]
            )
            rejected_dir, accepted_dir = (
                f"{staging_dir}/accepted={flag}" for flag in ("false", "true")
            )
            quarantined = lines.limit(0)
            if files.exists(warehouse.spark, rejected_dir):
                quarantined = warehouse.spark.read.schema(lines.schema).parquet(
                    rejected_dir
                )
            warehouse.replace(tables.REJECTED_LINES, quarantined)
            if files.exists(warehouse.spark, accepted_dir):
                warehouse.promote(raw_table, accepted_dir)
            elif (
                warehouse.exists(raw_table) and not warehouse.read(raw_table).isEmpty()
            ):
                raise exports.EmptyExportError(
                    f"no record could be loaded; see {warehouse.path(tables.REJECTED_LINES)}"
                )
            else:
                warehouse.replace(raw_table, lines.limit(0))

        is_total = expr("grouping(chain) = 1 AS is_total")
        loaded_counts = (
            warehouse.read(raw_table).rollup("chain").agg(is_total, transfer_count())
        )
        rejected_counts = (
            warehouse.read(tables.REJECTED_LINES).groupBy("reason").count()
        )
        run_concurrently(
            warehouse.spark,
            lambda: write_report(warehouse, "transfers_loaded", loaded_counts),
            lambda: write_report(warehouse, "lines_rejected", rejected_counts),
        )

    def prices(self, raw_transfers: DataFrame) -> None:
        """Load prices for the transferred tokens and record which tokens were skipped."""
        request_results, point_count = measured_snapshot(
            build_price_requests_with_responses(self.landed, raw_transfers),
            F.sum(array_size("pairs")),
        )
        self.warehouse.replace(
            tables.SKIPPED_TOKENS, price_feed.skipped_tokens(request_results)
        )
        if not point_count:
            log.warning("no price was decoded; the stored prices stay as they are")
            return
        self.warehouse.replace(
            tables.RAW_TOKEN_PRICES, price_feed.raw_prices(request_results)
        )
        stored_prices = self.warehouse.read(tables.RAW_TOKEN_PRICES)
        write_report(
            self.warehouse,
            "prices_loaded",
            profiling.price_feed_coverage(stored_prices),
        )

    def rates(self) -> None:
        """Load rates from the latest response, or from the fallback calendar if it failed."""
        latest_response = fx_feed.get_latest_response(
            self.landed.read_or_empty(tables.FX_RESPONSES)
        )
        rates, used_fallback = measured_snapshot(
            fx_feed.decode_fx_feed(latest_response, self.fallback), F.max("is_fallback")
        )
        self.warehouse.replace(tables.LOADED_EUR_RATES, rates)
        if used_fallback:
            log.warning("the exchange-rate feed failed; loaded %s", self.fallback)
        coverage = profiling.profile_date_coverage(rates, "rate_date")
        coverage = coverage.withColumn("is_fallback", lit(bool(used_fallback)))
        write_report(self.warehouse, "rates_loaded", coverage)

    def sentiment(self) -> None:
        """Load sentiment history from the latest valid response, sorted by date."""
        history, row_count = measured_snapshot(
            sentiment_feed.decode_sentiment_feed(
                self.landed.read(tables.SENTIMENT_RESPONSES)
            ),
            count("*"),
        )
        if not row_count:
            log.warning("the sentiment feed failed; the stored history stays as it is")
            return
        self.warehouse.replace(tables.RAW_FEAR_GREED, history.orderBy("index_date"))
        write_report(
            self.warehouse,
            "sentiment_loaded",
            profiling.profile_date_coverage(history, "index_date"),
        )
        write_report(
            self.warehouse,
            "sentiment_labels",
            profiling.sentiment_distribution(history),
        )

    def run(self, sources: Collection[str] = SOURCES) -> None:
        """Load the given sources concurrently; prices run after transfers, whose tokens they need.

        Feed read failures are logged without stopping the other loads. Transfer load failures and
        table write failures are raised after the other loads finish.
        """
        if unknown := set(sources) - set(SOURCES):
            raise ValueError(
                f"unknown sources {sorted(unknown)}; choose from {SOURCES}"
            )

        def try_load_feed(name: str, load: Callable[[], None]) -> None:
            try:
                if name in sources:
                    load()
            except (PySparkException, Py4JJavaError):
                log.exception("the %s load failed; the other loads go on", name)

        def load_transfers_then_prices() -> None:
            if "transfers" in sources:
                self.transfers()
            try_load_feed(
                "prices", lambda: self.prices(self.warehouse.read(tables.RAW_TRANSFERS))
            )

        run_concurrently(
            self.warehouse.spark,
            load_transfers_then_prices,
            lambda: try_load_feed("rates", self.rates),
            lambda: try_load_feed("sentiment", self.sentiment),
        )
