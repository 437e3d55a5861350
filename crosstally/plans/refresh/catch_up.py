"""Incrementally refresh the enriched fact and its marts from four independently loaded sources.

Checkpoint state is stored in the run log's folder and committed together with it, after all data
is written. An interrupted run therefore updates neither, and the next run reprocesses its dates.
"""

import json
from dataclasses import asdict, dataclass, field
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, xxhash64, zeroifnull

from crosstally import files, tables
from crosstally.operators.joins import union_all
from crosstally.plans.modelling import builds
from crosstally.plans.models import Models
from crosstally.plans.running import log
from crosstally.sources.warehouse import Day, Warehouse, date_filter
from crosstally.tables import Table

_TRANSFERS = tables.RAW_TRANSFERS
_FACT = tables.ENRICHED_FACT
_LOG = tables.CATCH_UP_LOG
_FEEDS = (tables.RAW_TOKEN_PRICES, tables.RAW_EUR_RATES, tables.RAW_FEAR_GREED)
_LOOKUPS = (tables.CHAIN_NATIVE_TOKENS, tables.TOKEN_DECIMALS)
_INPUTS = (_TRANSFERS, *_FEEDS, *_LOOKUPS)
_WATERMARK_COLUMNS = {**tables.RAW_DATE_COLUMNS, _TRANSFERS: "loaded_at"}
_WATERMARKS_FILE = "_marks.json"
_NULL_DATE_KEY = ""


@dataclass(frozen=True)
class Seen:
    """The state of one input table at the time a run scanned it.

    Attributes:
        mark: High-water mark: the latest load time for transfers, or the latest date for a feed.
        rows: Row count per date.
        checksums: Checksum per date, used to detect changes at or before the watermark.
    """

    mark: str | None = None
    rows: dict[str, int] = field(default_factory=dict)
    checksums: dict[str, int] = field(default_factory=dict)

    def changed_since(self, previous: "Seen") -> set[str]:
        """Return the dates with inserted, deleted or updated rows, regardless of the watermark."""
        count_diff = self.rows.items() ^ previous.rows.items()
        return {
            day
            for day, _ in count_diff
            | (self.checksums.items() ^ previous.checksums.items())
        }


Progress = dict[Table, Seen]


def run(inputs: Models, warehouse: Warehouse) -> None:
    """Rebuild the dates whose transfers or market data have changed, and log the run."""
    previous_state = read_progress(warehouse)
    current_state, new_transfer_rows = _scan_inputs(inputs, previous_state)
    transfer_dates = set(current_state[_TRANSFERS].rows)
    if warehouse.exists(_LOG) and all(
        map(warehouse.is_built, (_FACT, *builds.MARTS_BY_DATE))
    ):
        stale_dates = _find_dates_to_rebuild(current_state, previous_state)
        if stale_dates:
            _rebuild_partitions(
                inputs,
                warehouse,
                _parse_date_keys(stale_dates),
                _parse_date_keys(stale_dates - transfer_dates),
            )
    else:
        stale_dates = transfer_dates
        warehouse.replace(_FACT, inputs.enrich(inputs.raw_transfers))
        builds.write_marts(warehouse, _FACT, by_date=True)
    log.info(
        "%d new transfer rows, %d days rebuilt", new_transfer_rows, len(stale_dates)
    )
    _commit(warehouse, current_state, new_transfer_rows, len(stale_dates))


def read_progress(warehouse: Warehouse) -> Progress:
    """Read each input's state from the last successful run, or empty state if there was none."""
    path = f"{warehouse.path(_LOG)}/{_WATERMARKS_FILE}"
    state = (
        json.loads(files.read_text(warehouse.spark, path))
        if warehouse.exists(_LOG)
        else {}
    )
    return {table: Seen(**state.get(table.name, {})) for table in _INPUTS}


def _scan_inputs(inputs: Models, previous_state: Progress) -> tuple[Progress, int]:
    """Return the current input state and the new transfer count, including late arrivals."""
    stats = union_all(
        _summarize_input_by_date(inputs, table, previous_state[table].mark)
        for table in _INPUTS
    ).collect()
    table_stats = {
        table: [row for row in stats if row.source == table.name] for table in _INPUTS
    }
    current_state = {
        table: Seen(
            max((row.latest for row in rows if row.latest), default=None),
            {row.day: row.row_count for row in rows},
            {row.day: row.checksum for row in rows},
        )
        for table, rows in table_stats.items()
    }
    previous_counts = previous_state[_TRANSFERS].rows
    new_counts = (
        max(row.past_mark, row.row_count - previous_counts.get(row.day, 0))
        for row in table_stats[_TRANSFERS]
    )
    return current_state, sum(new_counts)


def _summarize_input_by_date(
    inputs: Models, table: Table, watermark: str | None
) -> DataFrame:
    """Aggregate an input to one row per date. For transfers, only dates and load times are read."""
    df = inputs.raw_transfers if table == _TRANSFERS else inputs.read(table)
    checksum_columns = ["loaded_at"] if table == _TRANSFERS else table.columns
    date_column = tables.RAW_DATE_COLUMNS.get(table, "NULL")
    watermark_column = _WATERMARK_COLUMNS.get(table)
    watermark_expr = (
        col(watermark_column) if watermark_column else lit(None).cast("date")
    )
    return df.groupBy(
        expr(f"coalesce(string({date_column}), '{_NULL_DATE_KEY}') AS day")
    ).agg(
        lit(table.name).alias("source"),
        count("*").alias("row_count"),
        count_if(watermark_expr > lit(watermark)).alias("past_mark"),
        F.max(watermark_expr).cast("string").alias("latest"),
        xxhash64(F.sum(xxhash64(*checksum_columns).cast("decimal(28)"))).alias(
            "checksum"
        ),
    )


def _find_dates_to_rebuild(
    current_state: Progress, previous_state: Progress
) -> set[str]:
    """Return stale dates. A feed change affects only its own date; a lookup change affects all."""
    changed_dates = {
        table: current_state[table].changed_since(previous_state[table])
        for table in _INPUTS
    }
    transfer_dates = set(current_state[_TRANSFERS].rows)
    if any(changed_dates[table] for table in _LOOKUPS):
        return changed_dates[_TRANSFERS] | transfer_dates
    changed_feed_dates = set().union(*(changed_dates[feed] for feed in _FEEDS)) - {
        _NULL_DATE_KEY
    }
    return changed_dates[_TRANSFERS] | (transfer_dates & changed_feed_dates)


def _parse_date_keys(date_keys: set[str]) -> list[Day]:
    return [date.fromisoformat(key) if key else None for key in sorted(date_keys)]


def _rebuild_partitions(
    inputs: Models, warehouse: Warehouse, dates: list[Day], emptied: list[Day]
) -> None:
    affected_df = inputs.raw_transfers.filter(date_filter("evt_block_date", dates))
    warehouse.replace_partitions(_FACT, inputs.enrich(affected_df), emptied)
    builds.refresh_marts(warehouse, warehouse.read(_FACT), dates, emptied)


def _commit(
    warehouse: Warehouse,
    current_state: Progress,
    new_transfer_rows: int,
    rebuilt_count: int,
) -> None:
    run_log_df = warehouse.read_or_empty(_LOG)
    # Read the stored fact's daily totals from the chain mart to avoid a full scan of the fact.
    entry_df = warehouse.read(tables.CHAIN_MART).agg(
        lit(run_log_df.count() + 1).alias("run_number"),
        lit(current_state[_TRANSFERS].mark)
        .cast("timestamp_ntz")
        .alias("high_water_mark"),
        lit(new_transfer_rows).cast("bigint").alias("new_transfer_rows"),
        lit(rebuilt_count).cast("bigint").alias("dates_rebuilt"),
        zeroifnull(F.sum("transfer_count")).alias("fact_rows"),
        F.sum("total_volume_eur").alias("total_volume_eur"),
    )
    state_json = json.dumps(
        {table.name: asdict(state) for table, state in current_state.items()}
    )
    with warehouse.draft(_LOG) as staging_dir:
        run_log_df.unionByName(entry_df).coalesce(1).write.parquet(staging_dir)
        files.write_text(
            warehouse.spark, f"{staging_dir}/{_WATERMARKS_FILE}", state_json
        )
        warehouse.promote(_LOG, staging_dir)
