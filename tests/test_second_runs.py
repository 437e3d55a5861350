"""Tests for warehouse consistency after new data arrives, exports change or a write fails."""

import re
from datetime import timedelta
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import raise_error

from crosstally import files, tables
from crosstally.plans.ingestion.jobs import load_transfers
from crosstally.plans.lineage import StaleTableError
from crosstally.plans.modelling import jobs as modelling
from crosstally.plans.models import Models
from crosstally.plans.quality.jobs import fact_inflation_audit
from crosstally.plans.refresh import jobs as refresh
from crosstally.sources import logs, price_feed
from crosstally.sources.exports import EmptyExportError
from crosstally.sources.key_index import KeyIndex
from crosstally.sources.warehouse import TableWriteError, date_filter
from crosstally.streaming.jobs import stream_transfer_exports, stream_transfer_fact
from tests.builders import (
    FRIDAY,
    HEADER,
    NOON,
    STABLE,
    csv_line,
    make_df,
    append_input_file,
    write_input_tables,
    make_landed_lines,
    make_price_response,
    make_transfer,
)
from tests.comparing import assert_same_rows, get_physical_plan

DAY = timedelta(days=1)
PRICES = [("north", STABLE, STABLE, FRIDAY, 1.0)]


def list_data_files(warehouse):
    return set(Path(warehouse.root).rglob("part-*"))


def test_materialized_fact_is_reused_until_inputs_change(spark, data_dir):
    write_input_tables(data_dir, {tables.RAW_TRANSFERS: [make_transfer("a")]})
    modelling.build_transfer_fact(spark, data_dir, data_dir)
    assert "from_json" not in get_physical_plan(Models.over(spark, data_dir).enriched())
    append_input_file(data_dir, tables.RAW_TOKEN_PRICES, PRICES)
    assert Models.over(spark, data_dir).enriched().first().volume_usd == 100
    append_input_file(
        data_dir, tables.RAW_TRANSFERS, [make_transfer("b"), make_transfer("c")]
    )
    assert modelling.daily_volume_by_chain(spark, data_dir).first().transfer_count == 3
    assert fact_inflation_audit(spark, data_dir).first().extra_rows == 0


def test_stale_fact_in_separate_directory_raises_until_refreshed(
    spark, data_dir, warehouse
):
    write_input_tables(data_dir, {tables.RAW_TRANSFERS: [make_transfer("a")]})
    modelling.valued_transfers(spark, data_dir, warehouse.root)
    append_input_file(data_dir, tables.RAW_TRANSFERS, [make_transfer("b", NOON + DAY)])
    with pytest.raises(StaleTableError):
        Models(warehouse).valued()
    refresh.incremental_valued_refresh(spark, data_dir, warehouse.root)
    assert Models(warehouse).valued().count() == 2


def test_failed_write_preserves_existing_rows_and_fails_job(spark, data_dir, warehouse):
    lines = make_landed_lines(csv_line(make_transfer("a")))
    responses = [make_price_response(1, [(NOON, 2.0)])]
    write_input_tables(
        data_dir, {tables.TRANSFER_CSV_LINES: lines, tables.PRICE_RESPONSES: responses}
    )
    warehouse.replace(
        tables.RAW_TOKEN_PRICES, make_df(spark, tables.RAW_TOKEN_PRICES, PRICES)
    )
    original_raw_prices = price_feed.raw_prices

    def inject_write_failure(responses_df):
        return original_raw_prices(responses_df).withColumn(
            "chain", raise_error("lost disk").cast("string")
        )

    with mock.patch.object(
        price_feed, "raw_prices", inject_write_failure
    ), pytest.raises(TableWriteError):
        refresh.end_to_end_refresh(spark, data_dir, warehouse.root)
    assert_same_rows(warehouse.read(tables.RAW_TOKEN_PRICES), PRICES)
    assert warehouse.exists(tables.RAW_EUR_RATES) and not warehouse.exists(
        tables.CHAIN_MART
    )
    assert not list(Path(warehouse.root).glob("*draft*"))


def test_next_read_completes_table_swap_interrupted_between_renames(spark, warehouse):
    table = tables.CHAIN_IDS
    original_move = files.move
    warehouse.replace(table, make_df(spark, table, [("old", 1)]))

    def fail_on_final_rename(session, path, target):
        if target == warehouse.path(table):
            raise OSError("simulated crash")
        original_move(session, path, target)

    with mock.patch.object(files, "move", fail_on_final_rename), pytest.raises(OSError):
        warehouse.replace(table, make_df(spark, table, [("new", 1)]))
    assert_same_rows(warehouse.read_or_empty(table), [("new", 1)])
    assert_same_rows(spark.read.parquet(f"{warehouse.root}/_replaced/*"), [("old", 1)])


def test_load_reports_every_chain_and_partitions_by_date(spark, data_dir):
    rows = [make_transfer("a", NOON + i % 2 * DAY, chain=f"c{i}") for i in range(250)]
    write_input_tables(
        data_dir, {tables.TRANSFER_CSV_LINES: make_landed_lines(*map(csv_line, rows))}
    )
    loaded_df = load_transfers(spark, data_dir, data_dir)
    assert (
        spark.read.parquet(f"{data_dir}/reports/transfers_loaded.parquet").count()
        == 251
    )
    plan = get_physical_plan(loaded_df.filter(date_filter("evt_block_date", [FRIDAY])))
    assert re.search(r"PartitionFilters: \[[^]]*evt_block_date", plan)
    daily_counts_df = (
        stream_transfer_fact(spark, data_dir).groupBy("block_date").count()
    )
    assert_same_rows(daily_counts_df, [(FRIDAY, 125), (FRIDAY + DAY, 125)])
    append_input_file(data_dir, tables.RAW_TRANSFERS, [make_transfer("flat")])
    assert Models.over(spark, data_dir).raw_transfers.count() == 251


def test_export_columns_are_mapped_by_file_header(spark, data_dir, warehouse):
    row = make_transfer("reversed", bridgedata="{}")
    reversed_columns = HEADER.split(",")[::-1]
    exports = {
        "usual.csv": [HEADER, csv_line(make_transfer("usual"))],
        "bare.csv": [csv_line(make_transfer("bare"))],
        "reversed.csv": [
            ",".join(reversed_columns),
            ",".join(str(row[column.lower()]) for column in reversed_columns),
        ],
        "unknown.csv": [
            HEADER.replace("evt_tx_to", "payee"),
            csv_line(make_transfer("unknown")),
        ],
    }
    for file_name, lines in exports.items():
        (Path(data_dir) / file_name).write_text("\n".join(lines))
    expected_df = make_df(
        spark,
        tables.TRANSFER_EXPORT,
        [make_transfer("usual"), make_transfer("bare"), row],
    )
    for job in (load_transfers, stream_transfer_exports):
        loaded_df = job(spark, data_dir, warehouse.root, exports_dir=data_dir)
        assert_same_rows(loaded_df.drop("loaded_at"), expected_df)
    rejected_df = warehouse.read(tables.REJECTED_LINES).select("file_name", "reason")
    assert_same_rows(rejected_df, [("unknown.csv", "unusable header")])


def test_load_preserves_existing_table_when_all_records_are_rejected(
    spark, data_dir, warehouse
):
    warehouse.replace(
        tables.RAW_TRANSFERS, make_df(spark, tables.RAW_TRANSFERS, [make_transfer("a")])
    )
    append_input_file(
        data_dir, tables.TRANSFER_CSV_LINES, make_landed_lines("too,few,fields")
    )
    with pytest.raises(EmptyExportError):
        load_transfers(spark, data_dir, warehouse.root)
    assert warehouse.read(tables.RAW_TRANSFERS).count() == 1
    assert warehouse.read(tables.REJECTED_LINES).count() == 1


def test_refresh_does_not_skip_or_reprocess_rows_when_cutoff_changes(
    spark, data_dir, warehouse
):
    def run_refresh(cutoff):
        summary_df = refresh.incremental_fact_refresh(
            spark, data_dir, warehouse.root, cutoff
        )
        return summary_df.select("block_date", "was_rebuilt").collect()

    write_input_tables(data_dir, {tables.RAW_TRANSFERS: [make_transfer("a")]})
    run_refresh(NOON + DAY)
    append_input_file(
        data_dir,
        tables.RAW_TRANSFERS,
        [make_transfer("b", NOON + DAY), make_transfer("c", NOON + 3 * DAY)],
    )
    expected = [(FRIDAY, False), (FRIDAY + DAY, True), (FRIDAY + 3 * DAY, True)]
    assert_same_rows(run_refresh(NOON + 2 * DAY), expected)
    written_files = list_data_files(warehouse)
    assert_same_rows(run_refresh(NOON), expected)
    assert list_data_files(warehouse) == written_files


def test_older_event_version_does_not_overwrite_newer_version(spark, data_dir):
    correction = make_landed_lines(
        csv_line(make_transfer("a", usd=7)), loaded_at=NOON + DAY
    )
    input_tables = {
        tables.RAW_TRANSFERS: [make_transfer("a")],
        tables.TRANSFER_CSV_LINES: correction,
    }
    write_input_tables(data_dir, input_tables | {tables.RAW_TOKEN_PRICES: PRICES})
    refresh.merge_transfer_exports(spark, data_dir, data_dir)
    modelling.valued_transfers(spark, data_dir, data_dir, from_merged_events=True)
    fact_df = refresh.incremental_valued_refresh(spark, data_dir, data_dir)
    assert_same_rows(fact_df.select("volume_usd"), [(7.0,)])


def test_log_compaction_does_not_lose_or_duplicate_rows(spark, warehouse, monkeypatch):
    monkeypatch.setattr(logs, "BATCHES_PER_FOLD", 2)
    log = logs.BatchLog(warehouse, tables.WALLET_ACTIONS)

    def append_batch(batch_id):
        log.add(
            make_df(spark, log.table, [{"evt_index": batch_id, "event_date": FRIDAY}]),
            batch_id,
        )

    for batch_id in range(7):
        if batch_id == 4:
            with mock.patch.object(
                type(warehouse), "retire", side_effect=OSError("crash")
            ):
                pytest.raises(OSError, append_batch, batch_id)
            assert log.read().count() == 5
        append_batch(batch_id)
    assert_same_rows(
        log.read().select("evt_index", "batch_id"), zip(range(7), range(7))
    )
    assert len(list(Path(warehouse.path(log.table)).rglob("part-*"))) == 3


def test_key_index_finds_partition_dates_without_table_scan(spark, warehouse):
    def make_events_df(*rows):
        return make_df(spark, tables.STREAMED_EVENTS, rows)

    index = KeyIndex(warehouse, tables.STREAMED_EVENTS)
    stored_df = make_events_df(make_transfer("a"), make_transfer("b", NOON + DAY))
    assert index.dates_of(make_events_df(make_transfer("a")), stored_df) == [FRIDAY]
    index.add(make_events_df(make_transfer("c", evt_block_date=None)))
    lookup_df = make_events_df(
        make_transfer("b"), make_transfer("c"), make_transfer("unknown")
    )
    assert set(index.dates_of(lookup_df, stored=make_events_df())) == {
        FRIDAY + DAY,
        None,
    }
