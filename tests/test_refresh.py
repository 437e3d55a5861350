"""Upserts and refreshes rewrite only affected partitions, are idempotent and recover from crashes."""

from datetime import datetime, timedelta
from pathlib import Path

import pytest

from crosstally import tables
from crosstally.plans.modelling.builds import MARTS
from crosstally.plans.modelling.jobs import build_warehouse, valued_transfers
from crosstally.plans.refresh import jobs
from crosstally.sql_twins import twin
from tests.awkward_inputs import EDGE_CASE_TABLES
from tests.builders import (
    FRIDAY,
    NOON,
    SATURDAY,
    STABLE,
    csv_line,
    append_input_file,
    write_input_tables,
    make_landed_lines,
    make_price_response,
    make_transfer,
)
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.faults import crash_while_replacing

DAY = timedelta(days=1)


def list_partition_files(warehouse, partition_date):
    """Return a date partition's data files across all tables. Rewritten files get new names."""
    return set(Path(warehouse.root).glob(f"*.parquet/*={partition_date}/*.parquet"))


def test_merge_moves_corrected_events_across_partitions_and_recovers_from_crash(
    spark, data_dir, warehouse
):
    existing_rows = [
        make_transfer("old", NOON - 9 * DAY),
        make_transfer("moved", NOON - DAY),
        make_transfer("neighbour"),
    ]
    write_input_tables(
        data_dir,
        {
            tables.RAW_TRANSFERS: [
                *existing_rows,
                make_transfer("dated", evt_block_date=None),
            ]
        },
    )

    def run_merge():
        merged_df = jobs.merge_transfer_exports(spark, data_dir, warehouse.root)
        return merged_df.select(
            "evt_tx_hash", "evt_block_date", "change_type"
        ).collect()

    run_merge()
    unaffected_files = list_partition_files(warehouse, FRIDAY - 9 * DAY)
    lines = [
        csv_line(make_transfer(tx_hash)) for tx_hash in ("moved", "dated", "new", None)
    ]
    append_input_file(
        data_dir,
        tables.TRANSFER_CSV_LINES,
        make_landed_lines(*lines, loaded_at=NOON + DAY),
    )
    with crash_while_replacing(tables.TRANSFER_EVENTS):
        run_merge()

    expected = [
        ("old", FRIDAY - 9 * DAY, "kept"),
        ("neighbour", FRIDAY, "kept"),
        ("moved", FRIDAY, "updated"),
        ("dated", FRIDAY, "updated"),
        ("new", FRIDAY, "inserted"),
    ]
    assert_same_rows(run_merge(), expected)
    merged_files = list_partition_files(warehouse, FRIDAY)
    assert_same_rows(run_merge(), expected)
    assert list_partition_files(warehouse, FRIDAY) == merged_files
    assert (
        unaffected_files
        and list_partition_files(warehouse, FRIDAY - 9 * DAY) == unaffected_files
    )
    quarantined_df = warehouse.read(tables.UNMERGED_LINES).select("line_text", "reason")
    assert_same_rows(quarantined_df, [(lines[-1], "incomplete event key")])


def test_valued_transfers_can_be_built_from_merged_events(spark, data_dir):
    lines = make_landed_lines(csv_line(make_transfer("new")))
    write_input_tables(
        data_dir,
        {
            tables.RAW_TRANSFERS: [make_transfer("old")],
            tables.TRANSFER_CSV_LINES: lines,
        },
    )
    jobs.merge_transfer_exports(spark, data_dir, data_dir)
    valued_df = valued_transfers(spark, data_dir, from_merged_events=True)
    assert_same_rows(
        valued_df.select("tx_hash", "amount_adjusted"), [("old", 100.0), ("new", 100.0)]
    )


def test_price_upsert_preserves_history_after_crash_and_rerun(
    spark, data_dir, warehouse
):
    history = [("north", STABLE, STABLE, day, 1.0) for day in (FRIDAY - DAY, FRIDAY)]
    ticks = [(NOON, 2.0), (NOON.replace(hour=13), 4.0), (NOON + DAY, 5.0)]
    write_input_tables(
        data_dir,
        {
            tables.RAW_TOKEN_PRICES: [*history, ("south", STABLE, STABLE, FRIDAY, 7.0)],
            tables.PRICE_RESPONSES: [
                make_price_response(1, ticks),
                make_price_response(2, []),
            ],
        },
    )
    with crash_while_replacing(tables.PRICE_HISTORY):
        jobs.upsert_token_prices(spark, data_dir, warehouse.root)
    for _ in range(2):
        assert_same_rows(
            jobs.upsert_token_prices(spark, data_dir, warehouse.root).drop(
                "token_address"
            ),
            [
                ("north", FRIDAY - DAY, 1.0, 1.0, "kept"),
                ("north", FRIDAY, 3.0, 1.0, "updated"),
                ("south", FRIDAY, 7.0, 7.0, "kept"),
                ("north", SATURDAY, 5.0, None, "inserted"),
            ],
        )


@pytest.mark.parametrize(
    "victim", [tables.ENRICHED_FACT, tables.BRIDGE_MART], ids=["fact", "mart"]
)
def test_restarted_refresh_matches_full_build(spark, data_dir, warehouse, victim):
    cutoff = datetime(2026, 3, 1)
    write_input_tables(data_dir, EDGE_CASE_TABLES)
    jobs.incremental_fact_refresh(spark, data_dir, warehouse.root, cutoff)
    unaffected_files = list_partition_files(warehouse, "2026-01-24")

    late_row = make_transfer("late", datetime(2026, 1, 23), loaded_at=cutoff)
    append_input_file(
        data_dir, tables.RAW_TRANSFERS, [late_row, late_row | {"evt_block_date": None}]
    )
    with crash_while_replacing(victim):
        jobs.incremental_fact_refresh(spark, data_dir, warehouse.root, cutoff)
    summary_df = jobs.incremental_fact_refresh(spark, data_dir, warehouse.root, cutoff)

    rebuilt_dates = {
        row.block_date for row in summary_df.filter("was_rebuilt").collect()
    }
    assert rebuilt_dates == {late_row["evt_block_date"], None}
    assert (
        len(unaffected_files) == 4
        and list_partition_files(warehouse, "2026-01-24") == unaffected_files
    )
    assert_matches_sql(
        warehouse.read(tables.ENRICHED_FACT), twin("build_transfer_fact"), data_dir
    )
    for mart in MARTS:
        assert_matches_sql(
            warehouse.read(mart), twin(mart.name.removeprefix("agg_")), data_dir
        )


def test_refresh_after_full_build_rebuilds_only_affected_partitions(
    spark, data_dir, warehouse
):
    write_input_tables(
        data_dir,
        {tables.RAW_TRANSFERS: [make_transfer("a"), make_transfer("b", NOON - DAY)]},
    )
    build_warehouse(spark, data_dir, warehouse.root)
    append_input_file(
        data_dir, tables.RAW_TRANSFERS, [make_transfer("late", loaded_at=NOON + DAY)]
    )
    summary_df = jobs.incremental_fact_refresh(
        spark, data_dir, warehouse.root, cutoff=NOON + DAY
    )
    assert_same_rows(
        summary_df.select("block_date", "transfer_count", "was_rebuilt"),
        [(FRIDAY - DAY, 1, False), (FRIDAY, 2, True)],
    )


def test_full_build_supersedes_interrupted_valued_refresh(spark, data_dir, warehouse):
    def run_refresh():
        fact_df = jobs.incremental_valued_refresh(
            spark, data_dir, warehouse.root, cutoff=NOON + DAY
        )
        return fact_df.select("tx_hash", "block_date").collect()

    write_input_tables(
        data_dir, {tables.RAW_TRANSFERS: [make_transfer("moved", NOON - DAY)]}
    )
    append_input_file(
        data_dir, tables.RAW_TRANSFERS, [make_transfer("moved", loaded_at=NOON + DAY)]
    )
    with crash_while_replacing(tables.VALUED_FACT):
        run_refresh()
    append_input_file(data_dir, tables.RAW_TRANSFERS, [make_transfer("backfilled")])
    valued_transfers(spark, data_dir, warehouse.root)
    assert_same_rows(run_refresh(), [("moved", FRIDAY), ("backfilled", FRIDAY)])


def test_end_to_end_refresh_writes_all_tables_and_is_idempotent(
    spark, data_dir, warehouse
):
    write_input_tables(data_dir, EDGE_CASE_TABLES)
    first_result = jobs.end_to_end_refresh(spark, data_dir, warehouse.root).collect()
    assert_same_rows(
        jobs.end_to_end_refresh(spark, data_dir, warehouse.root), first_result
    )
    side_tables = [tables.REJECTED_LINES, tables.SKIPPED_TOKENS]
    for table in [*tables.RAW_DATE_COLUMNS, *side_tables, tables.VALUED_FACT, *MARTS]:
        assert not warehouse.read(table).isEmpty(), table.name
    assert warehouse.read(tables.QUALITY_REPORT).count() == 40
