"""Check that streaming results are independent of arrival order, batch boundaries and crashes."""

import random
from datetime import timedelta
from itertools import product
from pathlib import Path

import pytest

from crosstally import tables
from crosstally.sql_twins import twin
from crosstally.streaming import batches, jobs
from tests.awkward_inputs import EDGE_CASE_TABLES
from tests.builders import (
    FRIDAY,
    HEADER,
    NOON,
    STABLE,
    csv_line,
    make_df,
    append_input_file,
    write_input_tables,
    make_transfer,
)
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.faults import crash_while_replacing

MINUTE = timedelta(minutes=1)
DAY = timedelta(days=1)


def write_partial_inputs(data_dir, source):
    """Write the edge-case tables with only a random half of the `source` rows; return the rest."""
    shuffled_rows = random.Random(12).sample(
        EDGE_CASE_TABLES[source], len(EDGE_CASE_TABLES[source])
    )
    write_input_tables(data_dir, EDGE_CASE_TABLES | {source: shuffled_rows[::2]})
    return shuffled_rows[1::2]


@pytest.mark.parametrize(
    ("job", "source", "victim"),
    [
        (
            jobs.stream_transfer_exports,
            tables.TRANSFER_CSV_LINES,
            tables.STREAMED_EVENTS,
        ),
        (
            jobs.stream_daily_chain_volume,
            tables.RAW_TRANSFERS,
            tables.LIVE_CHAIN_VOLUME,
        ),
        (
            jobs.stream_hourly_bridge_activity,
            tables.RAW_TRANSFERS,
            tables.HOURLY_BRIDGE_ACTIVITY,
        ),
        (jobs.stream_latest_prices, tables.PRICE_RESPONSES, tables.LATEST_PRICES),
        (jobs.stream_wallet_sessions, tables.RAW_TRANSFERS, tables.WALLET_SESSIONS),
    ],
    ids=lambda value: getattr(value, "name", None),
)
def test_stream_resumes_after_crash(spark, data_dir, warehouse, job, source, victim):
    remaining_rows = write_partial_inputs(data_dir, source)
    job(spark, data_dir, warehouse.root)
    append_input_file(data_dir, source, remaining_rows)
    append_input_file(data_dir, source, [])
    with crash_while_replacing(victim):
        job(spark, data_dir, warehouse.root, files_per_batch=1)
    result_df = job(spark, data_dir, warehouse.root, files_per_batch=1)
    assert_matches_sql(result_df, twin(job.__name__), data_dir)


def test_fact_stream_processes_each_file_once_and_writes_all_columns(
    spark, data_dir, warehouse
):
    remaining_rows = write_partial_inputs(data_dir, tables.RAW_TRANSFERS)
    jobs.stream_transfer_fact(spark, data_dir, warehouse.root)
    append_input_file(data_dir, tables.RAW_TRANSFERS, remaining_rows)
    for _ in range(2):
        jobs.stream_transfer_fact(spark, data_dir, warehouse.root)
    assert_matches_sql(
        warehouse.read(tables.STREAMED_FACT), twin("build_transfer_fact"), data_dir
    )


def test_corrections_retract_outlier_amount_and_remove_empty_date(
    spark, data_dir, warehouse
):
    initial_rows = [
        make_transfer("steady", usd=3),
        make_transfer("typo", usd=10**60),
        make_transfer("moved", NOON - DAY),
    ]
    prices = [("north", STABLE, STABLE, FRIDAY, 1.0)]
    write_input_tables(
        data_dir, {tables.RAW_TRANSFERS: initial_rows, tables.RAW_TOKEN_PRICES: prices}
    )
    jobs.stream_daily_chain_volume(spark, data_dir, warehouse.root)
    corrections = [
        make_transfer(tx_hash, usd=1, loaded_at=NOON + DAY)
        for tx_hash in ("typo", "moved")
    ]
    append_input_file(data_dir, tables.RAW_TRANSFERS, corrections)
    mart_df = jobs.stream_daily_chain_volume(spark, data_dir, warehouse.root)
    assert_same_rows(mart_df, [("north", FRIDAY, 3, 3, 5.0, None)])


def test_stream_handles_out_of_order_event_versions(spark, data_dir, warehouse):
    event_versions = {
        "old": {"at": NOON - DAY, "loaded_at": NOON},
        "new": {"usd": 7, "loaded_at": NOON + DAY},
        "lesser tie": {"usd": 5, "loaded_at": NOON + DAY},
    }
    arrival_orders = list(product(event_versions, repeat=3))
    write_input_tables(
        data_dir, {tables.RAW_TOKEN_PRICES: [("north", STABLE, STABLE, FRIDAY, 1.0)]}
    )
    for batch_index in range(3):
        rows = [
            make_transfer(str(order), **event_versions[order[batch_index]])
            for order in arrival_orders
        ]
        append_input_file(data_dir, tables.RAW_TRANSFERS, rows)
    mart_df = jobs.stream_daily_chain_volume(
        spark, data_dir, warehouse.root, files_per_batch=1
    )
    assert_matches_sql(mart_df, twin("stream_daily_chain_volume"), data_dir)


def test_late_action_merges_sessions_across_midnight_idempotently(spark, warehouse):
    midnight = NOON.replace(hour=0)

    def process_batch_twice(batch_id, *minute_offsets):
        rows = [
            make_transfer(str(offset), midnight + offset * MINUTE)
            for offset in minute_offsets
        ]
        batch_df = make_df(spark, tables.RAW_TRANSFERS, rows)
        for _ in range(2):
            batches.extend_wallet_sessions(warehouse, 30 * MINUTE, batch_df, batch_id)
        return [
            ((row.session_start - midnight) // MINUTE, row.action_count)
            for row in warehouse.read(tables.WALLET_SESSIONS).collect()
        ]

    assert_same_rows(process_batch_twice(0, -20, 40, 71), [(-20, 1), (40, 1), (71, 1)])
    assert_same_rows(process_batch_twice(1, 10, 40), [(-20, 3), (71, 1)])


def test_late_rows_are_routed_to_late_transfers_table(spark, data_dir, warehouse):
    delays = {"on time": DAY, "late": DAY + MINUTE}
    rows = [
        make_transfer(tx_hash, loaded_at=NOON + delay)
        for tx_hash, delay in delays.items()
    ]
    append_input_file(data_dir, tables.RAW_TRANSFERS, rows)
    hourly_df = jobs.stream_hourly_bridge_activity(spark, data_dir, warehouse.root)
    assert_same_rows(hourly_df, [("ferry", NOON, 1, NOON)])
    assert_same_rows(warehouse.read(tables.LATE_TRANSFERS), [rows[1].values()])


def test_export_files_are_ingested_incrementally(spark, data_dir, warehouse):
    for name in ("first", "second"):
        # The last line is deliberately truncated.
        lines = [
            HEADER,
            csv_line(make_transfer(name)),
            csv_line(make_transfer("both")),
            '"cut off',
        ]
        (Path(data_dir) / f"{name}.csv").write_text("\n".join(lines))
        events_df = jobs.stream_transfer_exports(
            spark, data_dir, warehouse.root, exports_dir=data_dir
        )
    assert_same_rows(
        events_df.select("evt_tx_hash"), [("first",), ("second",), ("both",)]
    )
    assert_same_rows(
        warehouse.read(tables.STREAM_REJECTED_LINES).select("file_name", "reason"),
        [("first.csv", "broken quoting"), ("second.csv", "broken quoting")],
    )
