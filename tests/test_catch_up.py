"""Tests that scheduled catch-up runs detect changed inputs and recover from interruptions."""

from datetime import timedelta
from pathlib import Path

import pytest

from crosstally import tables
from crosstally.plans.refresh import catch_up, jobs
from tests.builders import (
    FRIDAY,
    NOON,
    SATURDAY,
    STABLE,
    append_input_file,
    write_input_tables,
    make_transfer,
)
from tests.faults import crash_while_replacing

NEXT_NOON = NOON + timedelta(days=1)


@pytest.fixture
def run(spark, data_dir, warehouse):
    """Run an initial load without Saturday prices and return a function that reruns the job.

    The function returns (new rows, days rebuilt, fact rows, EUR volume).
    """
    write_input_tables(
        data_dir,
        {
            tables.RAW_TRANSFERS: [
                make_transfer("a"),
                make_transfer("b", NEXT_NOON, usd=20),
                make_transfer("undated", evt_block_date=None),
            ],
            tables.RAW_TOKEN_PRICES: [("north", STABLE, STABLE, FRIDAY, 1.0)],
            tables.RAW_EUR_RATES: [(FRIDAY, 2.0, 0.5), (SATURDAY, 2.0, 0.5)],
        },
    )

    def run_catch_up() -> tuple:
        latest_run = max(
            jobs.scheduled_catch_up(spark, data_dir, warehouse.root).collect()
        )
        totals = warehouse.read(tables.ENRICHED_FACT).selectExpr(
            "count(*)", "sum(volume_eur)"
        )
        assert latest_run[4:] == totals.first()
        return latest_run[2:]

    assert run_catch_up() == (3, 3, 3, 50.0)
    return run_catch_up


def list_partition_files(warehouse, day="*") -> set[Path]:
    return set(Path(warehouse.root).glob(f"*.parquet/block_date={day}/*.parquet"))


def test_rebuilds_only_partitions_with_new_data(run, data_dir, warehouse):
    all_files = list_partition_files(warehouse)
    friday_files = list_partition_files(warehouse, FRIDAY)
    assert run() == (0, 0, 3, 50.0)
    assert list_partition_files(warehouse) == all_files

    late_prices = [("north", STABLE, STABLE, day, 1.0) for day in (SATURDAY, None)]
    append_input_file(data_dir, tables.RAW_TOKEN_PRICES, late_prices)
    append_input_file(
        data_dir, tables.RAW_FEAR_GREED, [(FRIDAY - timedelta(days=1), 30, "Fear")]
    )
    assert run() == (0, 1, 3, 60.0)
    assert (
        len(friday_files) == 4
        and list_partition_files(warehouse, FRIDAY) == friday_files
    )
    progress = catch_up.read_progress(warehouse)
    watermarks = [progress[table].mark for table in tables.RAW_DATE_COLUMNS]
    assert watermarks == [
        "2026-02-07 13:00:00",
        "2026-02-07",
        "2026-02-07",
        "2026-02-05",
    ]


def test_recovers_from_crash_and_detects_changes_behind_watermarks(
    run, data_dir, warehouse
):
    append_input_file(data_dir, tables.RAW_TRANSFERS, [make_transfer("behind", usd=2)])
    progress_before = catch_up.read_progress(warehouse)
    with crash_while_replacing(tables.BRIDGE_MART):
        run()
    assert catch_up.read_progress(warehouse) == progress_before
    assert run() == (1, 1, 4, 51.0)
    assert warehouse.read(tables.BRIDGE_MART).selectExpr(
        "sum(transfer_count)"
    ).first() == (4,)

    # A duplicate token entry fans out the join, doubling its priced rows in the enriched fact.
    append_input_file(data_dir, tables.TOKEN_DECIMALS, [(STABLE, "USD", 6, None)])
    assert run() == (0, 3, 6, 102.0)
    assert warehouse.read(tables.CATCH_UP_LOG).count() == 3
