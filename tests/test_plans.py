"""Tests for physical plan properties that affect performance on a cluster."""

import re
from unittest import mock

import pytest
from pyspark.sql.functions import col

from crosstally import tables
from crosstally.catalog import get_all_jobs
from crosstally.operators import market_share, marts, versions
from crosstally.plans.models import Models
from crosstally.sources import exports
from crosstally.sources.warehouse import date_filter
from tests.builders import (
    FRIDAY,
    SATURDAY,
    address,
    make_df,
    append_input_file,
    write_input_tables,
    make_transfer,
)
from tests.comparing import get_physical_plan


@pytest.fixture
def models(spark, sample_dir, configure):
    configure(
        {
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.debug.maxToStringFields": "99",
        }
    )
    return Models.over(spark, sample_dir)


def test_staging_view_prunes_unused_payload_and_pushes_down_date_filter(models):
    plan = get_physical_plan(
        models.stg_transfers.filter(col("block_date") == FRIDAY).select("tx_hash")
    )
    assert "bridgedata" not in plan
    assert "EqualTo(evt_block_date,2026-02-06)" in plan


def test_payloads_and_export_lines_are_parsed_once(models):
    filtered_df = models.valued().filter("volume_usd > 0 AND bridge_name IS NOT NULL")
    assert get_physical_plan(filtered_df).count("from_json") == 1
    assert get_physical_plan(models.enriched()).count("from_json") == 1
    parsed_df = exports.parse_export_lines(models.read(tables.TRANSFER_CSV_LINES))
    assert get_physical_plan(parsed_df.filter("reason IS NULL")).count("from_csv") == 1


def test_events_are_partially_deduplicated_before_shuffle(models):
    plan = get_physical_plan(versions.get_latest_events(models.raw_transfers))
    assert plan.count("Exchange") == 1
    assert plan.index("Exchange") < plan.index("partial_max")
    for df in (models.events, models.transfers):
        assert re.search(
            r"Exchange hashpart.*\n.*WindowGroupLimit .* Partial", get_physical_plan(df)
        )


def test_reports_do_not_shuffle_payload_column(models, capsys):
    with mock.patch.object(market_share, "snapshot", lambda df: df):
        shares_df = market_share.volume_share(models.valued())
    for report_df in (
        shares_df,
        models.events.groupBy("chain", "evt_block_date").count(),
    ):
        report_df.explain("formatted")
        plan = capsys.readouterr().out
        shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", plan)
        assert "bridgedata" in plan and shuffle_inputs
        assert not any("bridgedata" in columns for columns in shuffle_inputs)


def test_precedence_includes_full_row_only_for_conflicting_versions(spark):
    rows = [
        make_transfer("repeated"),
        make_transfer("repeated"),
        make_transfer("later"),
    ]
    rows += [make_transfer("later", usd=1, loaded_at=None)]
    rows += [
        make_transfer("tied", evt_tx_from=a, evt_tx_to=b)
        for a, b in [(None, "a"), ("a", None)]
    ]
    ranked_df = versions.with_precedence(make_df(spark, tables.RAW_TRANSFERS, rows))
    assert {row.evt_tx_hash for row in ranked_df.collect() if row.precedence.row} == {
        "tied"
    }
    latest_rows = versions.newest(ranked_df, tables.EVENT_KEY).collect()
    assert {tuple(row) for row in latest_rows} == {
        tuple(rows[i].values()) for i in (0, 2, 5)
    }


def test_only_fixed_size_bitmap_is_broadcast_unconditionally(models, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert "Broadcast" not in get_physical_plan(models.enriched())
    plan = get_physical_plan(models.valued(eur=True, sentiment=True))
    assert re.findall(r"BroadcastHashJoin \[(\w+)", plan) == ["word"]


def test_wallet_and_monthly_reports_do_not_expand_transfer_rows(spark, sample_dir):
    assert "Expand" not in get_physical_plan(
        get_all_jobs()["wallet_summary"](spark, sample_dir)
    )
    plan = get_physical_plan(get_all_jobs()["monthly_volume_report"](spark, sample_dir))
    assert "sender#" not in re.search("Expand .*", plan)[0]


def test_fact_tables_use_skew_join_when_prices_are_too_large_to_broadcast(
    spark, data_dir, configure
):
    tokens = [address(i) for i in range(3_000)]
    write_input_tables(
        data_dir,
        {tables.RAW_TOKEN_PRICES: [("north", t, t, FRIDAY, 1.0) for t in tokens]},
    )
    for file_index in range(4):
        skewed_rows = [make_transfer(f"{file_index}-{i}", usd=i) for i in range(2_000)]
        append_input_file(data_dir, tables.RAW_TRANSFERS, skewed_rows)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "5k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "5k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "5k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )
    models = Models.over(spark, data_dir)
    for fact_df in (models.enriched(), models.valued(eur=True, sentiment=True)):
        mart_df = marts.daily_volume_by_chain(fact_df)
        assert [row.transfer_count for row in mart_df.collect()] == [8_000]
        assert re.search(
            r"skew=true\) \[xxhash64\(source_chain", get_physical_plan(mart_df)
        )


def test_largest_transfers_applies_group_limit_before_shuffle(spark, sample_dir):
    plan = get_physical_plan(get_all_jobs()["largest_transfers"](spark, sample_dir))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_date_filter_prunes_fact_table_partitions(spark, warehouse):
    rows = [{"block_date": day} for day in (FRIDAY, SATURDAY, None)]
    warehouse.replace(tables.VALUED_FACT, make_df(spark, tables.VALUED_FACT, rows))
    filtered_df = warehouse.read(tables.VALUED_FACT).filter(
        date_filter("block_date", [FRIDAY, None])
    )
    assert re.search(
        r"PartitionFilters: \[\(*block_date", get_physical_plan(filtered_df)
    )
    assert {row.block_date for row in filtered_df.collect()} == {FRIDAY, None}
