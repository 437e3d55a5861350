"""Tests for atomic publishing of warehouse releases."""

import re
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import col, raise_error

from crosstally import tables
from crosstally.operators import valuation
from crosstally.plans.modelling.builds import MARTS
from crosstally.plans.models import Models
from crosstally.plans.refresh import jobs, publishing
from crosstally.sources.releases import ReleaseStore
from crosstally.sources.warehouse import TableWriteError, clustered
from tests.builders import (
    FRIDAY,
    SATURDAY,
    STABLE,
    address,
    append_input_file,
    write_input_tables,
    make_transfer,
)
from tests.comparing import assert_same_rows, get_physical_plan


def make_marts_with_transfer_count(count_expr):
    build_mart = MARTS[tables.INTEGRATOR_MART]
    return MARTS | {
        tables.INTEGRATOR_MART: lambda fact_df: build_mart(fact_df).withColumn(
            "transfer_count", count_expr
        )
    }


def test_readers_see_last_successful_release(spark, data_dir, warehouse):
    write_input_tables(
        data_dir,
        {
            tables.RAW_TRANSFERS: [make_transfer("a")],
            tables.RAW_TOKEN_PRICES: [("north", STABLE, STABLE, FRIDAY, 1.0)],
            tables.RAW_EUR_RATES: [(FRIDAY, 2.0, 0.5)],
        },
    )
    releases = ReleaseStore(warehouse)
    first_summary = jobs.publish_warehouse_release(
        spark, data_dir, warehouse.root
    ).collect()
    first_release_df = releases.tables(releases.latest()).read(tables.ENRICHED_FACT)
    assert (
        len(first_summary) == 8
        and (tables.ENRICHED_FACT.name, 1, 1, 50.0) in first_summary
    )

    append_input_file(data_dir, tables.RAW_TRANSFERS, [make_transfer("b", usd=20)])
    faults = {
        TableWriteError: raise_error("made-up failure").cast("bigint"),
        publishing.ReconciliationError: col("transfer_count") + 1,
    }
    for error_type, count_expr in faults.items():
        with pytest.raises(error_type):
            publishing.publish(
                Models.over(spark, data_dir),
                releases,
                make_marts_with_transfer_count(count_expr),
            )
        assert publishing.summarize_current_release(releases).collect() == first_summary

    latest_summary = jobs.publish_warehouse_release(
        spark, data_dir, warehouse.root
    ).collect()
    assert (tables.RAW_TRANSFERS.name, 4, 2, None) in latest_summary
    assert all((mart.name, 4, 1, 60.0) in latest_summary for mart in MARTS)
    assert first_release_df.count() == 1


def test_release_uses_zstd_and_avoids_extra_shuffles_on_write(
    spark, data_dir, warehouse, configure
):
    write_input_tables(data_dir, {tables.RAW_TRANSFERS: [make_transfer("a")]})
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plans = {}

    def capture_plan(table, df):
        plans[table.name] = get_physical_plan(clustered(table, df))
        return clustered(table, df)

    with mock.patch("crosstally.sources.warehouse.clustered", capture_plan):
        publishing.publish(Models.over(spark, data_dir), ReleaseStore(warehouse))
    assert "Exchange" not in plans[tables.RAW_TRANSFERS.name]
    assert "REBALANCE" not in plans[tables.ENRICHED_FACT.name]
    assert re.search(
        r"BroadcastHashJoin .*asset_id.*block_date", plans[tables.ENRICHED_FACT.name]
    )
    assert {file.suffixes[0] for file in Path(warehouse.root).rglob("part-*")} == {
        ".zstd"
    }


@pytest.mark.parametrize("tokens, prices", [(1, 9), (2, 9), (2, 1)])
def test_bulk_enrichment_joins_all_prices_for_popular_and_rare_tokens(
    spark, data_dir, monkeypatch, tokens, prices
):
    rare_token = address(7_001)
    unpriced_token = address(7_002)
    sent_tokens = [STABLE] * 3 + [None] * 2 + [rare_token, unpriced_token]
    transfers = [make_transfer("a", sendingAssetId=token) for token in sent_tokens]
    transfers += [
        make_transfer("b", chain=None),
        make_transfer("c", evt_block_date=SATURDAY),
    ]
    quotes = [
        ("north", token, token, FRIDAY, usd)
        for token in (STABLE, rare_token)
        for usd in (1.0, 2.0)
    ]
    write_input_tables(
        data_dir, {tables.RAW_TRANSFERS: transfers, tables.RAW_TOKEN_PRICES: quotes}
    )
    monkeypatch.setattr(valuation, "POPULAR_TOKENS", tokens)
    monkeypatch.setattr(valuation, "MAX_BROADCAST_PRICES", prices)
    models = Models.over(spark, data_dir)
    fact_rows = models.enriched_in_bulk().collect()
    assert len(fact_rows) == 13
    assert_same_rows(fact_rows, models.enriched())


def test_latest_returns_highest_numbered_published_release(warehouse):
    releases = ReleaseStore(warehouse)
    assert [releases.start() for _ in range(11)] == list(range(1, 12))
    with pytest.raises(FileNotFoundError):
        releases.latest()
    releases.publish(9)
    releases.publish(10)
    assert releases.latest() == 10
