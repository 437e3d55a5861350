"""Tests for fact tables, marts and quality checks on a dataset small enough to verify by hand."""

from dataclasses import replace

import pytest

from crosstally import tables
from crosstally.functions.tokens import ZERO_ADDRESS
from crosstally.operators import marts, profiling, staging
from crosstally.operators.checks import Verdict
from crosstally.plans.modelling import jobs
from crosstally.plans.models import Models
from crosstally.plans.quality.jobs import quality_report
from crosstally.plans.quality.suite import QualityError
from crosstally.plans.reports.jobs import volume_by_sentiment
from tests.builders import (
    FRIDAY,
    LOOKUP_ROWS,
    NOON,
    SATURDAY,
    STABLE,
    UNLISTED,
    WRAPPED,
    make_df,
    append_input_file,
    write_input_tables,
    make_transfer,
)
from tests.comparing import assert_same_rows

EXAMPLE_INPUTS = {
    tables.RAW_TRANSFERS: [
        make_transfer("a", sendingAssetId=ZERO_ADDRESS, minAmount=2 * 10**18),
        make_transfer("a", evt_index=1),
        make_transfer(
            "b", bridge="raft", sendingAssetId=UNLISTED, minAmount=5 * 10**18
        ),
        make_transfer("c", integrator="other", minAmount="n/a"),
        make_transfer(
            "d", chain="south", sendingAssetId=ZERO_ADDRESS, minAmount=10**18
        ),
        make_transfer("e", NOON.replace(day=7), usd=50),
    ],
    tables.RAW_TOKEN_PRICES: [
        ("north", token, token, day, price)
        for token, price in {WRAPPED: 2000.0, STABLE: 1.0, UNLISTED: 4.0}.items()
        for day in (FRIDAY, SATURDAY)
    ],
    tables.RAW_EUR_RATES: [(FRIDAY, 1.25, 0.8)],
    tables.RAW_FEAR_GREED: [(FRIDAY, 30, "Fear")],
}


@pytest.fixture
def case_dir(data_dir):
    write_input_tables(data_dir, EXAMPLE_INPUTS)
    return data_dir


def test_warehouse_built_in_place_is_queryable_and_passes_quality_checks(
    spark, case_dir
):
    summary_df = jobs.build_warehouse(spark, case_dir, f"file:{case_dir}/")
    assert_same_rows(
        summary_df.filter("materialization = 'table'").select(summary_df.columns[3:]),
        [(6, 4170.0, 3296.0)] * 4,
    )
    assert_same_rows(
        spark.table("agg_daily_volume_by_chain"),
        [
            ("north", FRIDAY, 4120.0, 3296.0, 4, 3, 1, 4120 / 3, 1, 3, 30, "Fear"),
            ("south", FRIDAY, None, None, 1, 0, 1, None, 1, 0, 30, "Fear"),
            ("north", SATURDAY, 50.0, None, 1, 1, 0, 50.0, 0, 1, None, None),
        ],
    )
    assert_same_rows(
        spark.table("agg_daily_volume_by_bridge"),
        [
            ("ferry", FRIDAY, 4100.0, 3280.0, 4, 2, 2050.0, 2050.0, 30, "Fear"),
            ("raft", FRIDAY, 20.0, 16.0, 1, 1, 20.0, 20.0, 30, "Fear"),
            ("ferry", SATURDAY, 50.0, None, 1, 1, 50.0, 50.0, None, None),
        ],
    )
    assert_same_rows(
        spark.table("agg_daily_volume_by_integrator"),
        [
            ("app", FRIDAY, 4120.0, 3296.0, 4, 2, 2, 4120 / 3, 30, "Fear"),
            ("other", FRIDAY, None, None, 1, 1, 1, None, 30, "Fear"),
            ("app", SATURDAY, 50.0, None, 1, 1, 1, 50.0, None, None),
        ],
    )
    assert spark.sql("SELECT count_if(is_native_token) FROM stg_transfers").first() == (
        2,
    )
    token_decimals_df = Models.over(spark, case_dir).token_decimals
    assert_same_rows(token_decimals_df, LOOKUP_ROWS[tables.TOKEN_DECIMALS])

    report_df = quality_report(spark, case_dir, strict=True)
    assert Verdict.of(report_df) == Verdict(passes=39, warnings=1, errors=0)
    assert_same_rows(
        report_df.filter("failures > 0"),
        [("fct_transfers_enriched", "volume_usd", "not_null", 2, "WARN")],
    )


def test_strict_mode_writes_the_quality_report_before_raising(
    spark, case_dir, warehouse
):
    append_input_file(
        case_dir,
        tables.RAW_TRANSFERS,
        [make_transfer("f", chain="North", integrator=None)],
    )
    append_input_file(case_dir, tables.RAW_FEAR_GREED, [(FRIDAY, 31, "fear")])
    with pytest.raises(QualityError, match="35 PASS, 1 WARN, 4 ERROR"):
        quality_report(spark, case_dir, warehouse.root, strict=True)
    assert_same_rows(
        warehouse.read(tables.QUALITY_REPORT).filter("status = 'ERROR'").drop("status"),
        [
            ("stg_transfers", "source_chain", "accepted_values", 1),
            ("stg_fear_greed", "fear_greed_label", "accepted_values", 1),
            ("stg_fear_greed", "fear_greed_date", "unique", 1),
            ("agg_daily_volume_by_integrator", "integrator", "not_null", 1),
        ],
    )


def test_marts_are_sorted_by_date_then_volume(spark, case_dir):
    rows = jobs.daily_volume_by_chain(spark, case_dir).collect()
    assert [row[:2] for row in rows] == [
        ("north", FRIDAY),
        ("south", FRIDAY),
        ("north", SATURDAY),
    ]


def test_duplicates_fan_out_the_enriched_fact_but_not_the_valued_fact(spark, case_dir):
    append_input_file(
        case_dir, tables.RAW_TOKEN_PRICES, [("north", STABLE, STABLE, SATURDAY, 3.0)]
    )
    append_input_file(
        case_dir, tables.RAW_TRANSFERS, EXAMPLE_INPUTS[tables.RAW_TRANSFERS][-1:]
    )

    def get_weekend_volumes(job):
        return (
            job(spark, case_dir)
            .filter("tx_hash = 'e'")
            .select("volume_usd", "volume_eur")
        )

    assert_same_rows(
        get_weekend_volumes(jobs.build_transfer_fact), [(50.0, None), (150.0, None)] * 2
    )
    assert_same_rows(get_weekend_volumes(jobs.valued_transfers), [(100.0, 80.0)])


def test_reports_require_only_the_materialized_valued_fact(spark, case_dir, warehouse):
    jobs.valued_transfers(spark, case_dir, warehouse.root)
    by_bridge_df = volume_by_sentiment(spark, warehouse.root, by="bridge_name")
    assert_same_rows(
        by_bridge_df.select("fear_greed_label", "bridge_name", "total_volume_eur"),
        [("Fear", "ferry", 3280.0), ("Fear", "raft", 16.0), (None, "ferry", 40.0)],
    )


def test_deduplication_quarantines_null_key_rows_and_is_idempotent(
    spark, data_dir, warehouse
):
    latest_row = make_transfer("a", bridgedata=None, loaded_at=NOON.replace(day=9))
    null_key_rows = [make_transfer(None), make_transfer("b", evt_index=None)]
    append_input_file(
        data_dir,
        tables.RAW_TRANSFERS,
        [make_transfer("a"), latest_row, latest_row, *null_key_rows],
    )
    deduplicated_df = jobs.dedup_transfers(spark, data_dir, warehouse.root)
    assert_same_rows(
        warehouse.read(tables.KEYLESS_TRANSFERS), map(dict.values, null_key_rows)
    )
    warehouse.replace(tables.RAW_TRANSFERS, deduplicated_df)
    assert_same_rows(jobs.dedup_transfers(spark, warehouse.root), [latest_row.values()])


def test_staging_lowercases_only_join_key_addresses(spark):
    address_columns = "contract_address sendingAssetId receiver referrer evt_tx_from evt_tx_to".split()
    raw_df = make_df(
        spark,
        tables.RAW_TRANSFERS,
        [make_transfer("a", **dict.fromkeys(address_columns, "0xAB"))],
    )
    row = staging.unpack_transfers(raw_df).first()
    assert {row.contract_address, row.sending_asset_id_raw, row.receiver} == {"0xab"}
    assert {row.referrer, row.tx_from, row.tx_to} == {"0xAB"}


def test_unparseable_sentiment_score_is_staged_as_null(spark):
    string_score_table = replace(
        tables.RAW_FEAR_GREED,
        schema=tables.RAW_FEAR_GREED.schema.replace("bigint", "string"),
    )
    raw_df = make_df(
        spark, string_score_table, [(FRIDAY, "abc", "Fear"), (SATURDAY, None, "Fear")]
    )
    assert_same_rows(staging.stage_sentiment(raw_df), [(FRIDAY, None, "Fear")])


def test_bridge_median_is_exact_unless_approximation_is_requested(spark):
    rows = [
        {"bridge_name": None, "volume_usd": usd} for usd in (1.0, 2.0, 4.0, 10.0, None)
    ]
    fact_df = make_df(spark, tables.ENRICHED_FACT, rows)
    exact_row = marts.daily_volume_by_bridge(fact_df).first()
    assert (
        exact_row.median_volume_usd,
        exact_row.avg_volume_usd,
        exact_row.transfer_count,
    ) == (3, 4.25, 5)
    assert marts.daily_volume_by_bridge(
        fact_df, exact=False
    ).first().median_volume_usd in (2, 4)


def test_top_integrators_breaks_ties_by_name_ascending(spark):
    names = ["z", "z", None, "b", "a"]
    raw_df = make_df(
        spark,
        tables.RAW_TRANSFERS,
        [make_transfer("a", integrator=name) for name in names],
    )
    assert profiling.top_integrators(raw_df, 3).collect() == [
        ("z", 2),
        ("a", 1),
        ("b", 1),
    ]
