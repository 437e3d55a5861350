"""Check jobs against results calculated by hand from their definitions, independently of their SQL.

The synthetic week has five events and one row with a null key. Event a is duplicated and ties with
b, event d has no price for its date, and event e has a null sender. The FX rate is 0.5 EUR per USD.
"""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta

import pytest

from crosstally import tables
from crosstally.catalog import get_all_jobs
from crosstally.functions.tokens import ZERO_ADDRESS
from tests.builders import (
    FRIDAY,
    HEADER,
    NOON,
    SATURDAY,
    STABLE,
    UNLISTED,
    WRAPPED,
    address,
    csv_line,
    write_input_tables,
    make_landed_lines,
    make_price_response,
    response,
    make_transfer,
)
from tests.comparing import assert_same_rows

HOUR, DAY = timedelta(hours=1), timedelta(days=1)
SUNDAY, MONDAY, FIRST_MONDAY, FEBRUARY = (date(2026, 2, day) for day in (8, 9, 2, 1))
ANN = address(100)
BOB = address(101)
EVE = address(102)


def prices(chain, prices_by_day, token=STABLE):
    return [(chain, token, token, day, price) for day, price in prices_by_day.items()]


WEEK_INPUTS = {
    tables.RAW_TRANSFERS: [
        make_transfer("a", usd=300, hasSourceSwaps=True),
        make_transfer("a", usd=300, hasSourceSwaps=True, loaded_at=NOON + DAY),
        make_transfer("b", usd=300, bridge="raft", evt_tx_from=BOB),
        make_transfer(
            "c", NOON + HOUR, 1000, chain="south", destinationChainId=1, integrator=None
        ),
        make_transfer(
            "d",
            NOON + DAY,
            5,
            bridge="raft",
            evt_tx_from=BOB.upper(),
            destinationChainId=99,
        )
        | {"loaded_at": NOON + 3 * DAY},
        make_transfer(
            "e",
            NOON + 3 * DAY,
            10,
            bridge="raft",
            evt_tx_from=None,
            transactionId="id-b",
        ),
        make_transfer(None, NOON + 3 * DAY, 400),
    ],
    tables.RAW_TOKEN_PRICES: prices("north", {FRIDAY: 1, MONDAY: 1})
    + prices("south", {FRIDAY: 1}),
    tables.RAW_EUR_RATES: [(FRIDAY, 2.0, 0.5)],
    tables.RAW_FEAR_GREED: [(FRIDAY, 30, "Fear"), (MONDAY, 70, "Greed")],
    tables.PRICE_RESPONSES: [
        make_price_response(1, [(NOON, 9.0), (NOON + HOUR, 3.0)]),
        make_price_response(
            2, [(NOON, 1.0), (NOON + DAY, 4.0), (NOON + DAY + HOUR, 0)]
        ),
        make_price_response(3, [(NOON, 7.0)], status=429),
    ],
    tables.TRANSFER_CSV_LINES: make_landed_lines(
        HEADER, csv_line(make_transfer("a")), "a,b", "c,d"
    ),
    tables.FX_RESPONSES: [
        response(1, "TIME_PERIOD,OBS_VALUE\n2026-02-06,1.25\n2026-02-07,")
    ],
}


def back(tx_hash, hours, usd, **overrides):
    event_time = NOON + hours * HOUR
    return make_transfer(
        tx_hash, event_time, usd, chain="south", destinationChainId=1, **overrides
    )


# Ann sends 1 USD outbound and 1,000,000 back. Bob sends 100 and 5 outbound, then 99 back twice.
BOB_WALLET_FIELDS = {"evt_tx_from": BOB, "receiver": BOB}
ROUND_TRIP_INPUTS = {
    tables.RAW_TRANSFERS: [
        make_transfer("coin", usd=1),
        back("million", 1, 1_000_000),
        make_transfer("out", usd=100, **BOB_WALLET_FIELDS),
        make_transfer("tip", NOON + HOUR, 5, **BOB_WALLET_FIELDS),
        back("back", 2, 99, **BOB_WALLET_FIELDS),
        back("again", 3, 99, **BOB_WALLET_FIELDS),
        make_transfer("gift", NOON + 9 * DAY, receiver=EVE),
    ],
    tables.RAW_TOKEN_PRICES: prices("north", {FRIDAY: 1})
    + prices("south", {FRIDAY: 1}),
}

ANOMALY_INPUTS = {
    tables.RAW_TRANSFERS: [
        make_transfer("a", usd=1),
        make_transfer("b", NOON + DAY, 1, integrator="app\t"),
        make_transfer("c", NOON + 2 * DAY, 10, integrator="\xa0APP"),
        make_transfer(
            "d", chain="east", sendingAssetId=UNLISTED, evt_block_date=SATURDAY
        ),
        make_transfer(
            "e", chain="west", sendingAssetId=ZERO_ADDRESS, minAmount="9" * 78
        ),
        make_transfer(
            "f", NOON + 9 * DAY, sendingAssetId=ZERO_ADDRESS, minAmount="n/a"
        ),
    ],
    tables.RAW_TOKEN_PRICES: prices(
        "north", {FRIDAY: 1, SATURDAY: 10, SUNDAY: 2.8, MONDAY: 0}
    )
    + prices("east", {SATURDAY: 1}, UNLISTED) * 2,
    tables.RAW_EUR_RATES: [
        (date(2023, 12, 31), 4.0, 0.25),
        (date(2025, 1, 2), 2.0, 0.5),
    ],
    tables.RAW_FEAR_GREED: [
        (FRIDAY, 10, "Fear"),
        (SATURDAY, 20, "Fear"),
        (SUNDAY, 30, "fear"),
    ],
}

PAYLOAD_INPUTS = {
    tables.RAW_TRANSFERS: [
        make_transfer("a", bridgedata='{"k": "1"}'),
        make_transfer("b", NOON + DAY, bridgedata='{"k": "x", "n": null}'),
        make_transfer("c", bridgedata='{"k": 1}'),
        make_transfer("d", bridgedata='{"k": 1}],"k":[1'),
    ]
}

INPUTS = {
    "week": WEEK_INPUTS,
    "round_trips": ROUND_TRIP_INPUTS,
    "oddities": ANOMALY_INPUTS,
    "payloads": PAYLOAD_INPUTS,
}

JOB_OPTIONS = {
    "largest_transfers": {"k": 1},
    "chain_activity_anomalies": {"baseline_days": 2, "tolerance": 1},
    "sentiment_volume_correlation": {"max_lag_days": 1},
    "forward_fill_eur_rates": {"end": date(2025, 1, 3)},
    "source_freshness": {"as_of": NOON + 4 * DAY},
}

EXPECTED = {}

EXPECTED["week"] = {
    "chain_flows": [
        ("north", 2, 1, "south", 3, 3, 610.0, 305.0),
        ("south", 1, 2, "north", 1, 1, 1000.0, 500.0),
        ("north", 99, 1, None, 1, 0, None, None),
    ],
    "chain_net_flows": [
        ("north", FRIDAY, 500.0, 300.0, 200.0, 200.0),
        ("south", FRIDAY, 300.0, 500.0, -200.0, -200.0),
        ("north", MONDAY, 0.0, 5.0, -5.0, 195.0),
        ("south", MONDAY, 5.0, 0.0, 5.0, -195.0),
    ],
    "volume_share": [
        ("chain", "north", FRIDAY, 2, 600.0, 0.375),
        ("chain", "south", FRIDAY, 1, 1000.0, 0.625),
        ("bridge", "ferry", FRIDAY, 2, 1300.0, 0.8125),
        ("bridge", "raft", FRIDAY, 1, 300.0, 0.1875),
        ("integrator", "app", FRIDAY, 2, 600.0, 0.375),
        ("integrator", None, FRIDAY, 1, 1000.0, 0.625),
        *(
            (*dimension_member, *daily_metrics)
            for dimension_member in [
                ("chain", "north"),
                ("bridge", "raft"),
                ("integrator", "app"),
            ]
            for daily_metrics in [(SATURDAY, 1, None, None), (MONDAY, 1, 10.0, 1.0)]
        ),
    ],
    "bridge_share_shift": [
        ("ferry", FIRST_MONDAY, 1300.0, 13 / 16, None, None, 1, 178 / 256),
        ("raft", FIRST_MONDAY, 300.0, 3 / 16, None, None, 2, 178 / 256),
        ("raft", MONDAY, 10.0, 1.0, 3 / 16, 13 / 16, 1, 1.0),
    ],
    "bridge_size_bands": [
        ("ferry", "retail", 1, 300.0, 1 / 2, 3 / 13),
        ("ferry", "large", 1, 1000.0, 1 / 2, 10 / 13),
        ("raft", "retail", 2, 310.0, 2 / 3, 1.0),
        ("raft", "unpriced", 1, None, 1 / 3, None),
    ],
    "monthly_volume_report": [
        (FEBRUARY, "chain_bridge", "north", "ferry", 1, 1, 300.0, 150.0),
        (FEBRUARY, "chain_bridge", "north", "raft", 3, 1, 310.0, 155.0),
        (FEBRUARY, "chain_bridge", "south", "ferry", 1, 1, 1000.0, 500.0),
        (FEBRUARY, "chain", "north", None, 4, 2, 610.0, 305.0),
        (FEBRUARY, "chain", "south", None, 1, 1, 1000.0, 500.0),
        (FEBRUARY, "bridge", None, "ferry", 2, 1, 1300.0, 650.0),
        (FEBRUARY, "bridge", None, "raft", 3, 1, 310.0, 155.0),
        (FEBRUARY, "total", None, None, 5, 2, 1610.0, 805.0),
    ],
    "integrator_scorecard": [
        ("app", FEBRUARY, 4, 1, 0, 305.0, 305 / 805, 2, 2),
        (None, FEBRUARY, 1, 0, 0, 500.0, 500 / 805, 1, 0),
    ],
    "largest_transfers": [
        ("north", FRIDAY, 1, "a", 0, ANN, "ferry", STABLE, 300.0, 0.5),
        ("south", FRIDAY, 1, "c", 0, ANN, "ferry", STABLE, 1000.0, 1.0),
        ("north", MONDAY, 1, "e", 0, None, "raft", STABLE, 10.0, 1.0),
    ],
    "chain_volume_trend": [
        ("north", FRIDAY, 2, 300.0, 300.0, 0.0, None, 300.0),
        ("north", SATURDAY, 1, 0.0, 300.0, 0.0, None, 300.0),
        ("north", SUNDAY, 0, 0.0, 300.0, 0.0, None, 300.0),
        ("north", MONDAY, 1, 5.0, 305.0, 0.0, None, 305.0),
        ("south", FRIDAY, 1, 500.0, 500.0, 0.0, None, 500.0),
        *(
            ("south", day, 0, 0.0, 500.0, 0.0, None, 500.0)
            for day in (SATURDAY, SUNDAY, MONDAY)
        ),
    ],
    "chain_activity_anomalies": [
        ("north", SUNDAY, 0, 1.5, 0.5, "drop"),
        ("north", MONDAY, 1, 0.5, 0.5, "normal"),
        ("south", SUNDAY, 0, 0.5, 0.5, "normal"),
        ("south", MONDAY, 0, 0.0, 0.0, "normal"),
    ],
    "bridge_preference_by_sentiment": [
        ("Fear", "ferry", 2, 1300.0, 2 / 3, 4 / 3, 1),
        ("Fear", "raft", 1, 300.0, 1 / 3, 2 / 3, 2),
        ("Greed", "raft", 1, 10.0, 1.0, 2.0, 1),
    ],
    "wallet_summary": [
        (ANN, 2, 2, NOON, NOON + HOUR, 1, 2, 1300.0, "ferry"),
        (BOB, 2, 2, NOON, NOON + DAY, 2, 1, 300.0, "raft"),
    ],
    "wallet_retention": [(FIRST_MONDAY, 0, 2, 2, 1.0), (FIRST_MONDAY, 1, 1, 2, 0.5)],
    "restate_volumes": [
        ("north", FRIDAY, 2, 2, 0, 600.0, 1200.0),
        ("north", SATURDAY, 1, 1, 1, None, 20.0),
    ],
    "carry_forward_valuation": [
        ("a", 0, FRIDAY, FRIDAY, 0, 1.0, 300.0),
        ("b", 0, FRIDAY, FRIDAY, 0, 1.0, 300.0),
        ("c", 0, FRIDAY, FRIDAY, 0, 1.0, 1000.0),
        ("d", 0, SATURDAY, FRIDAY, 1, 1.0, 5.0),
        ("e", 0, MONDAY, MONDAY, 0, 1.0, 10.0),
    ],
    "intraday_valuation": [
        ("a", 0, NOON, NOON, 1.0, 300.0, 300.0, 1.0),
        ("b", 0, NOON, NOON, 1.0, 300.0, 300.0, 1.0),
        ("c", 0, NOON + HOUR, None, None, None, 1000.0, None),
        ("d", 0, NOON + DAY, NOON + DAY, 4.0, 20.0, None, None),
        ("e", 0, NOON + 3 * DAY, None, None, None, 10.0, None),
    ],
    "price_ticks": [
        ("north", STABLE, NOON, 1.0),
        ("north", STABLE, NOON + HOUR, 3.0),
        ("north", STABLE, NOON + DAY, 4.0),
    ],
    "daily_price_candles": [
        ("north", STABLE, FRIDAY, 1.0, 3.0, 1.0, 3.0, 2, None),
        ("north", STABLE, SATURDAY, 4.0, 4.0, 4.0, 4.0, 1, 3.0),
    ],
    "token_metadata": [
        ("north", STABLE, "USD", 6, False, False, FRIDAY, MONDAY),
        ("south", STABLE, "USD", 6, False, False, FRIDAY, FRIDAY),
    ],
    "unpriced_rate": [
        (FRIDAY, 4, 0, 0, 0.0, 0.0),
        (SATURDAY, 1, 1, 1, 1.0, 1.0),
        (MONDAY, 2, 0, 2, 0.0, 1.0),
    ],
    "unpriced_causes": [("north", STABLE, "no price that day", 1, SATURDAY, SATURDAY)],
    "fact_inflation_audit": [
        ("north", FRIDAY, 3, 2, 1, 900.0, 600.0, 1.5),
        ("south", FRIDAY, 1, 1, 0, 1000.0, 1000.0, 1.0),
        ("north", SATURDAY, 1, 1, 0, None, None, None),
        ("north", MONDAY, 2, 1, 1, 410.0, 10.0, 41.0),
    ],
    "late_arrival_profile": [
        ("north", 0, 3, 1, 0.75),
        ("north", 2, 1, 0, 1.0),
        ("south", 0, 1, 0, 1.0),
    ],
    "transfers_per_chain": [("north", 6), ("south", 1)],
    "bridge_frequency": [("ferry", 4), ("raft", 3)],
    "raw_load_audit": [
        ("raw_transfers", 7, FRIDAY, MONDAY, 3),
        ("raw_token_prices", 3, FRIDAY, MONDAY, 2),
        ("raw_eur_rates", 1, FRIDAY, FRIDAY, 1),
        ("raw_fear_greed", 2, FRIDAY, MONDAY, 2),
    ],
    "source_freshness": [
        ("raw_transfers", "north", NOON + 3 * DAY, 24.0, False),
        ("raw_transfers", "south", NOON + HOUR, 95.0, True),
        ("raw_token_prices", "north", datetime(2026, 2, 9), 36.0, False),
        ("raw_token_prices", "south", datetime(2026, 2, 6), 108.0, True),
        ("raw_eur_rates", None, datetime(2026, 2, 6), 108.0, True),
        ("raw_fear_greed", None, datetime(2026, 2, 9), 36.0, False),
    ],
    "price_feed_coverage": [(3, 2, 1)],
    "transfer_null_violations": [("tx_hash", None, 0, "north", MONDAY)],
    "unmapped_chains": [("destination", "99", 1, SATURDAY, SATURDAY)],
    "distinct_tokens": [("north", STABLE), ("south", STABLE)],
    "export_file_audit": [
        ("export-06.csv", "loaded", 1),
        ("export-06.csv", "wrong number of fields", 2),
    ],
    "price_feed_health": [
        (SATURDAY, "north", "ok", 1, 1, 2),
        (SUNDAY, "north", "ok", 1, 1, 3),
        (MONDAY, "north", "rate limited", 1, 1, 0),
    ],
    "replay_fx_loads": [(1, FRIDAY, 1.25, 0.8, False)],
    "price_gaps": [("north", STABLE, SATURDAY, SUNDAY, 2)],
    "event_revisions": [("a", 0, 2, NOON + HOUR, NOON + DAY, "redelivered")],
    "reused_transaction_ids": [("id-b", 2, FRIDAY, MONDAY)],
}

EXPECTED["round_trips"] = {
    "return_transfers": [
        ("back", 0, NOON + 2 * HOUR, BOB, 99.0, "out", 0, NOON, 100.0)
    ],
    "journey_adjusted_volume": [
        ("north", FRIDAY, 3, 0, 106.0, 106.0, 0.0),
        ("south", FRIDAY, 3, 3, 1_000_198.0, 999_999.0 + 193, 1.0 + 5),
        ("north", FRIDAY + 9 * DAY, 1, 0, None, None, None),
    ],
    "multi_hop_journeys": [
        *(
            (tx_hash, 0, tx_hash, 0, "north", 0)
            for tx_hash in ("coin", "out", "tip", "gift")
        ),
        ("million", 0, "coin", 0, "north", 1),
        ("back", 0, "tip", 0, "north", 1),
        ("again", 0, "tip", 0, "north", 1),
    ],
    "wallet_clusters": [
        (ANN, ANN, 2, False),
        (EVE, ANN, 2, False),
        (BOB, BOB, 1, False),
    ],
    "trace_large_transfers": [
        (ANN, NOON + HOUR, 1, True),
        (EVE, NOON + 9 * DAY, 1, False),
    ],
}

EXPECTED["oddities"] = {
    "name_variants": [
        ("integrator", "app\t", 1, "app"),
        ("integrator", "\xa0APP", 1, "app"),
    ],
    # Volumes 1, 10 and 28 deviate from the mean by -12, -3 and 15; sentiment scores rise linearly.
    "sentiment_volume_correlation": [
        ("north", 0, 3, 27 / math.sqrt(378 * 2)),
        ("north", 1, 2, None),
        ("east", 0, 1, None),
        ("east", 1, 1, None),
    ],
    "price_spikes": [("north", STABLE, SATURDAY, 10.0, 1.0, 2.8, 10 / 2.8)],
    "daily_token_prices": [
        ("north", STABLE, FRIDAY, 1.0, 1, 6),
        ("north", STABLE, SATURDAY, 10.0, 1, 6),
        ("north", STABLE, SUNDAY, 2.8, 1, 6),
        ("east", UNLISTED, SATURDAY, 1.0, 2, 18),
    ],
    "forward_fill_eur_rates": [
        *(
            (date(2023, 12, 31) + age * DAY, 0.25, date(2023, 12, 31), age)
            for age in range(368)
        ),
        *((date(2025, 1, 2 + age), 0.5, date(2025, 1, 2), age) for age in range(2)),
    ],
    "latest_fx_rate": [(date(2025, 1, 2), 0.5)],
    "sentiment_distribution": [("Fear", 2), ("fear", 1)],
    "native_transfers_per_chain": [("north", 1), ("west", 1)],
    "token_frequency": [
        ("east", UNLISTED, 1),
        ("north", STABLE, 3),
        ("north", ZERO_ADDRESS, 1),
        ("west", ZERO_ADDRESS, 1),
    ],
    "plan_price_requests": [
        ("east", UNLISTED, UNLISTED, None, "no platform mapping"),
        ("north", STABLE, STABLE, "north-net", None),
        ("north", ZERO_ADDRESS, WRAPPED, "north-net", None),
        ("west", ZERO_ADDRESS, None, None, "no platform mapping"),
    ],
    "exact_token_totals": [
        ("east", UNLISTED, 1, 1, "100000000", "100000000"),
        ("north", STABLE, 3, 3, "12000000", "10000000"),
        ("north", ZERO_ADDRESS, 1, 0, None, None),
        ("west", ZERO_ADDRESS, 1, 1, "9" * 78, "9" * 78),
    ],
    "unpriced_causes": [
        ("west", ZERO_ADDRESS, "chain not covered", 1, FRIDAY, FRIDAY),
        ("north", WRAPPED, "token never priced", 1, FRIDAY + 9 * DAY, FRIDAY + 9 * DAY),
    ],
    "suspect_token_decimals": [("east", UNLISTED, 1, 1e-10, True)],
    "business_rule_violations": [("date_matches_time", "d", 0, "east", SATURDAY)] * 2,
    "accepted_value_violations": [
        ("source_chain", "west", 1),
        ("fear_greed_label", "fear", 1),
    ],
    "duplicate_key_violations": [
        ("stg_token_prices", "east", UNLISTED, "2026-02-07", 2),
        ("fct_transfers_enriched", "d", "0", None, 2),
    ],
}

EXPECTED["payloads"] = {
    "payload_field_profile": [
        ("k", "string", 2, FRIDAY, SATURDAY),
        ("k", "number", 1, FRIDAY, FRIDAY),
        ("n", "null", 1, SATURDAY, SATURDAY),
        (None, "invalid", 1, FRIDAY, FRIDAY),
    ],
}

SORTED_OUTPUT_JOBS = {
    "transfers_per_chain",
    "token_frequency",
    "bridge_frequency",
    "sentiment_distribution",
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected jobs concurrently, since each spends most of its time waiting on small inputs."""
    input_dirs = {name: str(tmp_path_factory.mktemp(name)) for name in INPUTS}
    for name, input_dir in input_dirs.items():
        write_input_tables(input_dir, INPUTS[name])

    def run_job(inputs, job):
        return get_all_jobs()[job](
            spark, input_dirs[inputs], **JOB_OPTIONS.get(job, {})
        ).collect()

    tests = [item for item in request.session.items if "results" in item.fixturenames]
    selected_cases = [item.callspec.params for item in tests]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["inputs"], case["job"]): pool.submit(run_job, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("inputs", "job"), [(name, job) for name in INPUTS for job in EXPECTED[name]]
)
def test_job_output_matches_expected_rows(results, inputs, job):
    rows = results[inputs, job].result()
    assert_same_rows(rows, EXPECTED[inputs][job])
    assert job not in SORTED_OUTPUT_JOBS or rows == EXPECTED[inputs][job]
