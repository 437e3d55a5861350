"""Tests for switching, growth attribution and price gap exposure, using hand-computed results."""

from datetime import date, datetime, timedelta

from crosstally import tables
from crosstally.operators.attribution import attribute_volume_growth
from crosstally.operators.exposure import estimate_price_gap_exposure
from crosstally.operators.switching import count_wallet_transitions
from tests.builders import FRIDAY, make_df
from tests.comparing import assert_same_rows


def test_transitions_span_time_slices_and_months_and_skip_nulls(spark):
    month_end = datetime(2026, 1, 31, 23, 59)
    next_day = datetime(2026, 2, 1, 8)
    transfers = make_df(
        spark,
        """tx_from string, block_time timestamp_ntz, tx_hash string, log_index bigint,
        bridge_name string, integrator string""",
        [
            ("w", month_end, "a", 0, "raft", None),
            ("W", month_end, "B", 1, "ferry", None),
            ("w", month_end, "B", 0, "ferry", "app"),
            ("w", next_day, "c", 0, None, None),
            ("w", next_day + timedelta(days=9), "d", 0, "ferry", "App"),
            *(
                ("v", month_end - timedelta(hours=n), f"e{n}", 0, "ferry", None)
                for n in range(3)
            ),
            ("v", None, "f", 0, "raft", None),
            (None, month_end, "g", 0, "raft", None),
            (None, month_end, "h", 0, "raft", None),
        ],
    )
    january = date(2026, 1, 1)
    february = date(2026, 2, 1)
    assert_same_rows(
        count_wallet_transitions(transfers),
        [
            ("bridge", january, "ferry", "ferry", 3, 2, 0.75),
            ("bridge", january, "ferry", "raft", 1, 1, 0.25),
            ("bridge", february, "raft", "ferry", 1, 1, 1.0),
            ("integrator", february, "app", "App", 1, 1, 1.0),
        ],
    )


def test_week_over_week_growth_decomposes_into_four_factors(spark):
    week1 = date(2026, 2, 2)
    week2 = date(2026, 2, 9)
    week4 = date(2026, 2, 23)
    valued_transfers = make_df(
        spark,
        """source_chain string, token_address string, block_date date, amount_adjusted double,
        volume_usd double, volume_eur double""",
        [
            ("north", "kept", FRIDAY, 10.0, 20.0, 10.0),
            ("north", "gone", week1, 1.0, 20.0, 10.0),
            # Twice the quantity, at three times the price and half the exchange rate.
            ("north", "kept", week2, 20.0, 120.0, 30.0),
            ("north", "new", week2, 1.0, 360.0, 90.0),
            ("north", "junk", week2, 1.0, 1.0, float("inf")),
            ("north", "gone", week2, 0.0, 0.0, 0.0),
            ("north", "kept", week4, 1.0, 8.0, 4.0),
        ],
    )
    assert_same_rows(
        attribute_volume_growth(valued_transfers),
        [
            ("north", week1, 20.0, 0.0, 0, None, None, None, None),
            ("north", week2, 120.0, 20.0, 1, 2.0, 3.0, 0.5, 2.0),
            ("north", week4, 4.0, 0.0, 0, None, None, None, None),
        ],
    )


def test_missing_prices_are_imputed_from_median_of_other_chains(spark):
    valued_transfers = make_df(
        spark,
        """source_chain string, token_address string, is_native_token boolean, block_date date,
        usd_to_eur double, amount_adjusted double, price_usd double, volume_usd double,
        volume_eur double""",
        [
            ("north", "n", False, FRIDAY, 0.5, 3.0, 100.0, 300.0, 150.0),
            ("south", "zero", True, FRIDAY, 0.5, 5.0),
            ("south", "zero", True, FRIDAY, 0.5, 250.0),
            ("south", "zero", True, FRIDAY, 0.5, 251.0),
            ("south", "unlisted", False, FRIDAY, 0.5, 1.0),
            (None, "n", False, FRIDAY, 0.5, 1.0),
        ],
    )
    prices = make_df(
        spark,
        "chain string, token_address string, price_date date, price_usd double",
        [
            ("north", "n", FRIDAY, 100.0),
            ("east", "e", FRIDAY, 2.0),
            ("west", "e", FRIDAY, 4.0),
        ],
    )
    tokens = make_df(
        spark, tables.TOKEN_DECIMALS, [("N", "X", 6), ("e", "X", 8), ("e", "Y", 6)]
    )
    native_tokens = make_df(spark, tables.CHAIN_NATIVE_TOKENS, [("south", None, "X")])
    assert_same_rows(
        estimate_price_gap_exposure(
            valued_transfers, prices, tokens, native_tokens, max_plausible_usd=1000
        ),
        [
            ("north", "X", FRIDAY, 3.0, 1, 1, 150.0, 0, None, None, 0),
            ("south", "X", FRIDAY, 4.0, 3, 0, None, 2, 1020.0, 510.0, 1),
            ("south", None, FRIDAY, None, 1, 0, None, 0, None, None, 0),
            (None, "X", FRIDAY, None, 1, 0, None, 0, None, None, 0),
        ],
    )
