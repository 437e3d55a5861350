"""A small dataset covering all input tables, in which nearly every row is an edge case.

All data is synthetic, including the deliberately corrupted payloads and responses.
"""

import json
from datetime import date, datetime, timedelta

from crosstally import tables
from crosstally.functions.tokens import ZERO_ADDRESS
from tests.builders import (
    HEADER,
    LOOKUP_ROWS,
    STABLE,
    UNLISTED,
    WRAPPED,
    address,
    csv_line,
    epoch_ms,
    make_landed_lines,
    make_price_response,
    response,
    make_transfer,
)

T = datetime(2026, 1, 23, 12)
DAY, HOUR, MINUTE, SECOND = (timedelta(seconds=s) for s in (86400, 3600, 60, 1))
LONG_AGO = T - 21 * DAY
ANN = address(101)
BEN = address(102)
CAL = address(103)
VALID_PAYLOAD = make_transfer("whole", T)["bridgedata"]


def _make_wallet_transfer(
    tx_hash: str, at: datetime, sender: str, receiver: str, **overrides
) -> dict:
    fields = {"destinationChainId": 1} | overrides
    return make_transfer(tx_hash, at, evt_tx_from=sender, receiver=receiver, **fields)


TRANSFERS = [
    # Duplicate events: exact, redelivered, date changed, tied on load time, latest version corrupt.
    *[make_transfer("repeated", T)] * 3,
    make_transfer("repeated", T, loaded_at=T + DAY),
    make_transfer("moved", T - 5 * DAY),
    make_transfer("moved", T + DAY, chain="south"),
    make_transfer("tied", T, usd=5),
    make_transfer("tied", T, usd=7),
    make_transfer("tied", T, usd=7, chain=None),
    make_transfer("broken later", T),
    make_transfer(
        "broken later", T, bridgedata=VALID_PAYLOAD[:80], loaded_at=T + 3 * DAY
    ),
    make_transfer("resent", T, evt_tx_index=None),
    make_transfer("resent", T),
    # Nulls in top-level columns, and inconsistent timestamps.
    make_transfer(None, T),
    *(
        make_transfer(f"no {name}", T, **{name: None})
        for name in tables.TRANSFER_EXPORT.columns
        if name != "evt_tx_hash"
    ),
    make_transfer("late without date", T, evt_block_date=None, loaded_at=T + 4 * DAY),
    make_transfer("just late", T, loaded_at=T + DAY + SECOND),
    make_transfer("loaded before its block", T, loaded_at=T - 2 * DAY),
    make_transfer("other date", T, evt_block_date=(T + DAY).date()),
    # Malformed, non-object and unusual JSON payloads.
    *(
        make_transfer(f"payload {i}", T, bridgedata=payload)
        for i, payload in enumerate(
            [
                "",
                " ",
                "{}",
                "[]",
                "null",
                "7",
                f"[{VALID_PAYLOAD}]",
                VALID_PAYLOAD + "x",
                VALID_PAYLOAD * 2,
                VALID_PAYLOAD[:-1],
            ]
        )
    ),
    make_transfer("single quotes", T, bridgedata=VALID_PAYLOAD.replace('"', "'")),
    make_transfer(
        "nested",
        T,
        fee={"bridge": "inner", "bps": [1, 2.5]},
        tags=[],
        Bridge="other case",
    ),
    make_transfer("long", T, callData="0x" + "ab" * 10_000, integrator='"\\' * 1_000),
    # Payload fields with invalid or unusual values.
    *(
        make_transfer(f"amount {i}", T, minAmount=amount, bridge="odd amounts")
        for i, amount in enumerate(["n/a", "", None, 0, "-5", "007", "12f", "1e6", 2.5])
    ),
    *(
        make_transfer(f"huge {i}", T, minAmount=amount, sendingAssetId=address(4))
        for i, amount in enumerate([10**78 - 1, "9" * 78, "1", "9" * 79])
    ),
    make_transfer("wide id", T, destinationChainId=5_000_000_000),
    make_transfer("unknown id", T, destinationChainId="77", hasSourceSwaps="YES"),
    make_transfer("flags", T, hasSourceSwaps="unknown", hasDestinationCall=1),
    *(
        make_transfer(f"integrator {i}", T, integrator=name, bridge=name)
        for i, name in enumerate(
            [None, "", " ", "App", "café", "café", "a,\U0001f600"]
        )
    ),
    # Edge cases for the token and chain lookups.
    *(
        make_transfer(
            f"coin of {chain}",
            T,
            chain=chain,
            sendingAssetId=ZERO_ADDRESS,
            minAmount=10**18,
        )
        for chain in ("north", "south", "east", "west", "North", "north ", "")
    ),
    make_transfer(
        "upper case", T, sendingAssetId=STABLE.upper(), evt_tx_from=ANN.upper()
    ),
    make_transfer("unlisted", T, sendingAssetId=UNLISTED),
    make_transfer("no token", T, sendingAssetId=None),
    *(
        make_transfer(f"day {n}", T + n * DAY, usd=10 ** abs(n % 6))
        for n in (-21, -14, -13, 1, 2, 8, 9)
    ),
    # Multi-hop transfers, including ties and boundary cases for the hop window and session gap.
    _make_wallet_transfer("hop 0", T, ANN, BEN, usd=10_000),
    _make_wallet_transfer("hop 0", T, ANN, BEN, evt_index=1),
    _make_wallet_transfer("same second", T, BEN, address(104)),
    _make_wallet_transfer("hop 1", T + DAY, BEN, CAL.upper()),
    _make_wallet_transfer("too late", T + DAY + SECOND, BEN, ""),
    _make_wallet_transfer("hop 2", T + DAY + 30 * MINUTE, CAL, CAL),
    _make_wallet_transfer("hop 3", T + DAY + HOUR, CAL, ANN, destinationChainId=2),
    _make_wallet_transfer(
        "wrong chain", T + DAY + 90 * MINUTE + SECOND, CAL, None, chain="south"
    ),
    _make_wallet_transfer("back again", T + DAY + 2 * HOUR, ANN, CAL, chain="south"),
    _make_wallet_transfer("nobody", T, "", ANN),
]

PRICES = [
    *(("north", STABLE, STABLE, (T + n * DAY).date(), 1.0) for n in (-21, 0, 1)),
    ("north", STABLE.upper(), None, T.date(), 1.5),
    ("north", STABLE, STABLE, T.date(), 0.5),
    ("north", STABLE, STABLE, (T - 4 * DAY).date(), 50.0),
    ("north", WRAPPED, WRAPPED, T.date(), 2000.0),
    ("north", WRAPPED, ZERO_ADDRESS, T.date(), 2000.0),
    ("north", UNLISTED, UNLISTED, T.date(), 3.0),
    ("south", STABLE, STABLE, (T + DAY).date(), 0.99),
    *(("south", STABLE, STABLE, T.date(), price) for price in (None, 0.0, -1.0)),
    *(("east", address(5), None, T.date(), float(price)) for price in ("nan", "inf")),
    (None, STABLE, STABLE, T.date(), 1.0),
    ("north", None, STABLE, T.date(), 1.0),
    ("north", STABLE, STABLE, None, 1.0),
]

RATES = [
    (date(2026, 1, 9), 1.1, 1 / 1.1),
    (T.date(), 1.25, 0.8),
    (T.date(), None, 0.9),
    (date(2026, 1, 24), 0.0, None),
    (None, 2.0, 0.5),
    (date(2026, 1, 26), 1.0, 1.0),
]

SENTIMENT = [
    (T.date(), 30, "Fear"),
    (T.date(), 30, None),
    (T.date(), 20, "Neutral"),
    (date(2026, 1, 24), 140, "euphoria"),
    (date(2026, 1, 25), 2**40, "Greed"),
    (date(2026, 1, 31), None, "Bored"),
    (LONG_AGO.date(), 0, None),
    (None, 50, "Neutral"),
]

_VALID_LINE = csv_line(make_transfer("from export", T))
LINES = [
    *make_landed_lines(
        HEADER, *map(csv_line, TRANSFERS[::2]), "", HEADER, loaded_at=T + HOUR
    ),
    *make_landed_lines(
        _VALID_LINE,
        csv_line(make_transfer("day 8", T + 9 * DAY)),
        csv_line(make_transfer("from export", T, evt_index=1, chain=' "quoted", \\ ')),
        _VALID_LINE[:50],
        _VALID_LINE + ",extra",
        _VALID_LINE.rpartition(",")[0],
        csv_line(make_transfer("bad date", T, evt_block_date="2026-02-30")),
        csv_line(make_transfer("bad time", T, evt_block_time="2026-01-23T12:00:00")),
        csv_line(make_transfer("bad number", T, evt_block_number=2**63)),
        "," * 10,
        loaded_at=T + 20 * DAY,
        first_id=1_000,
    ),
]

PRICE_RESPONSES = [
    make_price_response(1, [(T - DAY, 1.0), (T, 1.1), (T + HOUR, 1.2)]),
    make_price_response(
        2, [(T, 0.9), (T, 0.95), (T + HOUR, 0), (T + 2 * HOUR, None), (T + 8 * DAY, 2)]
    ),
    make_price_response(3, [(T + 9 * DAY, 9.0)], status=429),
    make_price_response(4, None, status=None),
    make_price_response(
        5, [(T - DAY, 1900)], token_address=WRAPPED.upper(), raw_address=ZERO_ADDRESS
    ),
    make_price_response(
        6, [(T - DAY - SECOND / 1000, 3)], token_address=UNLISTED, raw_address=UNLISTED
    ),
    *(
        make_price_response(
            response_id, body, token_address=UNLISTED, raw_address=UNLISTED
        )
        for response_id, body in enumerate(
            [
                "<html>",
                "{}",
                '{"prices": [[1769169600000, 1], [1769169600001]]}',
                '{"prices": [[1769169600000, 1, 2]]}',
                '{"prices": [[1769169600000, "1"]]}',
                '{"prices": [[1769169600000.5, 1]]}',
                '{"prices": [[null, 1]]}',
                '{"prices": [[1769169600000, 1], null]}',
                '{"prices": [[1769169600000, 1]]',
                '{"prices": []}',
            ],
            start=7,
        )
    ),
]

FX_RESPONSES = [
    response(1, "TIME_PERIOD,OBS\n2026-01-23,1.25"),
    response(2, None, status=None),
    response(3, "TIME_PERIOD,OBS_VALUE\n2026-01-23,1.25", status=503),
    response(4, ""),
    response(
        5,
        '"OBS_VALUE",TITLE,TIME_PERIOD\r\n1.25,"a, ""b""",2026-01-23\r\n"1.2",,2026-01-23\r\n\r\n'
        "0,,2026-01-24\r\nNaN,,2026-01-25\r\n1.3,,2026-02-30\r\n1.3,,2026-1-26\r\n1.3\r\n",
    ),
]

_SENTIMENT_OBSERVATIONS = [
    {
        "timestamp": str(epoch_ms(T) // 1000),
        "value": "30",
        "value_classification": "Fear",
    },
    {"timestamp": epoch_ms(T + DAY) // 1000, "value": 55, "extra": {}},
    {"timestamp": "soon", "value": "4.5", "value_classification": " odd "},
    {},
]
SENTIMENT_RESPONSES = [
    response(1, json.dumps({"data": _SENTIMENT_OBSERVATIONS[:1]})),
    response(2, json.dumps({"data": _SENTIMENT_OBSERVATIONS})),
    response(3, json.dumps({"data": [*_SENTIMENT_OBSERVATIONS, 7]})),
    response(4, json.dumps({"data": [None]})),
    response(5, json.dumps({"data": _SENTIMENT_OBSERVATIONS[0]})),
    response(6, json.dumps({"data": []})),
    response(7, json.dumps({"data": _SENTIMENT_OBSERVATIONS})[:-1]),
]

EDGE_CASE_TABLES = {
    tables.RAW_TRANSFERS: TRANSFERS,
    tables.RAW_TOKEN_PRICES: PRICES,
    tables.RAW_EUR_RATES: RATES,
    tables.RAW_FEAR_GREED: SENTIMENT,
    tables.TRANSFER_CSV_LINES: LINES,
    tables.PRICE_RESPONSES: PRICE_RESPONSES,
    tables.FX_RESPONSES: FX_RESPONSES,
    tables.SENTIMENT_RESPONSES: SENTIMENT_RESPONSES,
    tables.CHAIN_IDS: [
        *LOOKUP_ROWS[tables.CHAIN_IDS],
        ("also south", 2),
        ("far", 5_000_000_000),
    ],
    tables.TOKEN_DECIMALS: [
        *LOOKUP_ROWS[tables.TOKEN_DECIMALS],
        (WRAPPED.upper(), None, 8, "listed twice"),
        (UNLISTED, "NEW", None, None),
        (None, "LOST", 2, None),
    ],
}
