"""Tests for export, feed and lookup ingestion. The malformed lines and responses are synthetic."""

import json
import logging
import os
import random
from datetime import UTC, date
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException

from crosstally import tables
from crosstally.functions.tokens import ZERO_ADDRESS
from crosstally.plans.ingestion import jobs
from crosstally.sources import exports, fx_feed, price_feed
from tests.builders import (
    FRIDAY,
    HEADER,
    LOOKUP_ROWS,
    NOON,
    STABLE,
    UNLISTED,
    WRAPPED,
    csv_line,
    make_df,
    append_input_file,
    write_input_tables,
    make_landed_lines,
    make_price_response,
    response,
    make_transfer,
)
from tests.comparing import assert_same_rows

RATES_BODY = "TIME_PERIOD,OBS_VALUE\n2026-02-06,1.25"
SENTIMENT_BODY = json.dumps(
    {
        "data": [
            {"timestamp": "1770336000", "value": "30", "value_classification": "Fear"}
        ]
    }
)


def test_export_lines_round_trip_special_characters(spark):
    rng = random.Random(3)
    texts = [
        "".join(rng.choices("a ,\"\\#\t'é", k=rng.randrange(6))) for _ in range(900)
    ]
    rows = [
        make_transfer(
            str(index),
            bridgedata=bridge_data or None,
            chain=chain or None,
            loaded_at=NOON,
        )
        for index, (bridge_data, chain) in enumerate(zip(texts, reversed(texts)))
    ]
    lines_df = make_df(
        spark, tables.TRANSFER_CSV_LINES, make_landed_lines(*map(csv_line, rows))
    )
    loaded_df, _ = exports.split_export_lines(lines_df)
    assert_same_rows(loaded_df, make_df(spark, tables.RAW_TRANSFERS, rows))


def test_each_line_is_loaded_rejected_or_ignored(spark, data_dir, warehouse, caplog):
    valid_line = csv_line(make_transfer("a"))
    rejection_reasons = {
        valid_line[:39]: "broken quoting",
        # A line truncated right after a quote parses as a single complete field.
        valid_line[:40]: "wrong number of fields",
        valid_line.replace(",north,", ',"north"x,'): "broken quoting",
        valid_line + ",": "wrong number of fields",
        csv_line(
            make_transfer("b", evt_block_date="2026-02")
        ): "unreadable evt_block_date",
        csv_line(make_transfer("c", evt_index="1.5")): "unreadable evt_index",
    }
    lines = make_landed_lines(
        HEADER, valid_line, "", HEADER, valid_line, *rejection_reasons
    )
    append_input_file(data_dir, tables.TRANSFER_CSV_LINES, lines)
    with caplog.at_level(logging.INFO, "crosstally"):
        loaded_df = jobs.load_transfers(spark, data_dir, warehouse.root)
    assert_same_rows(loaded_df.select("evt_tx_hash"), [("a",), ("a",)])
    assert_same_rows(
        warehouse.read(tables.REJECTED_LINES).select(
            "file_name", "line_text", "reason"
        ),
        [("export-06.csv", *entry) for entry in rejection_reasons.items()],
    )
    assert "is_total=True, transfer_count=2" in caplog.text
    assert "chain=north, is_total=False, transfer_count=2" in caplog.text


def test_export_load_sets_loaded_at_from_file_modification_time(spark, data_dir):
    export_path = Path(data_dir) / "monday.csv"
    export_path.write_bytes(
        f"{HEADER}\r\n{csv_line(make_transfer('a'))}\r\n".encode("utf-8-sig")
    )
    mtime = NOON.replace(tzinfo=UTC).timestamp()
    os.utime(export_path, (mtime, mtime))
    expected_df = make_df(
        spark, tables.RAW_TRANSFERS, [make_transfer("a", loaded_at=NOON)]
    )
    assert_same_rows(
        jobs.load_transfers(spark, data_dir, exports_dir=data_dir), expected_df
    )
    assert_same_rows(
        exports.read_transfers(spark, str(export_path)), expected_df.drop("loaded_at")
    )
    inferred_df = exports.read_transfers(spark, str(export_path), schema=None)
    assert dict(inferred_df.dtypes)["evt_block_date"] == "date"


def test_each_token_is_priced_or_skipped_with_a_reason(spark, data_dir, warehouse):
    tokens = [("north", STABLE.upper()), ("north", UNLISTED), ("east", STABLE)]
    tokens += [(chain, ZERO_ADDRESS) for chain in ("north", "south", "west")]
    write_input_tables(
        data_dir,
        {
            tables.RAW_TRANSFERS: [
                make_transfer("a", chain=c, sendingAssetId=a) for c, a in tokens
            ],
            tables.PRICE_RESPONSES: [
                make_price_response(1, [(NOON, 5.0)]),
                make_price_response(2, [(NOON, 1.0), (NOON, None)]),
                make_price_response(3, [(NOON, 9.0)], status=429),
                make_price_response(4, [(NOON, 2000)], raw_address=ZERO_ADDRESS),
                make_price_response(5, [], raw_address=UNLISTED),
            ],
        },
    )
    assert_same_rows(
        jobs.ingest_token_prices(spark, data_dir, warehouse.root),
        [
            ("north", STABLE, STABLE, FRIDAY, 1.0),
            ("north", STABLE, STABLE, FRIDAY, None),
            ("north", WRAPPED, ZERO_ADDRESS, FRIDAY, 2000.0),
        ],
    )
    assert_same_rows(
        warehouse.read(tables.SKIPPED_TOKENS).drop("raw_address"),
        [
            ("north", UNLISTED, "no price data returned"),
            ("east", STABLE, "no platform mapping"),
            ("south", ZERO_ADDRESS, "no native token mapping"),
            ("west", ZERO_ADDRESS, "no platform mapping"),
        ],
    )


def test_decode_price_feed_keeps_duplicates_and_skips_failed_responses(spark):
    responses = [make_price_response(number, [(NOON, 1.0)]) for number in (1, 2)]
    responses += [
        make_price_response(3, "{}"),
        make_price_response(4, [(NOON, 9.0)], status=404),
    ]
    decoded_df = price_feed.decode_price_feed(
        make_df(spark, tables.PRICE_RESPONSES, responses)
    )
    assert_same_rows(decoded_df, [("north", STABLE, STABLE, FRIDAY, 1.0)] * 2)


@pytest.mark.parametrize(
    ("job", "table", "old_row"),
    [
        (
            jobs.ingest_token_prices,
            tables.RAW_TOKEN_PRICES,
            ("north", STABLE, STABLE, FRIDAY, 1.0),
        ),
        (jobs.ingest_fear_greed, tables.RAW_FEAR_GREED, (FRIDAY, 30, "Fear")),
    ],
)
def test_failed_feed_preserves_the_existing_table(
    spark, data_dir, warehouse, job, table, old_row
):
    write_input_tables(
        data_dir,
        {
            tables.RAW_TRANSFERS: [make_transfer("a")],
            tables.PRICE_RESPONSES: [make_price_response(1, "<html>")],
            tables.SENTIMENT_RESPONSES: [response(1, SENTIMENT_BODY, status=500)],
        },
    )
    warehouse.replace(table, make_df(spark, table, [old_row]))
    assert_same_rows(job(spark, data_dir, warehouse.root), [old_row])


def test_invalid_fx_response_uses_the_fallback_rate_for_all_dates(spark, data_dir):
    append_input_file(data_dir, tables.FX_RESPONSES, [response(1, RATES_BODY)])
    assert_same_rows(
        jobs.ingest_eur_rates(spark, data_dir), [(FRIDAY, 1.25, 0.8, False)]
    )

    invalid_responses = [response(2, "TIME_PERIOD,OBS_VALUE\n2026-02-06,0")]
    append_input_file(data_dir, tables.FX_RESPONSES, invalid_responses)
    rates = jobs.ingest_eur_rates(spark, data_dir).orderBy("rate_date").collect()
    assert (rates[0].rate_date, rates[-1].rate_date) == (
        date(2026, 1, 25),
        date(2026, 2, 15),
    )
    assert [row[1:] for row in rates] == [(1.082, 1 / 1.082, True)] * 22
    assert fx_feed.decode_fx_feed(
        make_df(spark, tables.FX_RESPONSES, invalid_responses)
    ).isEmpty()


def test_ingestion_supports_source_selection_and_tolerates_a_missing_feed(
    spark, data_dir, warehouse
):
    for table, rows in LOOKUP_ROWS.items():
        append_input_file(data_dir, table, rows)
    append_input_file(
        data_dir,
        tables.TRANSFER_CSV_LINES,
        make_landed_lines(csv_line(make_transfer("a"))),
    )
    append_input_file(data_dir, tables.FX_RESPONSES, [response(1, RATES_BODY)])
    append_input_file(
        data_dir, tables.SENTIMENT_RESPONSES, [response(1, SENTIMENT_BODY)]
    )

    def ingest_and_count_rows(**options):
        audit_df = jobs.ingest_all_sources(spark, data_dir, warehouse.root, **options)
        counts = dict(audit_df.select("table_name", "row_count").collect())
        return [counts[table.name] for table in tables.RAW_DATE_COLUMNS]

    assert ingest_and_count_rows(sources=("rates",)) == [0, 0, 1, 0]
    assert ingest_and_count_rows() == [1, 0, 1, 1]
    append_input_file(
        data_dir, tables.PRICE_RESPONSES, [make_price_response(1, [(NOON, 1.0)])]
    )
    assert ingest_and_count_rows() == [1, 1, 1, 1]
    with pytest.raises(ValueError, match="unknown sources"):
        ingest_and_count_rows(sources=("weather",))


def test_transfer_load_error_is_raised_after_feeds_are_ingested(
    spark, data_dir, warehouse
):
    append_input_file(
        data_dir, tables.SENTIMENT_RESPONSES, [response(1, SENTIMENT_BODY)]
    )
    with pytest.raises(AnalysisException, match="transfer_csv_lines"):
        jobs.ingest_all_sources(spark, data_dir, warehouse.root)
    assert_same_rows(warehouse.read(tables.RAW_FEAR_GREED), [(FRIDAY, 30, "Fear")])


def test_lookups_load_verbatim_and_a_malformed_file_overwrites_no_tables(
    spark, data_dir, warehouse
):
    def write_lookup_csv(table, *lines):
        text = "\n".join([",".join(table.columns), *lines])
        (Path(data_dir) / f"{table.name}.csv").write_text(text, encoding="utf-8")

    write_lookup_csv(
        tables.CHAIN_NATIVE_TOKENS, 'south,,WS," a ""note"",\nin é lines "'
    )
    write_lookup_csv(tables.TOKEN_DECIMALS, '0x00AB,"",6,')
    write_lookup_csv(tables.CHAIN_IDS, "south,2")
    assert_same_rows(
        jobs.load_lookup_tables(spark, data_dir, warehouse.root),
        [
            (
                "chain_native_tokens",
                "south",
                None,
                "WS",
                None,
                ' a "note",\nin é lines ',
            ),
            ("token_decimals", None, "0x00AB", None, 6, None),
        ],
    )

    write_lookup_csv(tables.CHAIN_IDS, "north,1")
    write_lookup_csv(tables.TOKEN_DECIMALS, "0x00AB,USD,six,")
    with pytest.raises(Py4JJavaError, match="token_decimals.csv"):
        jobs.load_lookup_tables(spark, data_dir, warehouse.root)
    assert_same_rows(warehouse.read(tables.CHAIN_IDS), [("south", 2)])


def test_sentiment_is_stored_in_date_order(spark, data_dir):
    records = [{"timestamp": str(86_400 * day), "value": "30"} for day in (3, 1, 2)]
    append_input_file(
        data_dir,
        tables.SENTIMENT_RESPONSES,
        [response(1, json.dumps({"data": records}))],
    )
    stored_rows = jobs.ingest_fear_greed(spark, data_dir).collect()
    assert [row.index_date for row in stored_rows] == [
        date(1970, 1, day) for day in (2, 3, 4)
    ]
