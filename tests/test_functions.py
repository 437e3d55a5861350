"""Tests for column functions. The malformed JSON, CSV and numeric inputs are synthetic."""

import csv
import io
import json
import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col, transform

from crosstally.functions import casts, csv_text, dates, json_text, uint256
from tests.builders import make_df


def apply_to_values(spark, column_fn, values, data_type="string"):
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


@pytest.mark.parametrize(
    ("parse", "good", "bad"),
    [
        (
            casts.parse_date,
            {"2024-02-29": date(2024, 2, 29)},
            [
                "2026-02-29",
                "2026-02",
                "2026-2-1",
                "2026-02-01 ",
                "2026-02-01\n",
                "0000-01-01",
            ],
        ),
        (
            casts.parse_time,
            {"2026-03-08 02:30:00": datetime(2026, 3, 8, 2, 30)},
            [
                "2026-02-01",
                "2026-02-01T00:00:00",
                "2026-02-01 24:00:00",
                "2026-02-01 23:59:60",
            ],
        ),
        (
            casts.parse_long,
            {"-007": -7, str(2**63 - 1): 2**63 - 1},
            [str(2**63), "1.0", "1e3", " 1", "١"],
        ),
        (
            casts.parse_double,
            {"1e3": 1000.0, " -.5 ": -0.5, "9" * 45: 1e45, "Infinity": float("inf")},
            ["12f", "1d", "0x1p3", "1.2.3", ".", "n/a", "1e999", "-" + "9" * 400],
        ),
        (
            casts.parse_flag,
            {"TRUE": True, "y": True, "No": False, "0": False},
            [" true", "2"],
        ),
    ],
)
def test_casts_accept_only_the_documented_format(spark, parse, good, bad):
    bad = [*bad, "", None]
    assert apply_to_values(spark, parse, [*good, *bad]) == [
        *good.values(),
        *[None] * len(bad),
    ]


def test_parse_json_object_returns_null_unless_input_is_one_valid_object(spark):
    def extract_field(text):
        return json_text.parse_json_object(text, "struct<a: string>")["a"]

    good = {
        ' {"a": "x"}\n': "x",
        '{"a": 1, "a": 2}': "2",
        '{"b": {"a": 1}, "a": "\\u00e9"}': "é",
    }
    bad = [
        '{"a": "x"} and more',
        '{"a": "x"}, {"a": "y"}',
        '{"a": "x"}]}',
        '{"a": "x"}],"k":[1',
        '{"a": "x"}}}',
        '{"a": "x"},"text":{"a": "y"}',
        '{"a": "x"}},"k":{"k":1',
        '{"a": "x"}},"content":{"text":{"a": "y"}',
        '{"a": "x", "b": ',
        '{"a": "x", "b": "\\q"}',
        '{"a": "x", "b": NaN}',
        '{"a": "x",}',
        "{'a': 'x'}",
        '[{"a": "x"}]',
        None,
    ]
    assert apply_to_values(spark, extract_field, [*good, *bad]) == [
        *good.values(),
        *[None] * len(bad),
    ]


def test_json_members_returns_the_json_type_of_each_member(spark):
    text = '{"s": "1", "n": -1e400, "b": true, "z": null, "o": {"x": 1}, "l": [], "q\\"": "{"}'
    (members,) = apply_to_values(spark, json_text.json_members, [text])
    assert dict(members) == {
        "s": "string",
        "n": "number",
        "b": "boolean",
        "z": "null",
        "o": "object",
        "l": "array",
        'q"': "string",
    }


def test_json_members_matches_stdlib_on_fuzzed_documents_and_their_skeletons(spark):
    rng = random.Random(0)
    valid_json = (
        r'{"a":"0x1f","b\\":120, "c": "x y","d":{"e":"f\":1"},"g":[true,-1.5],"a":null}'
    )
    documents = []
    for _ in range(3_000):
        characters = list(valid_json)
        for _ in range(rng.randrange(1, 3)):
            characters[rng.randrange(len(valid_json))] = rng.choice(
                ["", *'"\\:,{}[] 01a']
            )
        documents.append("".join(characters))
    type_names = {
        str: "string",
        bool: "boolean",
        dict: "object",
        list: "array",
        type(None): "null",
    }

    def get_expected_types(text):
        try:
            return {
                key: type_names.get(type(v), "number")
                for key, v in json.loads(text).items()
            }
        except ValueError:
            return None

    for preprocess in (lambda text: text, json_text.json_skeleton):
        actual = apply_to_values(
            spark, json_text.json_members, apply_to_values(spark, preprocess, documents)
        )
        assert [pairs and dict(pairs) for pairs in actual] == list(
            map(get_expected_types, documents)
        )


def test_csv_parsing_round_trips_stdlib_writer_output(spark):
    rng = random.Random(1)
    records = [
        ["".join(rng.choices('a ,"\\\n', k=rng.randrange(5))) for _ in range(3)]
        for _ in range(300)
    ]
    records.append(['"' * 50_000, "x" * 200_000, ""])
    document = io.StringIO()
    csv.writer(document).writerows(records)

    def parse_csv(text):
        return transform(csv_text.csv_records(text), csv_text.csv_fields)

    assert apply_to_values(spark, parse_csv, [document.getvalue()]) == [records]


def test_malformed_csv_line_does_not_affect_the_next_record(spark):
    assert apply_to_values(spark, csv_text.csv_records, ['a,b\n"cut,c\nd,"e"\n']) == [
        ["a,b", 'd,"e"']
    ]


def test_timestamp_arithmetic_ignores_the_session_time_zone(spark):
    # This timestamp falls in a DST gap in the test session's time zone.
    timestamp = datetime(2026, 3, 8, 2, 40, 0, 123_000)
    millisecond = timedelta(milliseconds=1)
    hour = timedelta(hours=1)
    epoch_millis = [(timestamp - datetime(1970, 1, 1)) // millisecond, -1, 2**62]
    timestamps = apply_to_values(
        spark, lambda ms: dates.from_epoch(ms, millisecond), epoch_millis, "bigint"
    )
    assert timestamps == [timestamp, datetime(1969, 12, 31, 23, 59, 59, 999_000), None]
    hour_starts = apply_to_values(
        spark, lambda ts: dates.period_start(ts, hour), timestamps, "timestamp_ntz"
    )
    assert hour_starts == [datetime(2026, 3, 8, 2), datetime(1969, 12, 31, 23), None]


def test_uint256_sum_and_max_preserve_full_precision(spark):
    rng = random.Random(2)
    groups = {
        "random": [rng.randrange(10 ** rng.randrange(1, 79)) for _ in range(500)],
        "carries all the way": [10**78 - 1, 1],
        "zero": [0, 0],
    }
    rows = [
        (name, str(amount)) for name, amounts in groups.items() for amount in amounts
    ]
    rows += [("unusable", text) for text in ("-1", "1.0", "", "1" * 79, "1\n", None)]
    padded_amount = uint256.zero_pad(col("amount"))
    totals_df = (
        make_df(spark, "name string, amount string", rows)
        .groupBy("name")
        .agg(uint256.exact_sum(padded_amount), uint256.exact_max(padded_amount))
    )
    expected = {
        (name, str(sum(amounts)), str(max(amounts))) for name, amounts in groups.items()
    }
    assert set(totals_df.collect()) == expected | {("unusable", None, None)}
