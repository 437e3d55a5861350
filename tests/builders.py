"""Builders for small test inputs. All chains, addresses, hashes and prices are synthetic."""

import csv
import io
import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from crosstally import tables
from crosstally.functions.tokens import ZERO_ADDRESS
from crosstally.tables import Table

FRIDAY = date(2026, 2, 6)
SATURDAY = date(2026, 2, 7)
NOON = datetime(2026, 2, 6, 12)
HEADER = ",".join(["bridgeData", *tables.TRANSFER_EXPORT.columns[1:]])

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

Rows = Iterable[Mapping | Sequence]


def address(number: int) -> str:
    return f"0xab{number:038x}"


WRAPPED = address(1)
STABLE = address(2)
UNLISTED = address(3)

LOOKUP_ROWS = {
    tables.CHAIN_NATIVE_TOKENS: [
        ("north", WRAPPED, "WN", None),
        ("south", None, "WS", None),
    ],
    tables.CHAIN_PLATFORMS: [
        ("north", "north-net"),
        ("south", "south-net"),
        ("east", None),
    ],
    tables.CHAIN_IDS: [("north", 1), ("south", 2), ("east", 3)],
    tables.TOKEN_DECIMALS: [
        (WRAPPED, "WN", 18, None),
        (STABLE.upper(), "USD", 6, None),
    ],
}
INPUT_TABLES = [
    tables.TRANSFER_CSV_LINES,
    tables.PRICE_RESPONSES,
    tables.FX_RESPONSES,
    tables.SENTIMENT_RESPONSES,
    *tables.LOOKUPS,
    *tables.RAW_DATE_COLUMNS,
]


def make_transfer(
    tx_hash: str | None, at: datetime = NOON, usd: int = 100, **overrides
) -> dict:
    """Build a raw transfer of ``usd`` stablecoins. ``overrides`` set columns or payload fields."""
    payload = {
        "transactionId": f"id-{tx_hash}",
        "bridge": "ferry",
        "integrator": "app",
        "referrer": ZERO_ADDRESS,
        "sendingAssetId": STABLE,
        "receiver": address(100),
        "minAmount": str(usd * 10**6),
        "destinationChainId": 2,
        "hasSourceSwaps": False,
        "hasDestinationCall": False,
    }
    column_overrides = {
        name: overrides.pop(name)
        for name in tables.RAW_TRANSFERS.columns
        if name in overrides
    }
    return {
        "bridgedata": json.dumps(payload | overrides),
        "chain": "north",
        "contract_address": address(900),
        "evt_block_date": at.date(),
        "evt_block_time": at,
        "evt_block_number": 7,
        "evt_index": 0,
        "evt_tx_hash": tx_hash,
        "evt_tx_from": address(100),
        "evt_tx_to": address(900),
        "evt_tx_index": 1,
        "loaded_at": at + timedelta(hours=1),
    } | column_overrides


def csv_line(row: Mapping) -> str:
    """Serialize a raw transfer as a CSV export line."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(
        row[c] for c in tables.TRANSFER_EXPORT.columns
    )
    return buffer.getvalue()


def make_landed_lines(
    *lines: str, loaded_at: datetime = NOON, first_id: int = 0
) -> list[tuple]:
    file_name = f"export-{loaded_at:%d}.csv"
    return [
        (line_id, file_name, loaded_at, line)
        for line_id, line in enumerate(lines, first_id)
    ]


def epoch_ms(timestamp: datetime) -> int:
    return (timestamp - datetime(1970, 1, 1)) // timedelta(milliseconds=1)


def make_price_response(response_id: int, body: str | list | None, **overrides) -> dict:
    """Build a stablecoin price response; a ``(time, price)`` list is encoded as the JSON body."""
    if isinstance(body, list):
        body = json.dumps(
            {"prices": [[epoch_ms(timestamp), price] for timestamp, price in body]}
        )
    request = {"chain": "north", "token_address": STABLE, "raw_address": STABLE}
    return response(response_id, body) | request | overrides


def response(response_id: int, body: str | None, status: int | None = 200) -> dict:
    """Build a landed API response; higher IDs get later fetch times."""
    fetched_at = NOON + timedelta(days=response_id)
    return {
        "response_id": response_id,
        "fetched_at": fetched_at,
        "status": status,
        "body": body,
    }


def _to_arrow_table(table: Table, rows: Rows) -> pa.Table:
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in table.types.items()}
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(table.columns, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(spark: SparkSession, schema: Table | str, rows: Rows) -> DataFrame:
    """Create a DataFrame from tuples or dicts, filling missing columns with nulls."""
    table = schema if isinstance(schema, Table) else Table("rows", schema)
    return spark.createDataFrame(_to_arrow_table(table, rows), table.schema)


def append_input_file(data_dir: str, table: Table, rows: Rows) -> None:
    """Append rows to an input table as a new Parquet file."""
    table_dir = Path(data_dir) / f"{table.name}.parquet"
    table_dir.mkdir(exist_ok=True)
    pq.write_table(
        _to_arrow_table(table, rows),
        table_dir / f"part-{len(list(table_dir.iterdir())):03}.parquet",
    )


def write_input_tables(data_dir: str, rows_by_table: Mapping[Table, Rows]) -> None:
    """Write every input table. Omitted tables get their default lookup rows or are left empty."""
    for table in INPUT_TABLES:
        append_input_file(
            data_dir, table, rows_by_table.get(table, LOOKUP_ROWS.get(table, []))
        )
