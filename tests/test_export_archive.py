"""Tests for CSV backfills with schema drift. All edge-case and malformed data is synthetic."""

import csv
from datetime import date
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import raise_error

from crosstally import tables
from crosstally.plans.ingestion.jobs import backfill_export_archive
from crosstally.sources import warehouse as storage
from tests.builders import HEADER, NOON, make_df, make_transfer
from tests.comparing import assert_same_rows

COLUMNS = tables.TRANSFER_EXPORT.columns


def write_export(directory, filename, header, rows, encoding="utf-8", line_end="\n"):
    path = Path(directory, filename)
    path.parent.mkdir(exist_ok=True)
    with path.open("w", encoding=encoding, newline="") as file:
        writer = csv.writer(file, lineterminator=line_end)
        writer.writerow(header)
        writer.writerows(
            [row.get(column.lower(), "x") for column in header] for row in rows
        )


def read_rejected_files(warehouse) -> dict[str, str]:
    rejected_files = warehouse.read(tables.REJECTED_FILES).collect()
    return {
        Path(path).name: missing_columns for path, missing_columns in rejected_files
    }


def test_all_csv_layouts_load_identical_values(spark, data_dir, warehouse, configure):
    configure({"spark.sql.files.maxPartitionBytes": "700"})
    texts = [
        None,
        " ",
        ' "a", b\\',
        '""',
        "a\r\nb\rc",
        f"x\n{HEADER}\ny",
        "#é\t",
        "\\N",
        "a\0b",
    ]
    block_time = NOON.replace(microsecond=120)
    rows = [
        make_transfer(text, block_time, bridgedata=text, chain=text) for text in texts
    ]
    rows += [rows[1], dict.fromkeys(COLUMNS)]
    write_export(data_dir, "2026-03-01.csv", COLUMNS, rows, encoding="utf-8-sig")
    write_export(
        data_dir,
        "2026-03-02/a b.csv",
        [name.upper() for name in reversed(COLUMNS)],
        rows,
    )
    write_export(
        data_dir,
        "2026-03-03/a b.csv",
        ["note", *COLUMNS[3:], "id", *COLUMNS[:3], "z"],
        rows,
    )
    write_export(data_dir, "2026-03-04.csv", COLUMNS, rows, line_end="\r\n")
    write_export(data_dir, "short.csv", COLUMNS[2:], rows)
    write_export(data_dir, "other.csv", ["name"], [{"name": "chain"}])

    assert_same_rows(
        backfill_export_archive(spark, data_dir, warehouse.root),
        [
            (*map(row.get, COLUMNS), date(2026, 3, day))
            for day in (1, 2, 3, 4)
            for row in rows
        ],
    )
    assert read_rejected_files(warehouse) == {
        "short.csv": "bridgedata,chain",
        "other.csv": ",".join(COLUMNS),
    }


def test_empty_or_failed_backfill_preserves_existing_table(
    spark, data_dir, warehouse, caplog
):
    def read_tx_hashes() -> list[str]:
        return [
            row.evt_tx_hash for row in warehouse.read(tables.RAW_TRANSFERS).collect()
        ]

    def inject_failure(table, df, clustered=storage.clustered):
        if table == tables.RAW_TRANSFERS:
            df = df.withColumn("chain", raise_error("made-up failure").cast("string"))
        return clustered(table, df)

    warehouse.replace(
        tables.RAW_TRANSFERS,
        make_df(spark, tables.RAW_TRANSFERS, [make_transfer("old")]),
    )
    write_export(data_dir, "header-only.csv", COLUMNS, [])
    write_export(data_dir, "short.csv", COLUMNS[:-1], [make_transfer("refused")])
    assert backfill_export_archive(spark, data_dir, warehouse.root).isEmpty()
    assert read_tx_hashes() == ["old"] and "stay as they are" in caplog.text
    assert read_rejected_files(warehouse) == {"short.csv": "evt_tx_index"}

    write_export(data_dir, "whole.csv", COLUMNS, [make_transfer("new")])
    with mock.patch.object(storage, "clustered", inject_failure), pytest.raises(
        storage.TableWriteError
    ):
        backfill_export_archive(spark, data_dir, warehouse.root)
    assert read_tx_hashes() == ["old"]
    backfill_export_archive(spark, data_dir, warehouse.root)
    assert read_tx_hashes() == ["new"]
