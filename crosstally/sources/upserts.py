"""Restartable upserts into date-partitioned Parquet tables.

Only partitions with changed rows are rewritten. The overwrite is not atomic and the new rows depend
on the old ones, so they are staged next to the table first. If a run fails while copying staged
rows, it leaves a marker file, and the next run completes the copy before reading.
"""

import json
from collections.abc import Callable, Collection
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame

from crosstally import files
from crosstally.scratch import snapshot
from crosstally.sources.key_index import KeyIndex
from crosstally.sources.warehouse import Day, Warehouse, distinct_dates, date_filter
from crosstally.tables import Table

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


def upsert(
    warehouse: Warehouse, table: Table, incoming: DataFrame, merge_fn: MergeFunction
) -> None:
    """Upsert ``incoming`` into the table. Materialize it first, as it is read several times.

    ``merge_fn`` takes the stored rows that match an incoming key, and the incoming rows.
    It must return one row per key and be idempotent.
    """
    stored_df = recover_and_read(warehouse, table)
    key_cols = list(table.key)
    partition_col = table.partition_by
    if warehouse.exists(table):
        matched_df = snapshot(find_matching_rows(warehouse, table, stored_df, incoming))
        changed_df = snapshot(
            merge_fn(matched_df, incoming).select(table.columns).subtract(matched_df)
        )
        superseded_df = matched_df.join(changed_df, key_cols, "left_semi")
        dates = distinct_dates(
            changed_df.select(partition_col).union(superseded_df.select(partition_col)),
            partition_col,
        )
    else:
        changed_df = snapshot(merge_fn(stored_df, incoming).select(table.columns))
        dates = distinct_dates(changed_df, partition_col)
    if dates:
        KeyIndex(warehouse, table).add(changed_df)
        unchanged_df = stored_df.filter(date_filter(partition_col, dates)).join(
            changed_df, key_cols, "left_anti"
        )
        overwrite_date_partitions(
            warehouse, table, unchanged_df.unionByName(changed_df), dates
        )


def take_incoming(_: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge by keeping the incoming rows, which must be unique per key and newer than stored ones."""
    return incoming


def find_matching_rows(
    warehouse: Warehouse, table: Table, stored_df: DataFrame, incoming: DataFrame
) -> DataFrame:
    """Return the stored rows that match an incoming key, pruning partitions where possible."""
    incoming_keys = incoming.select(*table.key).distinct()
    partition_col = table.partition_by
    if partition_col in table.key:
        stored_df = stored_df.filter(
            date_filter(partition_col, distinct_dates(incoming_keys, partition_col))
        )
    elif table.is_indexed:
        stored_df = stored_df.filter(
            date_filter(
                partition_col, KeyIndex(warehouse, table).dates_of(incoming, stored_df)
            )
        )
    return stored_df.join(incoming_keys, list(table.key), "left_semi").select(
        stored_df.columns
    )


def overwrite_date_partitions(
    warehouse: Warehouse, table: Table, df: DataFrame, dates: Collection[Day]
) -> None:
    """Overwrite the ``dates`` partitions with ``df``, which may derive from ``recover_and_read``."""
    _complete_pending_overwrite(warehouse, table)
    if not warehouse.exists(table):
        warehouse.replace(table, df)
        return
    warehouse.overwrite(_staging_table(table), df)
    staged_dates = distinct_dates(
        warehouse.read(_staging_table(table)), table.partition_by
    )
    marker_json = json.dumps(
        {"emptied": list(set(dates) - set(staged_dates))}, default=date.isoformat
    )
    files.write_text(
        warehouse.spark, _overwrite_marker_path(warehouse, table), marker_json
    )
    _complete_pending_overwrite(warehouse, table)


def recover_and_read(warehouse: Warehouse, table: Table) -> DataFrame:
    """Complete any interrupted overwrite, then read the table (empty if it does not exist)."""
    _complete_pending_overwrite(warehouse, table)
    return warehouse.read_or_empty(table)


def _complete_pending_overwrite(warehouse: Warehouse, table: Table) -> None:
    marker_json = files.read_text(
        warehouse.spark, _overwrite_marker_path(warehouse, table)
    )
    if marker_json:
        emptied_dates = [
            day and date.fromisoformat(day)
            for day in json.loads(marker_json)["emptied"]
        ]
        warehouse.replace_partitions(
            table, warehouse.read(_staging_table(table)), emptied_dates
        )
        files.write_text(warehouse.spark, _overwrite_marker_path(warehouse, table), "")


def _staging_table(table: Table) -> Table:
    return replace(table, name=f"staging/{table.name}", partition_by=None)


def _overwrite_marker_path(warehouse: Warehouse, table: Table) -> str:
    """Return the marker's path. Readers ignore the file, and a full table replace removes it."""
    return f"{warehouse.path(table)}/_pending.json"
