"""Lineage metadata for stored facts and marts, used to detect stale tables."""

import json
from dataclasses import asdict, dataclass, field, replace
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count_if, expr, regexp_extract, xxhash64

from crosstally import files, tables
from crosstally.functions.dates import time_literal
from crosstally.sources.warehouse import Day, Warehouse
from crosstally.tables import Table

_INPUTS = (
    *tables.RAW_DATE_COLUMNS,
    tables.TRANSFER_EVENTS,
    tables.CHAIN_NATIVE_TOKENS,
    tables.TOKEN_DECIMALS,
)


class StaleTableError(Exception):
    """Raised when a stored table is stale and its folder has no raw transfers to rebuild from."""


@dataclass(frozen=True)
class Lineage:
    """Build metadata stored in a table's folder, written only after the table's data.

    Attributes:
        fact: Name of the fact table, or of the fact that a mart aggregates.
        source: Root folder of the input tables.
        inputs: File fingerprint of each input table.
        loaded_through: High-water mark: the latest load time of the processed raw transfers.
        rows_per_date: Processed raw transfer count per date; "" represents a null date.
        rebuilt: Dates overwritten by the most recent non-empty refresh.
    """

    fact: str = ""
    source: str = ""
    inputs: dict[str, int] = field(default_factory=dict)
    loaded_through: str | None = None
    rows_per_date: dict[str, int] = field(default_factory=dict)
    rebuilt: list[str] = field(default_factory=list)

    @classmethod
    def of_inputs(
        cls, source: Warehouse, fact: Table, before: datetime | None = None
    ) -> "Lineage":
        """Capture the lineage of ``source``, optionally only for rows loaded before ``before``.

        Call this before the build so that files arriving mid-build count as unprocessed.
        """
        inputs = _compute_input_fingerprints(source)
        raw_df = source.read_or_empty(tables.RAW_TRANSFERS)
        if before:
            raw_df = raw_df.filter(col("loaded_at") < time_literal(before))
            inputs.pop(tables.RAW_TRANSFERS.name, None)
        stats = (
            raw_df.groupBy(_block_date_key())
            .agg(F.count("*"), F.max("loaded_at"))
            .collect()
        )
        watermark = max(
            (loaded_at.isoformat() for *_, loaded_at in stats if loaded_at),
            default=None,
        )
        return cls(
            fact.name,
            source.root,
            inputs,
            watermark,
            {day: count for day, count, _ in stats},
        )

    @classmethod
    def of_table(cls, warehouse: Warehouse, table: Table) -> "Lineage":
        """Read the table's lineage, or return an empty lineage if none is stored."""
        return cls(
            **json.loads(
                files.read_text(warehouse.spark, _lineage_path(warehouse, table))
                or "{}"
            )
        )

    def record(self, warehouse: Warehouse, *built_tables: Table) -> None:
        """Write this lineage to the folder of each given table."""
        for table in built_tables:
            files.write_text(
                warehouse.spark,
                _lineage_path(warehouse, table),
                json.dumps(asdict(self)),
            )

    @property
    def is_past_mark(self) -> Column:
        """Predicate matching raw transfers loaded after the high-water mark."""
        if self.loaded_through is None:
            return col("loaded_at").isNotNull()
        watermark = time_literal(datetime.fromisoformat(self.loaded_through))
        return col("loaded_at").isNotNull() & (col("loaded_at") > watermark)

    def backlog(self, raw_df: DataFrame) -> tuple[set[Day], set[Day]]:
        """Return dates with rows after the watermark, and dates whose count up to it changed."""
        is_new = self.is_past_mark
        counts = (
            raw_df.groupBy(_block_date_key())
            .agg(count_if(is_new), count_if(~is_new))
            .collect()
        )
        counts_to_watermark = {day: count for day, _, count in counts if count}
        changed = counts_to_watermark.items() ^ self.rows_per_date.items()
        return {_parse_date_key(day) for day, new_count, _ in counts if new_count}, {
            _parse_date_key(day) for day, _ in changed
        }

    def caught_up(self, target: "Lineage", rebuilt_dates: set[Day]) -> "Lineage":
        """Return the lineage after an incremental refresh up to ``target``.

        Only the raw transfer fingerprint is updated, since older dates keep their old prices.
        """
        name = tables.RAW_TRANSFERS.name
        return replace(
            target,
            inputs=self.inputs | {name: target.inputs.get(name)},
            rebuilt=sorted(day.isoformat() if day else "" for day in rebuilt_dates)
            or self.rebuilt,
        )

    @property
    def dates(self) -> list[Day]:
        """The dates that have processed rows."""
        return list(map(_parse_date_key, self.rows_per_date))

    @property
    def rebuilt_dates(self) -> list[Day]:
        """The ``rebuilt`` keys parsed as dates."""
        return list(map(_parse_date_key, self.rebuilt))


def is_current(warehouse: Warehouse, table: Table, fact: Table) -> bool:
    """Return whether the stored table is up to date with the warehouse's inputs for ``fact``.

    If the warehouse has no raw transfers, the stored table is accepted as is, unless the transfers
    in the source folder it was built from have changed, which raises ``StaleTableError``.
    """
    if not warehouse.is_built(table):
        return False
    lineage = Lineage.of_table(warehouse, table)
    transfers = tables.RAW_TRANSFERS
    if warehouse.exists(transfers):
        return (
            lineage.fact == fact.name
            and lineage.inputs == _compute_input_fingerprints(warehouse)
        )
    fingerprints = (
        _compute_input_fingerprints(Warehouse(warehouse.spark, lineage.source))
        if lineage.source
        else {}
    )
    if transfers.name in fingerprints and fingerprints[
        transfers.name
    ] != lineage.inputs.get(transfers.name):
        raise StaleTableError(
            f"{warehouse.path(table)} is older than the transfers in {lineage.source}"
        )
    return True


def _compute_input_fingerprints(warehouse: Warehouse) -> dict[str, int]:
    """Hash each input table's file names, sizes and modification times without opening files."""
    existing_tables = [table for table in _INPUTS if warehouse.exists(table)]
    if not existing_tables:
        return {}
    paths = list(map(warehouse.path, existing_tables))
    files_df = warehouse.spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    path_pattern = (
        rf".*/({'|'.join(table.name for table in existing_tables)})\.parquet(.*)"
    )
    table_name, file_path = (
        regexp_extract("path", path_pattern, group) for group in (1, 2)
    )
    fingerprint = bit_xor(xxhash64(file_path, "length", "modificationTime"))
    return dict(files_df.groupBy(table_name).agg(fingerprint).collect())


def _lineage_path(warehouse: Warehouse, table: Table) -> str:
    return f"{warehouse.path(table)}/_lineage.json"


def _block_date_key() -> Column:
    return expr("coalesce(string(evt_block_date), '')")


def _parse_date_key(name: str) -> Day:
    return date.fromisoformat(name) if name else None
