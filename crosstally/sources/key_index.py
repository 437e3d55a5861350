"""An index from keys to candidate date partitions, so row lookups avoid a full table scan."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import shiftright, xxhash64

from crosstally.sources.warehouse import Day, Warehouse, distinct_dates
from crosstally.tables import Table


@dataclass(frozen=True)
class KeyIndex:
    """Key hashes and their partition dates, in 4,096 sorted hash buckets (about 10 bytes per row).

    The index is append-only and entries are written before their rows, so lookups may return false
    positives but never false negatives. It is stored inside the table's directory and is deleted
    when the table is replaced.
    """

    warehouse: Warehouse
    table: Table

    def dates_of(self, keys: DataFrame, stored: DataFrame) -> list[Day]:
        """Return candidate dates for ``keys``, building the index from ``stored`` if missing."""
        if not self.warehouse.exists(self._index):
            self.warehouse.replace(self._index, self._entries(stored))
        key_hashes = self._hashed(keys)
        buckets = [
            row.bucket for row in key_hashes.select("bucket").distinct().collect()
        ]
        bucket_filter = (
            f"bucket IN ({', '.join(map(str, buckets))})" if buckets else "false"
        )
        entries = self.warehouse.read(self._index).filter(bucket_filter)
        matches = entries.join(key_hashes, "key_hash", "left_semi")
        return distinct_dates(matches, self.table.partition_by)

    def add(self, df: DataFrame) -> None:
        """Index rows that are about to be written. No-op if the index has not been built yet."""
        if self.warehouse.exists(self._index):
            self._entries(df).write.parquet(
                self.warehouse.path(self._index), mode="append"
            )

    @property
    def _index(self) -> Table:
        schema = f"{self.table.partition_by} date, key_hash bigint, bucket bigint"
        return Table(f"{self.table.name}.parquet/_index/keys", schema)

    def _entries(self, df: DataFrame) -> DataFrame:
        entries = self._hashed(df, self.table.partition_by)
        return entries.hint("rebalance", "bucket").sortWithinPartitions("key_hash")

    def _hashed(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        hashed = df.select(*extra_columns, xxhash64(*self.table.key).alias("key_hash"))
        return hashed.withColumn("bucket", shiftright("key_hash", 52))
