"""Log tables to which a stream writes one directory per micro-batch and reads back in each batch.

Without compaction, a log has one file per batch and date, and every read lists them all. Every
16 batches are therefore compacted into one segment, every 16 segments into a larger one, and so on.
Each row is rewritten once per level, and the directory count is logarithmic in the batch count.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from crosstally import files
from crosstally.operators.joins import union_all
from crosstally.sources.warehouse import Warehouse
from crosstally.tables import Table

BATCHES_PER_FOLD = 16


@dataclass(frozen=True)
class BatchLog:
    """A log of the rows that each micro-batch has written to ``table``."""

    warehouse: Warehouse
    table: Table

    def read(self) -> DataFrame:
        """Return all logged rows, including the ``batch_id`` column."""
        segment_dfs, next_batch_id = [], 0
        for batch_range in self._folds():
            if batch_range.stop > next_batch_id:
                segment_dfs.append(self.warehouse.read(self._fold_table(batch_range)))
                next_batch_id = batch_range.stop
        uncompacted_df = self.warehouse.read_or_empty(self._numbered).filter(
            col("batch_id") >= next_batch_id
        )
        return union_all([uncompacted_df, *segment_dfs])

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch, overwriting it on replay. Invalidates earlier results of ``read``."""
        self.warehouse.write_batch(self.table, df, batch_id)
        segment_size = 1
        while batch_id and batch_id % (segment_size * BATCHES_PER_FOLD) == 0:
            segment_size *= BATCHES_PER_FOLD
        if segment_size > 1:
            segment_ends = [
                segment.stop
                for segment in self._folds()
                if segment.stop <= batch_id - segment_size
            ]
            self._fold(range(max(segment_ends, default=0), batch_id))

    def _fold(self, batch_range: range) -> None:
        """Compact a range of batches into one segment and archive the source directories.

        Readers prefer the largest segment, so a failure before archiving causes no duplicates.
        """
        warehouse = self.warehouse
        compacted_table = self._fold_table(batch_range)
        if not warehouse.exists(compacted_table):
            is_in_range = col("batch_id").between(batch_range[0], batch_range[-1])
            warehouse.replace(compacted_table, self.read().filter(is_in_range))
        for segment in self._folds():
            if segment != batch_range and segment.start in batch_range:
                warehouse.retire(warehouse.path(self._fold_table(segment)))
        table_dir = warehouse.path(self.table)
        for name in files.list_matching_names(
            warehouse.spark, f"{table_dir}/batch_id=*"
        ):
            if int(name.removeprefix("batch_id=")) in batch_range:
                warehouse.retire(f"{table_dir}/{name}")

    def _folds(self) -> list[range]:
        """Return the batch range of each compacted segment, oldest first, then largest first."""
        pattern = f"{self.warehouse.path(self.table)}/_folded/*.parquet"
        names = files.list_matching_names(self.warehouse.spark, pattern)
        segments = [
            range(*map(int, name.removesuffix(".parquet").split("-"))) for name in names
        ]
        return sorted(segments, key=lambda segment: (segment.start, -segment.stop))

    def _fold_table(self, batch_range: range) -> Table:
        name = (
            f"{self.table.name}.parquet/_folded/{batch_range.start}-{batch_range.stop}"
        )
        return replace(self._numbered, name=name)

    @property
    def _numbered(self) -> Table:
        return replace(self.table, schema=f"{self.table.schema}, batch_id bigint")
