"""Read and write operations for a directory of plain Parquet tables."""

import dataclasses
import uuid
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from crosstally import files
from crosstally.scratch import new_scratch_dir
from crosstally.tables import Table

Day = date | None

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class TableWriteError(Exception):
    """Raised when a table cannot be replaced. Its existing data is left intact."""


@dataclasses.dataclass(frozen=True)
class Warehouse:
    """The tables under ``root``. Input directories use the same layout, so jobs can be chained.

    Concurrent writes to the same table are not supported.
    """

    spark: SparkSession
    root: str

    @classmethod
    def for_output(cls, spark: SparkSession, root: str | None) -> "Warehouse":
        """Return the warehouse at ``root``, or a new one in the shared scratch directory if unset."""
        return cls(spark, root or new_scratch_dir(spark, "warehouse"))

    def path(self, table: Table) -> str:
        """Return the table's storage path."""
        return f"{self.root}/{table.name}.parquet"

    def exists(self, table: Table) -> bool:
        """Return whether the table exists in storage."""
        self._complete_swap(table)
        return files.exists(self.spark, self.path(table))

    def is_built(self, table: Table) -> bool:
        """Return whether the last ``replace`` completed with the table's declared partitioning."""
        success_marker = f"{self.path(table)}/_SUCCESS"
        is_complete = self.exists(table) and files.exists(self.spark, success_marker)
        return is_complete and not (table.partition_by and self._is_flat(table))

    def _is_flat(self, table: Table) -> bool:
        return files.glob_exists(self.spark, f"{self.path(table)}/*.parquet")

    def read(self, table: Table) -> DataFrame:
        """Read the table with its declared schema from a flat, partitioned or mixed layout."""
        self._complete_swap(table)
        path = self.path(table)
        reader = self.spark.read.schema(table.schema)
        df = reader.parquet(path)
        is_partitioned = table.partition_by and files.glob_exists(
            self.spark, f"{path}/*=*"
        )
        if is_partitioned and self._is_flat(table):
            # Spark ignores data files at the same level as partition directories.
            df = df.unionByName(reader.parquet(f"{path}/*.parquet"))
        # Spark moves partition columns to the end.
        return df if df.columns == table.columns else df.select(table.columns)

    def read_or_empty(self, table: Table) -> DataFrame:
        """Read the table, or return an empty DataFrame with its schema if it does not exist."""
        if self.exists(table):
            return self.read(table)
        null_exprs = [
            f"CAST(NULL AS {data_type}) AS {name}"
            for name, data_type in table.types.items()
        ]
        return self.spark.range(1).selectExpr(*null_exprs).limit(0)

    def read_stream(
        self, table: Table, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the table's files as a stream."""
        path = self.path(table)
        if files.is_file(self.spark, path):
            # The file source only accepts directories and globs, so match the file with a glob.
            path = f"{self.root}/{{{table.name}}}.parquet"
        reader = self.spark.readStream.schema(table.schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(path)

    def replace(self, table: Table, rows: DataFrame) -> None:
        """Replace the entire table, or raise ``TableWriteError`` and leave it unchanged."""
        with self.draft(table) as staging_dir:
            self._write(table, rows, staging_dir, "static")
            self.promote(table, staging_dir)

    def overwrite(self, table: Table, rows: DataFrame) -> None:
        """Overwrite an intermediate table in place. Existing data is lost if the write fails."""
        self._write(table, rows, self.path(table), "static")

    @contextmanager
    def draft(self, table: Table) -> Iterator[str]:
        """Yield a sibling staging directory for the table's next version; clean it up on exit."""
        staging_dir = self._beside(table, f"draft-{uuid.uuid4().hex}")
        try:
            yield staging_dir
        except (PySparkException, Py4JJavaError) as error:
            raise TableWriteError(f"{self.path(table)} could not be written") from error
        finally:
            files.remove_folder(self.spark, staging_dir)

    def promote(self, table: Table, staging_dir: str) -> None:
        """Swap in a fully written directory and archive the old table under ``_replaced``."""
        self._complete_swap(table)
        files.move(self.spark, staging_dir, self._beside(table, "next"))
        self._complete_swap(table)

    def retire(self, path: str) -> None:
        """Archive a superseded directory under ``_replaced`` for later rollback or cleanup."""
        name = path.removeprefix(f"{self.root}/").replace("/", "-")
        files.move(self.spark, path, f"{self.root}/_replaced/{name}-{uuid.uuid4().hex}")

    def _beside(self, table: Table, suffix: str) -> str:
        parent_dir, _, name = self.path(table).rpartition("/")
        return f"{parent_dir}/_{name}.{suffix}"

    def _complete_swap(self, table: Table) -> None:
        """Complete any pending swap. A swap takes two renames, so it can be interrupted midway."""
        if files.exists(self.spark, self._beside(table, "next")):
            if files.exists(self.spark, self.path(table)):
                self.retire(self.path(table))
            files.move(self.spark, self._beside(table, "next"), self.path(table))

    def replace_partitions(
        self, table: Table, rows: DataFrame, emptied: Collection[Day] = ()
    ) -> None:
        """Overwrite the partitions in ``rows`` and truncate those in ``emptied``; keep the rest."""
        if table.partition_by is None or self._is_flat(table):
            raise ValueError(f"{table.name} is not stored by date")
        self._write(table, rows, self.path(table), "dynamic")
        for day in emptied:
            partition = (
                f"{table.partition_by}={day.isoformat() if day else _NULL_PARTITION}"
            )
            empty_df = rows.select(table.columns).drop(table.partition_by).limit(0)
            empty_df.write.parquet(f"{self.path(table)}/{partition}", mode="overwrite")

    def write_batch(self, table: Table, rows: DataFrame, batch_id: int) -> None:
        """Write a micro-batch to its own ``batch_id`` partition so that replays are idempotent."""
        self._write(table, rows, f"{self.path(table)}/batch_id={batch_id:d}", "static")

    def _write(
        self, table: Table, rows: DataFrame, path: str, overwrite_mode: str
    ) -> None:
        writer = clustered(table, rows).write.option(
            "partitionOverwriteMode", overwrite_mode
        )
        # Unlike Snappy, Zstandard halves the size of hex strings such as hashes and addresses.
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
            path, mode="overwrite", partitionBy=table.partition_by, compression="zstd"
        )


def clustered(table: Table, rows: DataFrame) -> DataFrame:
    """Select the table's columns and cluster by date so tasks don't each write to all partitions."""
    rows = rows.selectExpr(*table.columns)
    if table.partition_by is None:
        return rows
    if table.is_summary:
        num_partitions = rows.sparkSession.sparkContext.defaultParallelism
        return rows.repartition(num_partitions, table.partition_by)
    # Unlike repartition, rebalance lets Spark split a skewed date partition across tasks.
    return rows.hint("rebalance", table.partition_by)


def distinct_dates(rows: DataFrame, date_col: str) -> list[Day]:
    """Collect a column's distinct dates, including null. Low cardinality keeps the result small."""
    return [row[0] for row in rows.select(date_col).distinct().collect()]


def date_filter(date_col: str, dates: Collection[Day]) -> Column:
    """Build a predicate that prunes partitions and row groups. ``None`` matches null dates."""
    literals = ", ".join(
        f"DATE '{day.isoformat()}'" for day in dates if day is not None
    )
    is_in_dates = expr(f"{date_col} IN ({literals})") if literals else lit(False)
    return is_in_dates | col(date_col).isNull() if None in dates else is_in_dates


def publish_views(models: Mapping[str, DataFrame]) -> None:
    """Register each model by name as a temp view for ``spark.sql``, without materializing it."""
    for name, df in models.items():
        df.createOrReplaceTempView(name)
