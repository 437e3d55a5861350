"""Helpers that run a streaming query over all data that has arrived since its last run."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from crosstally.sources.warehouse import Warehouse, clustered
from crosstally.tables import Table


def append_stream(stream: DataFrame, warehouse: Warehouse, table: Table) -> DataFrame:
    """Append the stream to the table through Spark's exactly-once file sink; return the table."""
    writer = clustered(table, stream).writeStream.format("parquet")
    if table.partition_by:
        writer = writer.partitionBy(table.partition_by)
    return _run_to_completion(
        writer.option("path", warehouse.path(table)), warehouse, table
    )


def apply_stream(
    stream: DataFrame,
    warehouse: Warehouse,
    table: Table,
    process_batch: Callable[[DataFrame, int], None],
) -> DataFrame:
    """Update the table by calling ``process_batch`` on each micro-batch; return the table.

    On restart, Spark replays the unfinished batch with the same ID, so ``process_batch`` must be
    idempotent, even if the previous attempt was only partially applied.
    """
    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    return _run_to_completion(writer, warehouse, table)


def _run_to_completion(
    writer: DataStreamWriter, warehouse: Warehouse, table: Table
) -> DataFrame:
    """Run the query until all available data is processed, then return the table.

    The checkpoint is stored in the warehouse because it is only valid for that copy of the table.
    """
    checkpoint_dir = f"{warehouse.root}/checkpoints/{table.name}"
    query = (
        writer.option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return warehouse.read_or_empty(table)
