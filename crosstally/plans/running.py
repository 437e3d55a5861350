"""Shared job utilities for running steps concurrently and writing reports."""

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from crosstally.sources.warehouse import Warehouse
from crosstally.tables import Table

log = logging.getLogger("crosstally")


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> None:
    """Run independent steps concurrently, waiting for all to finish before raising any error."""
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    for future in futures:
        future.result()


def write_report(warehouse: Warehouse, name: str, summary: DataFrame) -> None:
    """Write a summary to the table ``reports/<name>`` and log one line per row."""
    table = Table(f"reports/{name}", ", ".join(map(" ".join, summary.dtypes)))
    warehouse.overwrite(table, summary)
    if log.isEnabledFor(logging.INFO):
        for row in warehouse.read(table).toLocalIterator():
            log.info(
                "%s: %s", name, ", ".join(f"{k}={v}" for k, v in row.asDict().items())
            )
