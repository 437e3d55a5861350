"""Write, validate and publish the raw tables, the enriched fact and its marts as one release."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from crosstally import tables
from crosstally.operators.joins import union_all
from crosstally.plans.modelling import builds
from crosstally.plans.models import Models
from crosstally.plans.running import log, run_concurrently
from crosstally.sources.releases import ReleaseStore
from crosstally.sources.warehouse import Warehouse

_FACT = tables.ENRICHED_FACT
# Maps each table in a release to the SQL expression for its EUR volume.
_VOLUME_EXPRESSIONS = {
    **dict.fromkeys(tables.RAW_DATE_COLUMNS, "double(NULL)"),
    _FACT: "volume_eur",
    **dict.fromkeys(builds.MARTS, "total_volume_eur"),
}


class ReconciliationError(Exception):
    """A mart's total transfer count does not match the fact table's row count."""


def publish(
    inputs: Models, releases: ReleaseStore, marts: builds.MartBuilders = builds.MARTS
) -> None:
    """Build and publish a release. If a write or check fails, raise without publishing."""
    release_number = releases.start()
    release = releases.tables(release_number)
    raw_tables = tables.RAW_DATE_COLUMNS
    copy_steps = [
        partial(_write_unpartitioned, release, table, inputs.read(table))
        for table in raw_tables
    ]
    run_concurrently(release.spark, *copy_steps)
    # Build the fact from the copies so it stays consistent with them if more rows land mid-run.
    raw_copies = {table: release.read(table) for table in raw_tables}
    _write_unpartitioned(
        release,
        _FACT,
        replace(inputs, given={**inputs.given, **raw_copies}).enriched_in_bulk(),
    )
    builds.build_marts(release.replace, marts, release.read(_FACT))
    _reconcile(release)
    releases.publish(release_number)
    log.info("published %s", release.root)


def _write_unpartitioned(
    release: Warehouse, table: tables.Table, rows: DataFrame
) -> None:
    """Write without date partitions, which cost a shuffle and would never be overwritten."""
    release.replace(replace(table, partition_by=None), rows)


def _reconcile(release: Warehouse) -> None:
    expected = release.read(_FACT).count()
    mart_counts = union_all(
        release.read(mart).selectExpr(
            f"'{mart.name}' AS mart", "coalesce(sum(transfer_count), 0) AS transfers"
        )
        for mart in builds.MARTS
    )
    if mismatches := dict(mart_counts.filter(col("transfers") != expected).collect()):
        raise ReconciliationError(
            f"the fact has {expected} rows, but the marts count {mismatches}"
        )


def summarize_current_release(releases: ReleaseStore) -> DataFrame:
    """Return the row count and EUR volume of each table in the latest published release."""
    release_number = releases.latest()
    return union_all(
        releases.tables(release_number)
        .read(table)
        .selectExpr(
            f"'{table.name}' AS table_name",
            f"{release_number:d} AS release_number",
            "count(*) AS row_count",
            f"sum({volume_expr}) AS total_volume_eur",
        )
        for table, volume_expr in _VOLUME_EXPRESSIONS.items()
    )
