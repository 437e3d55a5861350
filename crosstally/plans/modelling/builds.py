"""Write steps for lookups, facts and marts, shared by full and incremental builds."""

from collections.abc import Callable, Collection
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from crosstally import files, tables
from crosstally.operators import marts
from crosstally.plans.lineage import Lineage
from crosstally.plans.running import log, run_concurrently
from crosstally.sources.warehouse import Day, Warehouse, date_filter
from crosstally.tables import Table

MartBuilders = dict[Table, Callable[[DataFrame], DataFrame]]

MARTS: MartBuilders = {
    tables.CHAIN_MART: marts.daily_volume_by_chain,
    tables.BRIDGE_MART: marts.daily_volume_by_bridge,
    tables.INTEGRATOR_MART: marts.daily_volume_by_integrator,
}

# Marts have few rows per day, so date partitioning only pays off for incremental refreshes.
MARTS_BY_DATE = {
    replace(mart, partition_by="block_date"): build for mart, build in MARTS.items()
}


def copy_lookups(source: Warehouse, warehouse: Warehouse, *lookups: Table) -> None:
    """Copy a build's lookup tables to the output warehouse, unless both paths are the same."""
    for table in lookups:
        if not files.is_same_path(
            warehouse.spark, source.path(table), warehouse.path(table)
        ):
            warehouse.replace(table, source.read(table))


def write_fact(
    warehouse: Warehouse, table: Table, lineage: Lineage, df: DataFrame
) -> DataFrame:
    """Overwrite a fact and read it back. Unpriced rows are expected and only log a warning."""
    warehouse.replace(table, df)
    lineage.record(warehouse, table)
    stored_df = warehouse.read(table)
    if unpriced_count := stored_df.filter("volume_usd IS NULL").count():
        log.warning("%s: %d rows have no USD volume", table.name, unpriced_count)
    return stored_df


def write_marts(warehouse: Warehouse, fact: Table, by_date: bool = False) -> None:
    """Fully rebuild the three marts from a stored fact and copy its lineage to them."""
    for previous_fact in {Lineage.of_table(warehouse, mart).fact for mart in MARTS} - {
        "",
        fact.name,
    }:
        log.warning(
            "marts of %s give way to marts of %s, which counts otherwise",
            previous_fact,
            fact.name,
        )
    build_marts(
        warehouse.replace, MARTS_BY_DATE if by_date else MARTS, warehouse.read(fact)
    )
    Lineage.of_table(warehouse, fact).record(warehouse, *MARTS)


def refresh_marts(
    warehouse: Warehouse,
    fact_df: DataFrame,
    dates: Collection[Day],
    emptied: Collection[Day],
) -> None:
    """Overwrite the given dates in the three marts, which must be partitioned by date."""
    affected_df = fact_df.filter(date_filter("block_date", dates))
    build_marts(
        partial(warehouse.replace_partitions, emptied=emptied),
        MARTS_BY_DATE,
        affected_df,
    )


def build_marts(
    write: Callable[[Table, DataFrame], None],
    builders: MartBuilders,
    fact_df: DataFrame,
) -> None:
    """Build the marts from a stored fact and write them concurrently."""

    def build_mart(table: Table) -> None:
        write(table, builders[table](fact_df))

    run_concurrently(
        fact_df.sparkSession, *(partial(build_mart, table) for table in builders)
    )
