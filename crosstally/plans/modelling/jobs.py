"""Jobs that build the staging views, the two facts and the daily marts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, zeroifnull

from crosstally import tables
from crosstally.functions import measures
from crosstally.operators import marts, profiling, versions
from crosstally.operators.joins import union_all
from crosstally.plans.lineage import Lineage
from crosstally.plans.modelling import builds
from crosstally.plans.models import Models
from crosstally.plans.running import run_concurrently
from crosstally.sources.warehouse import Warehouse, publish_views
from crosstally.tables import Table


def stage_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register ``stg_transfers``: parsed payloads, with native coins mapped to wrapped tokens."""
    return _register_view("stg_transfers", Models.over(spark, data_dir).stg_transfers)


def stage_token_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register ``stg_token_prices``: positive prices with each token's decimals."""
    return _register_view(
        "stg_token_prices", Models.over(spark, data_dir).stg_token_prices
    )


def stage_eur_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register ``stg_eur_rates``: the published exchange rates, without gap filling."""
    return _register_view("stg_eur_rates", Models.over(spark, data_dir).stg_eur_rates)


def stage_fear_greed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register ``stg_fear_greed``: the published sentiment scores and labels."""
    return _register_view("stg_fear_greed", Models.over(spark, data_dir).stg_fear_greed)


def _register_view(name: str, df: DataFrame) -> DataFrame:
    publish_views({name: df})
    return df


def build_transfer_fact(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the enriched fact: every loaded transfer with its price, volumes and sentiment."""
    models = Models.over(spark, data_dir)
    warehouse = Warehouse.for_output(spark, warehouse_dir)
    fact = tables.ENRICHED_FACT
    lineage = Lineage.of_inputs(models.store, fact)
    return builds.write_fact(
        warehouse, fact, lineage, models.enrich(models.raw_transfers)
    )


def daily_volume_by_chain(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the mart of daily bridging volume per source chain."""
    fact_df = Models.over(spark, data_dir).enriched()
    return _materialize_mart(tables.CHAIN_MART, fact_df, warehouse_dir)


def daily_volume_by_bridge(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the mart of daily volume and typical transfer size per bridge."""
    fact_df = Models.over(spark, data_dir).stored_enriched(*marts.MART_INPUT_COLUMNS)
    return _materialize_mart(tables.BRIDGE_MART, fact_df, warehouse_dir)


def daily_volume_by_integrator(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the mart of daily volume and reach per integrator."""
    fact_df = Models.over(spark, data_dir).enriched()
    return _materialize_mart(tables.INTEGRATOR_MART, fact_df, warehouse_dir)


def _materialize_mart(
    table: Table, fact_df: DataFrame, warehouse_dir: str | None
) -> DataFrame:
    warehouse = Warehouse.for_output(fact_df.sparkSession, warehouse_dir)
    warehouse.replace(table, builds.MARTS[table](fact_df))
    return marts.sort_for_report(warehouse.read(table))


def build_warehouse(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the staging views, the enriched fact and the marts, and reconcile their totals.

    All eight models are registered as SQL views. Every table is fully overwritten, so an
    interrupted run can safely be retried.
    """
    models = Models.over(spark, data_dir)
    warehouse = Warehouse.for_output(spark, warehouse_dir)
    lookups = (tables.CHAIN_NATIVE_TOKENS, tables.TOKEN_DECIMALS)
    run_concurrently(
        spark,
        lambda: builds.copy_lookups(models.store, warehouse, *lookups),
        lambda: build_transfer_fact(spark, data_dir, warehouse.root),
    )
    fact_df = warehouse.read(tables.ENRICHED_FACT)
    builds.write_marts(warehouse, tables.ENRICHED_FACT)
    stored_marts = {table.name: warehouse.read(table) for table in builds.MARTS}
    publish_views(
        {**models.staging_views, tables.ENRICHED_FACT.name: fact_df, **stored_marts}
    )

    fact_measures_df = fact_df.selectExpr(
        "1L AS transfer_count",
        "volume_usd AS total_volume_usd",
        "volume_eur AS total_volume_eur",
    )
    totals_df = union_all(
        df.agg(
            lit(name).alias("model_name"),
            lit("table").alias("materialization"),
            count("*").alias("row_count"),
            zeroifnull(F.sum("transfer_count")).alias("transfer_count"),
            *measures.sum_columns("total_volume_usd", "total_volume_eur"),
        )
        for name, df in {
            tables.ENRICHED_FACT.name: fact_measures_df,
            **stored_marts,
        }.items()
    )
    return (
        profiling.count_table_rows(models.staging_views)
        .selectExpr(
            "table_name AS model_name", "'view' AS materialization", "row_count"
        )
        .unionByName(totals_df, allowMissingColumns=True)
    )


def dedup_transfers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the latest version of each event and quarantine rows with a missing event key."""
    models = Models.over(spark, data_dir)
    warehouse = Warehouse.for_output(spark, warehouse_dir)
    warehouse.replace(
        tables.KEYLESS_TRANSFERS, versions.get_rows_missing_key(models.raw_transfers)
    )
    return versions.get_latest_events(models.raw_transfers)


def valued_transfers(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    from_merged_events: bool = False,
) -> DataFrame:
    """Value each unique event at its daily price and the last published exchange rate.

    Events come from the deduplicated raw transfers or, with ``from_merged_events``, the table that
    ``merge_transfer_exports`` maintains. The fact is written only if ``warehouse_dir`` is set.
    Reports run against that folder reuse it as long as its inputs are unchanged.
    """
    models = Models.over(spark, data_dir)
    fact = tables.VERSIONED_VALUED_FACT
    lineage = Lineage.of_inputs(models.store, fact) if warehouse_dir else None
    valued_df = models.versioned(
        models.read(tables.TRANSFER_EVENTS) if from_merged_events else None
    )
    if lineage:
        if from_merged_events:
            # The merged table may lack newer raw rows; reset the watermark to reprocess them all.
            lineage = Lineage(lineage.fact, lineage.source, lineage.inputs)
        valued_df = builds.write_fact(
            Warehouse(spark, warehouse_dir), fact, lineage, valued_df
        )
    return valued_df.drop("loaded_at")
