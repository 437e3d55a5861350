"""Jobs that run data quality tests, list violations, and diagnose data gaps and anomalies."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from crosstally import tables
from crosstally.functions.columns import all_not_null
from crosstally.operators import audits, checks, marts, staging, valuation
from crosstally.operators.joins import union_all
from crosstally.plans.modelling.builds import MARTS
from crosstally.plans.models import Models
from crosstally.plans.quality import suite
from crosstally.scratch import snapshot
from crosstally.sources.warehouse import Warehouse


def quality_report(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Run the forty data tests on the eight models and report each as PASS, WARN or ERROR.

    Up-to-date stored models are tested directly; the rest are recomputed. The overall result is
    logged. With ``strict``, an ERROR also raises ``QualityError`` after the report is written.
    """
    models = Models.over(spark, data_dir)
    fact_table = tables.ENRICHED_FACT
    fact_columns = list(
        dict.fromkeys(
            [*suite.REQUIRED_COLUMNS[fact_table.name], *marts.MART_INPUT_COLUMNS]
        )
    )
    views = models.staging_views
    if models.has_current(fact_table):
        fact_df = models.read(fact_table)
    else:
        # Snapshot so that payloads are parsed once for both the staging tests and the fact.
        staging_columns = [
            name
            for name in models.stg_transfers.columns
            if name in {*fact_columns, "amount_raw"}
        ]
        views["stg_transfers"] = snapshot(models.stg_transfers.select(staging_columns))
        fact_df = snapshot(
            valuation.enrich_transfers(*views.values()).select(fact_columns)
        )
    mart_dfs = {
        table: (
            models.read(table)
            if models.has_current(table, fact_table)
            else build(fact_df)
        )
        for table, build in MARTS.items()
    }
    model_dfs = views | {
        table.name: df for table, df in {fact_table: fact_df, **mart_dfs}.items()
    }
    warehouse = Warehouse.for_output(spark, warehouse_dir)
    return suite.run_suite(models, warehouse, fact_table, model_dfs, strict)


def transfer_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List not-null violations in the staged transfers, one row per transfer and null column."""
    rules = {
        column: all_not_null(column)
        for column in suite.REQUIRED_COLUMNS["stg_transfers"]
    }
    transfers_df = Models.over(spark, data_dir).stg_transfers
    return _select_violation_columns(
        checks.check_rules(transfers_df, rules, "column_name"), "column_name"
    )


def business_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List fact rows with a negative amount, date/timestamp mismatch or out-of-range score."""
    fact_df = Models.over(spark, data_dir).enriched()
    return _select_violation_columns(
        checks.check_rules(fact_df, suite.business_rules(), "rule_name"), "rule_name"
    )


def _select_violation_columns(violations_df: DataFrame, name_column: str) -> DataFrame:
    return violations_df.select(
        name_column, "tx_hash", "log_index", "source_chain", "block_date"
    )


def duplicate_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate keys in the staging models and the enriched fact."""
    models = Models.over(spark, data_dir)
    model_dfs = {**models.staging_views, tables.ENRICHED_FACT.name: models.enriched()}
    max_key_columns = max(map(len, suite.GRAINS.values()))

    def find_duplicate_keys(model_name: str, key: tuple[str, ...]) -> DataFrame:
        padded_key = [*key, *["NULL"] * (max_key_columns - len(key))]
        return checks.check_unique(model_dfs[model_name], *key).selectExpr(
            f"'{model_name}' AS model_name",
            *(
                f"string({expr}) AS key_{index}"
                for index, expr in enumerate(padded_key, start=1)
            ),
            "row_count",
        )

    return union_all(
        find_duplicate_keys(name, key) for name, key in suite.GRAINS.items()
    )


def accepted_value_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the chain names and sentiment labels that are not among the accepted values."""
    models = Models.over(spark, data_dir)
    tests = [
        (models.stg_transfers, "source_chain", suite.accepted_chains(models)),
        (models.stg_fear_greed, "fear_greed_label", suite.SENTIMENT_LABELS),
    ]
    return union_all(
        checks.check_accepted_values(df, column, accepted_values).selectExpr(
            f"'{column}' AS column_name", f"{column} AS bad_value", "row_count"
        )
        for df, column, accepted_values in tests
    )


def unmapped_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the source chains and destination IDs that are missing from the chain lookup."""
    models = Models.over(spark, data_dir)
    transfers_df = staging.unpack_transfers(models.raw_transfers, parse_once=True)
    return audits.unmapped_chains(transfers_df, models.read(tables.CHAIN_IDS))


def source_freshness(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = datetime(2026, 2, 1, 6),
    transfer_limit_hours: float = 24,
    feed_limit_hours: float = 96,
) -> DataFrame:
    """Flag the raw tables, and individual chains within them, that are stale at ``as_of``.

    Daily feeds use a longer threshold to allow for a weekend plus a holiday.
    """
    warehouse = Warehouse(spark, data_dir)
    sources = [
        (tables.RAW_TRANSFERS, "evt_block_time", transfer_limit_hours, ["chain"]),
        (tables.RAW_TOKEN_PRICES, "price_date", feed_limit_hours, ["chain"]),
        (tables.RAW_EUR_RATES, "rate_date", feed_limit_hours, []),
        (tables.RAW_FEAR_GREED, "index_date", feed_limit_hours, []),
    ]
    return union_all(
        checks.check_freshness(
            warehouse.read(table),
            time_column,
            as_of,
            timedelta(hours=limit_hours),
            group_by,
        ).select(
            lit(table.name).alias("table_name"),
            F.expr("chain" if group_by else "string(NULL) AS chain"),
            "newest",
            "age_hours",
            "is_stale",
        )
        for table, time_column, limit_hours, group_by in sources
    )


def unpriced_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily share of fact rows missing a USD volume or a EUR volume."""
    return audits.unpriced_rate(Models.over(spark, data_dir).enriched())


def unpriced_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down unpriced transfers by token and cause."""
    models = Models.over(spark, data_dir)
    return audits.unpriced_causes(models.valued(), models.daily_prices)


def fact_inflation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure fact overcounting per chain and day caused by duplicate events, prices and rates."""
    models = Models.over(spark, data_dir)
    return audits.audit_fact_fanout(models.enriched(), models.valued())


def suspect_token_decimals(
    spark: SparkSession,
    data_dir: str,
    min_usd: float = 0.001,
    max_usd: float = 100_000_000,
) -> DataFrame:
    """Find tokens that are likely misvalued because they fell back to the default decimals."""
    models = Models.over(spark, data_dir)
    return audits.suspect_token_decimals(
        models.valued(), models.token_decimals, min_usd, max_usd
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure event ingestion lag to help size the refresh lookback window."""
    return audits.late_arrival_profile(Models.over(spark, data_dir).raw_transfers)


def event_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish harmless duplicate events from corrections that change reported figures."""
    return audits.event_revisions(Models.over(spark, data_dir).raw_transfers)


def reused_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List transfer IDs shared by multiple events, which break reconciliation with partners."""
    return audits.reused_transaction_ids(Models.over(spark, data_dir).transfers)


def name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants that split a chain, bridge or integrator across mart rows."""
    raw_df = Models.over(spark, data_dir).raw_transfers
    return audits.name_variants(staging.unpack_transfers(raw_df, parse_once=True))
