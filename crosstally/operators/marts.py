"""The three daily marts, built from either the enriched or the valued fact table.

Each is aggregated in two stages. The first has only numeric measures, so Spark can use partial
hash aggregation before the shuffle. String maxima and distinct counts would require sorting or
expanding the fact table, so they run in the second stage on the small pre-aggregated result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    count_distinct,
    desc_nulls_last,
    expr,
    percentile_approx,
    try_divide,
)

from crosstally.functions import measures
from crosstally.operators.joins import lookup_join
from crosstally.operators.median import exact_median
from crosstally.tables import BRIDGE_MART, CHAIN_MART, INTEGRATOR_MART

# Fact table columns required to build the marts.
MART_INPUT_COLUMNS = """
    block_date source_chain bridge_name integrator is_native_token volume_usd volume_eur
    fear_greed_score fear_greed_label
""".split()


def daily_volume_by_chain(fact: DataFrame) -> DataFrame:
    """Aggregate volume, price coverage and native and ERC-20 transfer counts per chain and day."""
    return _build_daily_mart(
        fact,
        "source_chain",
        ["is_native_token"],
        expr("sum(transfer_count - priced_transfer_count) AS unpriced_transfer_count"),
        expr("sum(if(is_native_token, transfer_count, 0)) AS native_token_transfers"),
        expr("sum(if(NOT is_native_token, transfer_count, 0)) AS erc20_transfers"),
    ).select(CHAIN_MART.columns)


def daily_volume_by_bridge(fact: DataFrame, exact: bool = True) -> DataFrame:
    """Aggregate volume, source chain count and median transfer size per bridge and day.

    ``fact`` is read more than once, so it should be materialized. With ``exact=False`` the median
    is approximate, which saves one pass.
    """
    group_keys = ["bridge_name", "block_date"]
    totals_df = _build_daily_mart(
        fact,
        "bridge_name",
        ["source_chain"],
        count_distinct("source_chain").alias("source_chain_count"),
    )
    if exact:
        medians_df = exact_median(fact, group_keys, "volume_usd", "median_volume_usd")
    else:
        approx_median = percentile_approx("volume_usd", 0.5)
        medians_df = fact.groupBy(*group_keys).agg(
            approx_median.alias("median_volume_usd")
        )
    return lookup_join(totals_df, medians_df, group_keys, match_nulls=True).select(
        BRIDGE_MART.columns
    )


def daily_volume_by_integrator(fact: DataFrame) -> DataFrame:
    """Aggregate volume and distinct chain and bridge counts per integrator and day."""
    return _build_daily_mart(
        fact,
        "integrator",
        ["source_chain", "bridge_name"],
        count_distinct("source_chain").alias("chains_used"),
        count_distinct("bridge_name").alias("bridges_used"),
    ).select(INTEGRATOR_MART.columns)


def sort_for_report(mart_df: DataFrame) -> DataFrame:
    """Sort by day, then descending volume. Call after reading, as storage does not keep order."""
    return mart_df.orderBy(
        asc_nulls_last("block_date"), desc_nulls_last("total_volume_usd")
    )


def aggregate_volume(fact: DataFrame, *group_keys: str) -> DataFrame:
    """Aggregate total and priced transfer counts and USD and EUR volume per group."""
    return fact.groupBy(*group_keys).agg(*_volume_measures())


def _volume_measures() -> list[Column]:
    return [
        measures.transfer_count(),
        measures.priced_transfer_count(),
        measures.total_volume_usd(),
        measures.total_volume_eur(),
    ]


def _build_daily_mart(
    fact: DataFrame, dimension: str, extra_keys: list[str], *extra_measures: Column
) -> DataFrame:
    """Pre-aggregate with ``extra_keys``, then roll up the common and extra measures per day."""
    max_score = F.max("fear_greed_score").alias("fear_greed_score")
    preaggregated_df = fact.groupBy(
        dimension, "block_date", "fear_greed_label", *extra_keys
    ).agg(*_volume_measures(), max_score)
    return (
        preaggregated_df.groupBy(dimension, "block_date")
        .agg(
            *measures.sum_columns(
                "transfer_count",
                "priced_transfer_count",
                "total_volume_usd",
                "total_volume_eur",
            ),
            max_score,
            F.max("fear_greed_label").alias("fear_greed_label"),
            *extra_measures,
        )
        .withColumn(
            "avg_volume_usd", try_divide("total_volume_usd", "priced_transfer_count")
        )
    )
