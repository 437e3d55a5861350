"""Data profiling of the raw tables, for exploring a new export and verifying a load."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    expr,
    inline,
    lit,
    reverse,
)

from crosstally.functions.columns import evaluate_once
from crosstally.functions.json_text import json_members, json_skeleton
from crosstally.functions.measures import (
    combined_date_span,
    date_span,
    sum_columns,
    transfer_count,
)
from crosstally.functions.tokens import ZERO_ADDRESS
from crosstally.operators.joins import union_all
from crosstally.operators.market_data import filter_valid_rates
from crosstally.operators.staging import with_payload


def transfers_per_chain(raw_df: DataFrame) -> DataFrame:
    """Count raw events per source chain, in descending order."""
    return (
        raw_df.groupBy("chain")
        .agg(transfer_count())
        .orderBy(*transfer_count_sort_keys("chain"))
    )


def token_frequency(raw_df: DataFrame) -> DataFrame:
    """Count raw events per chain and unnormalized asset address, to expose format variations."""
    return _count_by_member(raw_df, "sendingAssetId", "token_address", "chain").orderBy(
        asc_nulls_last("chain"), *transfer_count_sort_keys("token_address")
    )


def native_transfers_per_chain(raw_df: DataFrame) -> DataFrame:
    """Count raw native token (zero address) events per chain, in descending order."""
    native_df = with_payload(raw_df, "sendingAssetId").filter(
        col("payload.sendingAssetId") == ZERO_ADDRESS
    )
    return transfers_per_chain(native_df).withColumnRenamed(
        "transfer_count", "native_token_transfers"
    )


def bridge_frequency(raw_df: DataFrame) -> DataFrame:
    """Count raw events per bridge, in descending order."""
    counts_df = _count_by_member(raw_df, "bridge", "bridge_name")
    return counts_df.orderBy(*transfer_count_sort_keys("bridge_name"))


def top_integrators(raw_df: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` integrators by raw event count, ranking null as its own group."""
    counts_df = _count_by_member(raw_df, "integrator", "integrator")
    return counts_df.orderBy(*transfer_count_sort_keys("integrator")).limit(k)


def transfer_count_sort_keys(tiebreak_col: str) -> list[Column]:
    """Return sort keys: ``transfer_count`` descending, ``tiebreak_col`` ascending, nulls last."""
    return [desc("transfer_count"), asc_nulls_last(tiebreak_col)]


def _count_by_member(
    raw_df: DataFrame, payload_key: str, alias: str, *group_keys: str
) -> DataFrame:
    field = col(f"payload.{payload_key}").alias(alias)
    return (
        with_payload(raw_df, payload_key)
        .groupBy(*group_keys, field)
        .agg(transfer_count())
    )


def payload_field_profile(raw_df: DataFrame) -> DataFrame:
    """Compute the row count and date range for each top-level payload key and JSON type.

    Payloads have few distinct structures, so rows are counted per structure and each is parsed
    once. Duplicate keys use their last value. Malformed payloads have the type ``invalid``.
    """
    structures_df = (
        raw_df.groupBy(json_skeleton(col("bridgedata")).alias("skeleton"))
        .agg(count("*").alias("row_count"), *date_span("evt_block_date"))
        .withColumn("members", evaluate_once(json_members(col("skeleton"))))
        .withColumn("names_backwards", reverse("members.name"))
    )
    deduplicated_fields = expr(
        """filter(members, (member, position) ->
           array_position(names_backwards, member.name) = size(names_backwards) - position)"""
    )
    invalid_placeholder = expr(
        "array(named_struct('name', string(NULL), 'json_type', 'invalid'))"
    )
    return (
        structures_df.select(
            "*", inline(coalesce(deduplicated_fields, invalid_placeholder))
        )
        .groupBy(col("name").alias("field_name"), "json_type")
        .agg(*sum_columns("row_count"), *combined_date_span())
    )


def profile_date_coverage(df: DataFrame, date_col: str) -> DataFrame:
    """Return one row with the total row count, date range and number of distinct dates."""
    return (
        df.groupBy(date_col)
        .count()
        .agg(
            coalesce(F.sum("count"), lit(0)).alias("total_rows"),
            F.min(date_col).alias("earliest"),
            F.max(date_col).alias("latest"),
            count(date_col).alias("days_covered"),
        )
    )


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``row_count`` for each ``table_name``."""
    return union_all(
        df.agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, df in tables.items()
    )


def price_feed_coverage(raw_prices_df: DataFrame) -> DataFrame:
    """Return one row with counts of prices, distinct chains and distinct token addresses."""
    return (
        raw_prices_df.groupBy("chain", "token_address")
        .count()
        .agg(
            coalesce(F.sum("count"), lit(0)).alias("price_rows"),
            count_distinct("chain").alias("chain_count"),
            count_distinct("token_address").alias("token_count"),
        )
    )


def sentiment_distribution(raw_sentiment_df: DataFrame) -> DataFrame:
    """Count rows per sentiment label, in descending order."""
    return (
        raw_sentiment_df.filter("value_classification IS NOT NULL")
        .groupBy("value_classification")
        .agg(count("*").alias("observation_count"))
        .orderBy(desc("observation_count"), "value_classification")
    )


def latest_fx_rate(raw_rates_df: DataFrame) -> DataFrame:
    """Return the latest non-null rate, taking the highest if that date has several."""
    return (
        filter_valid_rates(raw_rates_df)
        .select("rate_date", "usd_to_eur")
        .orderBy(desc("rate_date"), desc("usd_to_eur"))
        .limit(1)
    )
