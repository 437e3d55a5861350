"""Data quality audits for missing, inflated, mispriced and late-arriving data."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    first,
    greatest,
    lit,
    lower,
    regexp_replace,
    struct,
    to_json,
    when,
    xxhash64,
)

from crosstally.functions.columns import all_not_null
from crosstally.functions.dates import whole_periods
from crosstally.functions.measures import date_span, transfer_count
from crosstally.functions.tokens import ZERO_ADDRESS
from crosstally.operators.joins import lookup_join
from crosstally.operators.median import exact_median
from crosstally.operators.tokens import deduplicate_token_decimals
from crosstally.scratch import snapshot
from crosstally.tables import EVENT_KEY

_TOKEN_KEY = ["source_chain", "token_address"]


def unmapped_chains(transfers: DataFrame, chain_ids: DataFrame) -> DataFrame:
    """Find source chain names and destination chain IDs that are missing from ``chain_ids``."""

    def unpivot_chains(
        df: DataFrame, name_col: str, id_col: str, *extra_cols: str
    ) -> DataFrame:
        chain_keys = df.selectExpr(
            f"{name_col} AS source", f"string({id_col}) AS destination", *extra_cols
        )
        return chain_keys.unpivot(
            list(extra_cols), ["source", "destination"], "side", "missing_key"
        )

    return (
        unpivot_chains(transfers, "source_chain", "destination_chain_id", "block_date")
        .filter("missing_key IS NOT NULL")
        .groupBy("side", "missing_key")
        .agg(count("*").alias("row_count"), *date_span("block_date"))
        .join(
            unpivot_chains(chain_ids, "chain_name", "chain_id"),
            ["side", "missing_key"],
            "left_anti",
        )
    )


def unpriced_rate(fact: DataFrame) -> DataFrame:
    """Compute daily null counts and null rates for the fact table's USD and EUR volumes."""
    return (
        fact.groupBy("block_date")
        .agg(
            transfer_count(),
            expr("count_if(volume_usd IS NULL) AS unpriced_count"),
            expr("count_if(volume_eur IS NULL) AS missing_eur_count"),
        )
        .selectExpr(
            "*",
            "unpriced_count / transfer_count AS unpriced_rate",
            "missing_eur_count / transfer_count AS missing_eur_rate",
        )
    )


def unpriced_causes(valued_transfers: DataFrame, prices: DataFrame) -> DataFrame:
    """Count transfers with a null USD volume by token and first matching cause.

    Transfers are aggregated before checking coverage in the daily ``prices``, so the joins
    process one row per token instead of one per transfer.
    """
    transfer_cause = when(col("price_usd").isNotNull(), "bad amount").when(
        ~all_not_null(*_TOKEN_KEY, "block_date"), "missing key"
    )
    unpriced = (
        valued_transfers.filter("volume_usd IS NULL")
        .groupBy(*_TOKEN_KEY, transfer_cause.alias("own_cause"))
        .agg(transfer_count(), *date_span("block_date"))
    )
    priced_tokens = prices.selectExpr(
        "chain AS source_chain", "token_address", "true AS token_is_priced"
    ).distinct()
    priced_chains = prices.selectExpr(
        "chain AS source_chain", "true AS chain_is_priced"
    ).distinct()
    feed_cause = (
        when(col("chain_is_priced").isNull(), "chain not covered")
        .when(col("token_address") == ZERO_ADDRESS, "no native token mapping")
        .when(col("token_is_priced").isNull(), "token never priced")
        .otherwise("no price that day")
    )
    return (
        lookup_join(
            unpriced.join(priced_tokens, _TOKEN_KEY, "left"),
            priced_chains,
            ["source_chain"],
        )
        .withColumn("cause", coalesce("own_cause", feed_cause))
        .select(*_TOKEN_KEY, "cause", "transfer_count", "first_date", "last_date")
    )


def audit_fact_fanout(fact: DataFrame, valued_transfers: DataFrame) -> DataFrame:
    """Compare enriched fact row counts and USD volume to deduplicated events, per chain and day."""
    key = ["source_chain", "block_date"]
    fact_totals = fact.groupBy(*key).agg(
        count("*").alias("fact_rows"), F.sum("volume_usd").alias("fact_volume_usd")
    )
    event_totals = valued_transfers.groupBy(*key).agg(
        count("*").alias("event_count"), F.sum("volume_usd").alias("event_volume_usd")
    )
    return (
        lookup_join(fact_totals, event_totals, key, match_nulls=True)
        .fillna({"event_count": 0})
        .selectExpr(
            *key,
            "fact_rows",
            "event_count",
            "fact_rows - event_count AS extra_rows",
            "fact_volume_usd",
            "event_volume_usd",
            "try_divide(fact_volume_usd, event_volume_usd) AS inflation_factor",
        )
    )


def suspect_token_decimals(
    valued_transfers: DataFrame,
    token_decimals: DataFrame,
    min_usd: float,
    max_usd: float,
) -> DataFrame:
    """Compute the median USD transfer volume of each token that uses default decimals.

    Incorrect decimals scale all of a token's volumes by a power of ten, so a median outside
    ``min_usd`` to ``max_usd`` flags the token as suspect.
    """
    priced = valued_transfers.filter("volume_usd > 0").select(*_TOKEN_KEY, "volume_usd")
    missing_decimals = snapshot(
        lookup_join(
            priced,
            deduplicate_token_decimals(token_decimals),
            ["token_address"],
            "left_anti",
        )
    )
    return (
        exact_median(missing_decimals, _TOKEN_KEY, "volume_usd", "median_volume_usd")
        .withColumnRenamed("value_count", "transfer_count")
        .withColumn("is_suspect", ~col("median_volume_usd").between(min_usd, max_usd))
    )


def late_arrival_profile(raw: DataFrame) -> DataFrame:
    """Count events by chain and whole days from block time to first load, with cumulative share."""
    events = (
        raw.filter(all_not_null(*EVENT_KEY, "evt_block_time"))
        .groupBy("chain", *EVENT_KEY)
        .agg(
            expr("min(loaded_at) - min(evt_block_time) AS delay"),
            expr("max(loaded_at) > min(loaded_at) AS was_redelivered"),
        )
    )
    days_late = greatest(whole_periods(col("delay"), timedelta(days=1)), lit(0))
    chain_window = Window.partitionBy("chain")
    cumulative_count = F.sum("event_count").over(chain_window.orderBy("days_late"))
    return (
        events.groupBy("chain", days_late.cast("int").alias("days_late"))
        .agg(
            count("*").alias("event_count"),
            count_if("was_redelivered").alias("redelivered_count"),
        )
        .withColumn(
            "cumulative_share",
            cumulative_count / F.sum("event_count").over(chain_window),
        )
    )


def event_revisions(raw: DataFrame) -> DataFrame:
    """Find events delivered more than once and report the most severe change between versions.

    Versions are compared by 64-bit hashes to avoid shuffling payloads.
    """

    def has_changed(*columns: str) -> Column:
        fingerprint = xxhash64(to_json(struct(*columns)))
        return F.min(fingerprint) != F.max(fingerprint)

    block_cols = ["chain", "evt_block_date", "evt_block_time", "evt_block_number"]
    transaction_cols = ["contract_address", "evt_tx_from", "evt_tx_to", "evt_tx_index"]
    revision = (
        when(has_changed(*block_cols), "block changed")
        .when(has_changed("bridgedata"), "payload changed")
        .when(has_changed(*transaction_cols), "transaction changed")
        .when(F.min("loaded_at") < F.max("loaded_at"), "redelivered")
        .otherwise("exact repeat")
    )
    return (
        raw.filter(all_not_null(*EVENT_KEY))
        .groupBy(*EVENT_KEY)
        .agg(
            count("*").alias("delivery_count"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
            revision.alias("revision"),
        )
        .filter("delivery_count > 1")
    )


def reused_transaction_ids(transfers: DataFrame) -> DataFrame:
    """Find payload transaction IDs shared by multiple events. Input must be deduplicated."""
    return (
        transfers.filter("transaction_id IS NOT NULL")
        .groupBy("transaction_id")
        .agg(count("*").alias("event_count"), *date_span("block_date"))
        .filter("event_count > 1")
    )


def name_variants(transfers: DataFrame) -> DataFrame:
    """Find case and surrounding-whitespace variants of chain, bridge and integrator names.

    Names are matched exactly everywhere, so variants undercount the most frequent spelling.
    """
    trimmed_name = regexp_replace("name", r"\A[\s\x85\p{Z}]+|[\s\x85\p{Z}]+\z", "")
    name_window = Window.partitionBy("column_name", lower(trimmed_name))
    canonical_name = first("name").over(
        name_window.orderBy(desc("transfer_count"), "name")
    )
    return (
        transfers.unpivot(
            [], ["source_chain", "bridge_name", "integrator"], "column_name", "name"
        )
        .groupBy("column_name", "name")
        .agg(transfer_count())
        .withColumn("usual_name", canonical_name)
        .filter("name != usual_name")
    )
