"""Data quality test suite for the staging views, the fact and the marts."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from crosstally import tables
from crosstally.operators import checks
from crosstally.operators.checks import Check, Verdict
from crosstally.plans.models import Models
from crosstally.plans.running import log
from crosstally.sources.warehouse import Warehouse
from crosstally.tables import Table

# Labels documented by the sentiment service.
SENTIMENT_LABELS = ("Extreme Fear", "Fear", "Neutral", "Greed", "Extreme Greed")

_EVENT_COLUMNS = ("tx_hash", "log_index", "block_time", "block_date", "source_chain")
_TRANSFER_COLUMNS = (
    *_EVENT_COLUMNS,
    "sending_asset_id",
    "is_native_token",
    "bridge_name",
)

REQUIRED_COLUMNS = {
    "stg_transfers": _TRANSFER_COLUMNS,
    "stg_token_prices": (
        "chain",
        "token_address",
        "price_date",
        "price_usd",
        "decimals",
    ),
    "stg_eur_rates": ("rate_date", "usd_to_eur"),
    "stg_fear_greed": ("fear_greed_date", "fear_greed_score", "fear_greed_label"),
    tables.ENRICHED_FACT.name: _TRANSFER_COLUMNS,
    tables.VALUED_FACT.name: (
        *_EVENT_COLUMNS,
        "token_address",
        "is_native_token",
        "bridge_name",
    ),
    tables.CHAIN_MART.name: ("source_chain", "block_date", "transfer_count"),
    tables.BRIDGE_MART.name: ("bridge_name", "block_date", "transfer_count"),
    tables.INTEGRATOR_MART.name: ("integrator", "block_date", "transfer_count"),
}

GRAINS = {
    "stg_transfers": ("tx_hash", "log_index"),
    "stg_token_prices": tables.PRICE_KEY,
    "stg_eur_rates": ("rate_date",),
    "stg_fear_greed": ("fear_greed_date",),
    tables.ENRICHED_FACT.name: ("tx_hash", "log_index"),
}


class QualityError(Exception):
    """Raised in strict mode when any data test has status ERROR."""


def business_rules() -> dict[str, Column]:
    """Return the rules that every fact row must satisfy.

    NaN passes ``non_negative_amount`` because Spark orders it above zero.
    """
    return {
        "non_negative_amount": col("amount_adjusted") >= 0,
        "date_matches_time": col("block_date") == col("block_time").cast("date"),
        "score_in_range": col("fear_greed_score").between(0, 100),
    }


def accepted_chains(models: Models) -> DataFrame:
    """Return the valid source chains, including those the price service does not support."""
    return models.read(tables.CHAIN_PLATFORMS).select("chain")


def run_suite(
    models: Models,
    warehouse: Warehouse,
    fact: Table,
    model_dfs: dict[str, DataFrame],
    strict: bool,
) -> DataFrame:
    """Test the staging views, fact and marts, keyed by name, then write and log the results."""
    suite = [
        *(
            Check(name, column, "not_null")
            for name in model_dfs
            for column in REQUIRED_COLUMNS[name]
        ),
        # The price service does not cover every token, so gaps are tracked but tolerated.
        Check(fact.name, "volume_usd", "not_null", severity="WARN"),
        Check("stg_eur_rates", "rate_date", "unique"),
        Check("stg_fear_greed", "fear_greed_date", "unique"),
        Check(
            "stg_transfers",
            "source_chain",
            "accepted_values",
            accepted=accepted_chains(models),
        ),
        Check(
            "stg_fear_greed",
            "fear_greed_label",
            "accepted_values",
            accepted=SENTIMENT_LABELS,
        ),
    ]
    warehouse.replace(tables.QUALITY_REPORT, checks.quality_report(model_dfs, suite))
    report_df = warehouse.read(tables.QUALITY_REPORT)
    verdict = Verdict.of(report_df)
    log.log(logging.INFO if verdict.passed else logging.ERROR, "data tests %s", verdict)
    if strict and not verdict.passed:
        raise QualityError(
            f"data tests {verdict}; see {warehouse.path(tables.QUALITY_REPORT)}"
        )
    return report_df
