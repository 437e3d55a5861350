"""Flows of funds between chains."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from crosstally.functions.measures import sum_columns
from crosstally.operators.marts import aggregate_volume

_ROUTE_KEY = ["source_chain", "destination_chain_id"]


def chain_flows(valued: DataFrame, chain_ids: DataFrame) -> DataFrame:
    """Aggregate transfer counts and volume by route; unknown chains get a null name or ID."""
    route_totals = aggregate_volume(valued, *_ROUTE_KEY)
    measure_cols = [
        column for column in route_totals.columns if column not in _ROUTE_KEY
    ]
    return _resolve_route_chains(route_totals, chain_ids, "left").select(
        *_ROUTE_KEY, "source_chain_id", "destination_chain", *measure_cols
    )


def chain_net_flows(valued: DataFrame, chain_ids: DataFrame) -> DataFrame:
    """Compute daily EUR inflow, outflow, net flow and cumulative net flow per known chain."""
    daily_totals = aggregate_volume(
        valued.filter("volume_eur IS NOT NULL"), *_ROUTE_KEY, "block_date"
    )
    unpivoted_flows = expr(
        """stack(2, source_chain, 0D, total_volume_eur, destination_chain, total_volume_eur, 0D)
           AS (chain_name, inflow_eur, outflow_eur)"""
    )
    cumulative_window = Window.partitionBy("chain_name").orderBy("block_date")
    return (
        _resolve_route_chains(daily_totals, chain_ids, "inner")
        .filter("source_chain != destination_chain")
        .select("block_date", unpivoted_flows)
        .groupBy("chain_name", "block_date")
        .agg(*sum_columns("inflow_eur", "outflow_eur"))
        .withColumn("net_flow_eur", expr("inflow_eur - outflow_eur"))
        .withColumn("cumulative_net_eur", F.sum("net_flow_eur").over(cumulative_window))
    )


def _resolve_route_chains(
    routes: DataFrame, chain_ids: DataFrame, how: str
) -> DataFrame:
    """Look up the source chain's ID and the destination chain's name for each route."""
    source_ids = chain_ids.selectExpr(
        "chain_name AS source_chain", "chain_id AS source_chain_id"
    )
    destination_names = chain_ids.groupBy("chain_id").agg(
        F.min("chain_name").alias("destination_chain")
    )
    return routes.join(source_ids, "source_chain", how).join(
        destination_names, expr("destination_chain_id = chain_id"), how
    )
