"""Trace funds between wallets: multi-hop journeys, owner clusters, PageRank and reachability."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    expr,
    floor,
    greatest,
    least,
    lit,
    ln,
    lower,
    min_by,
    monotonically_increasing_id,
    nullif,
    struct,
)

from crosstally.functions.columns import all_not_null, is_finite
from crosstally.functions.measures import total_volume_usd, transfer_count
from crosstally.operators import graphs
from crosstally.operators.joins import asof_join, lookup_join
from crosstally.scratch import snapshot


def multi_hop_journeys(
    transfers: DataFrame, chain_ids: DataFrame, max_wait: timedelta
) -> DataFrame:
    """Return the first transfer in each transfer's journey and the number of hops from it.

    A transfer's predecessor is the latest earlier transfer within ``max_wait`` that paid its
    sender on its source chain. ``transfers`` must contain unpacked, deduplicated events.
    """
    events = _assign_node_ids(
        transfers.withColumn("sender", lower("tx_from")), chain_ids
    )
    roots = graphs.find_forest_roots(_find_predecessors(events, max_wait))
    origin_cols = ["tx_hash", "log_index", "source_chain"]
    origins = events.select(
        col("node").alias("root"), struct(*origin_cols).alias("origin")
    )
    hop_origins = lookup_join(roots, origins, ["root"], "inner")
    return (
        events.join(hop_origins, "node", "left")
        .withColumn("origin", coalesce("origin", struct(*origin_cols)))
        .selectExpr(
            "tx_hash",
            "log_index",
            "origin.tx_hash AS origin_tx_hash",
            "origin.log_index AS origin_log_index",
            "origin.source_chain AS origin_chain",
            "coalesce(depth, 0) AS hop_number",
        )
    )


def journey_adjusted_volume(
    valued: DataFrame, chain_ids: DataFrame, max_wait: timedelta
) -> DataFrame:
    """Split each chain's daily USD volume into new and forwarded funds.

    Forwarded volume is capped at the parent transfer's known volume. If its children total more,
    the parent's volume is allocated pro rata and the remainder counts as new.
    """
    events = _assign_node_ids(valued, chain_ids, "block_date", "volume_usd")
    volumes = events.select("node", "volume_usd")
    hops = snapshot(_find_predecessors(events, max_wait).join(volumes, "node"))
    forwarded_shares = (
        hops.groupBy("parent")
        .agg(F.sum("volume_usd").alias("sent_on"))
        .join(volumes.toDF("parent", "delivered"), "parent")
        .selectExpr(
            "parent", "least(coalesce(try_divide(delivered, sent_on), 0), 1) AS share"
        )
    )
    return (
        events.join(
            lookup_join(hops.drop("volume_usd"), forwarded_shares, ["parent"]),
            "node",
            "left",
        )
        .groupBy("source_chain", "block_date")
        .agg(
            transfer_count(),
            count("parent").alias("onward_transfer_count"),
            total_volume_usd(),
            expr("sum(volume_usd * (1 - coalesce(share, 0))) AS new_volume_usd"),
            expr("sum(volume_usd * coalesce(share, 0)) AS onward_volume_usd"),
        )
    )


def return_transfers(
    valued: DataFrame, chain_ids: DataFrame, max_wait: timedelta, tolerance: float
) -> DataFrame:
    """Find round trips: transfers that send a similar value back between the same wallets and chains.

    Each transfer is matched to the latest earlier transfer in the opposite direction within
    ``max_wait``, in the same or an adjacent size band. Neither USD volume may exceed the other by
    more than the relative ``tolerance``. Only the earliest return per outbound transfer is kept.
    """
    max_ratio = lit(1.0 + tolerance)
    banded_transfers = valued.filter(
        (col("volume_usd") > 0) & is_finite(col("volume_usd"))
    ).withColumn("band", floor(ln("volume_usd") / ln(max_ratio)))
    cross_chain_transfers = _assign_node_ids(
        banded_transfers, chain_ids, "volume_usd", "band"
    ).filter("chain_id != destination_chain_id")
    join_keys = ["sender", "receiver", "chain_id", "destination_chain_id", "band"]
    outbound_candidates = (
        cross_chain_transfers.withColumn(
            "band", expr("explode(sequence(band - 1, band + 1))")
        )
        .groupBy(
            col("receiver").alias("sender"),
            col("sender").alias("receiver"),
            col("destination_chain_id").alias("chain_id"),
            col("chain_id").alias("destination_chain_id"),
            "band",
            col("block_time").alias("outbound_time"),
        )
        .agg(F.min(struct("tx_hash", "log_index", "volume_usd")).alias("outbound"))
    )
    matched = asof_join(
        cross_chain_transfers,
        outbound_candidates,
        join_keys,
        "block_time",
        "outbound_time",
        max_wait,
        strictly_before=True,
    )
    return_volume = col("volume_usd")
    outbound_volume = col("outbound.volume_usd")
    return (
        matched.filter(
            (return_volume <= outbound_volume * max_ratio)
            & (outbound_volume <= return_volume * max_ratio)
        )
        .groupBy("outbound", "outbound_time")
        .agg(
            expr(
                "min(struct(block_time, tx_hash, log_index, sender, volume_usd)) AS back"
            )
        )
        .selectExpr(
            "back.tx_hash",
            "back.log_index",
            "back.block_time",
            "back.sender",
            "back.volume_usd",
            "outbound.tx_hash AS outbound_tx_hash",
            "outbound.log_index AS outbound_log_index",
            "outbound_time",
            "outbound.volume_usd AS outbound_volume_usd",
        )
    )


def _assign_node_ids(
    transfers: DataFrame, chain_ids: DataFrame, *extra_cols: str
) -> DataFrame:
    """Assign each event a compact surrogate key, ``node``, and snapshot to keep it stable."""
    source_ids = chain_ids.selectExpr("chain_name AS source_chain", "chain_id")
    return snapshot(
        transfers.join(source_ids, "source_chain", "left").select(
            monotonically_increasing_id().alias("node"),
            "tx_hash",
            "log_index",
            "block_time",
            "source_chain",
            "chain_id",
            "sender",
            "receiver",
            col("destination_chain_id").cast("bigint"),
            *extra_cols,
        )
    )


def _find_predecessors(events: DataFrame, max_wait: timedelta) -> DataFrame:
    """Find the ``parent`` of each ``node`` that has one, breaking ties by smallest event key."""
    join_keys = ["sender", "chain_id"]
    outgoing = events.select("node", *join_keys, "block_time").filter(
        all_not_null(*join_keys, "block_time")
    )
    incoming = events.groupBy(
        col("receiver").alias("sender"),
        col("destination_chain_id").alias("chain_id"),
        col("block_time").alias("arrived_at"),
    ).agg(min_by("node", struct("tx_hash", "log_index")).alias("parent"))
    matched = asof_join(
        outgoing,
        incoming,
        join_keys,
        "block_time",
        "arrived_at",
        max_wait,
        strictly_before=True,
    )
    return matched.filter("parent IS NOT NULL").select("node", "parent")


def wallet_clusters(transfers: DataFrame, max_neighbours: int) -> DataFrame:
    """Cluster wallets by payment graph component, using the smallest address as the cluster ID.

    A wallet with more than ``max_neighbours`` counterparties is treated as a service, such as a
    relayer or a deposit hub. Its edges are ignored because they do not imply common ownership.
    """
    sender = _null_if_empty(lower("tx_from"))
    receiver = _null_if_empty(col("receiver"))
    # If one address is null, the other forms a self-loop so it still appears in the output.
    pairs = snapshot(
        transfers.select(
            least(sender, receiver).alias("src"),
            greatest(sender, receiver).alias("dst"),
        )
        .filter("src IS NOT NULL")
        .distinct()
    )
    wallets = snapshot(
        graphs.add_reverse_edges(pairs)
        .groupBy(col("src").alias("wallet"))
        .agg((expr("count_if(src != dst)") > max_neighbours).alias("is_service"))
    )
    service_wallets = wallets.filter("is_service").select("wallet")
    edges = pairs.filter("src != dst")
    for endpoint in ("src", "dst"):
        edges = lookup_join(
            edges, service_wallets.toDF(endpoint), [endpoint], "left_anti"
        )

    members = snapshot(graphs.connected_components(snapshot(edges))).toDF(
        "wallet", "component"
    )
    clusters = members.groupBy("component").agg(
        F.min("wallet").alias("cluster_id"), count("*").alias("cluster_size")
    )
    return wallets.join(
        lookup_join(members, clusters, ["component"]), "wallet", "left"
    ).selectExpr(
        "wallet",
        "coalesce(cluster_id, wallet) AS cluster_id",
        "coalesce(cluster_size, 1) AS cluster_size",
        "is_service",
    )


def rank_wallets_by_flow(
    valued: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute each wallet's PageRank on the payment graph, weighting edges by USD volume."""
    payment_edges = (
        valued.filter(
            "volume_usd > 0 AND sender != receiver AND sender != '' AND receiver != ''"
        )
        .groupBy(col("sender").alias("src"), col("receiver").alias("dst"))
        .agg(F.sum("volume_usd").alias("weight"))
    )
    ranks = graphs.page_rank(payment_edges, iterations, damping)
    return ranks.toDF("wallet", "flow_rank", "payer_count", "payee_count")


def trace_large_transfers(valued: DataFrame, threshold_usd: float) -> DataFrame:
    """Find wallets that funds from transfers of at least ``threshold_usd`` could have reached.

    The trace propagates through every transfer a wallet sends after it is first reached, with no
    limit on hop count, amount or elapsed time.
    """
    is_large = coalesce(col("volume_usd") >= threshold_usd, lit(False))
    transfers = snapshot(
        valued.filter("block_time IS NOT NULL AND receiver != ''").select(
            "sender", "receiver", "block_time", is_large.alias("is_large")
        )
    )
    earliest_arrivals = graphs.find_earliest_arrivals(
        transfers.filter("is_large").selectExpr(
            "receiver AS node", "block_time AS reached_at"
        ),
        transfers.filter("NOT is_large").selectExpr(
            "sender AS src", "receiver AS dst", "block_time AS time"
        ),
    )
    return (
        lookup_join(
            transfers, earliest_arrivals.toDF("sender", "sender_reached_at"), ["sender"]
        )
        .filter("is_large OR sender_reached_at < block_time")
        .groupBy(col("receiver").alias("wallet"))
        .agg(
            F.min("block_time").alias("reached_at"),
            count("*").alias("traced_count"),
            bool_or("is_large").alias("is_direct"),
        )
    )


def _null_if_empty(column: Column) -> Column:
    return nullif(column, lit(""))
