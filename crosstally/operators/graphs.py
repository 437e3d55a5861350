"""Iterative graph algorithms over edge tables with the columns ``src`` and ``dst``.

Each iteration joins, aggregates and snapshots the result. This truncates lineage, so losing an
executor costs at most one iteration. Snapshots are released once superseded.
No algorithm collects a node's neighbours into an adjacency list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
    xxhash64,
    zeroifnull,
)

from crosstally.operators.joins import lookup_join, union_all
from crosstally.scratch import measured_snapshot, release_snapshots, snapshot


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions."""
    return edges.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)")


def to_undirected(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate edges regardless of direction."""
    return (
        edges.filter("src != dst")
        .selectExpr("least(src, dst) AS src", "greatest(src, dst) AS dst")
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` label to each ``node`` of an undirected graph (see ``to_undirected``).

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020): each node picks the node with
    the smallest hash among itself and its neighbours, and these representatives form the next graph.
    The graph shrinks geometrically, so even long paths take a logarithmic number of iterations.
    """
    mappings = []
    while True:
        priority = struct(xxhash64("candidate", lit(len(mappings))), "candidate")
        mapping = snapshot(
            add_reverse_edges(edges)
            .selectExpr("src AS node", "explode(array(src, dst)) AS candidate")
            .groupBy("node")
            .agg(min_by("candidate", priority).alias("component"))
        )
        contracted_edges = to_undirected(
            _relabel(_relabel(edges, "src", mapping), "dst", mapping)
        )
        contracted_edges, edge_count = measured_snapshot(contracted_edges, count("*"))
        if mappings:
            release_snapshots(edges)
        mappings.append(mapping)
        edges = contracted_edges
        if not edge_count:
            break

    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = _relabel(mapping, "component", labels)
    return labels


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving unlabelled nodes unchanged."""
    labelled = lookup_join(df, labels.toDF(column, "label"), [column])
    return labelled.withColumn(column, coalesce("label", column)).drop("label")


def find_forest_roots(links: DataFrame) -> DataFrame:
    """Find the ``root`` and ``depth`` of each ``node`` that has a ``parent``.

    Uses pointer jumping: each iteration replaces a node's pointer with its ancestor's, doubling
    the distance covered. Pointers that have reached their root are no longer updated. ``links``
    must have one row per node and no cycles.
    """
    initial_pointers = links.selectExpr(
        "node", "parent AS root", "1 AS depth", "false AS is_settled"
    )
    pointers = snapshot(initial_pointers)
    resolved_batches = []
    while True:
        unresolved = pointers.filter("NOT is_settled")
        ancestor_pointers = union_all([unresolved, *resolved_batches]).toDF(
            "root", "next", "next_depth", "is_final"
        )
        next_pointers = lookup_join(unresolved, ancestor_pointers, ["root"]).selectExpr(
            "node",
            "coalesce(next, root) AS root",
            "depth + coalesce(next_depth, 0) AS depth",
            "coalesce(is_final, true) AS is_settled",
        )
        next_pointers, unresolved_count = measured_snapshot(
            next_pointers, expr("count_if(NOT is_settled)")
        )
        release_snapshots(pointers)
        if not unresolved_count:
            return union_all([next_pointers, *resolved_batches]).drop("is_settled")
        resolved_batches.append(snapshot(next_pointers.filter("is_settled")))
        pointers = next_pointers


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute weighted PageRank, returning ``rank``, ``in_degree`` and ``out_degree`` per ``node``.

    ``edges`` must be distinct and have a positive ``weight``. Dangling nodes distribute their
    rank uniformly. A rank is ``base_rank + damping * inflow``, where ``base_rank`` is the same for
    all nodes, so an iteration only has to store the inflows and observe their sum.
    """
    edges = snapshot(edges)
    nodes, node_count = measured_snapshot(_index_nodes(edges), count("*"))
    normalized_edges = snapshot(_normalize_edge_weights(edges, nodes))
    collapsed_edges = snapshot(_collapse_sources_and_sinks(normalized_edges))
    release_snapshots(edges)

    base_rank = uniform_share = 1 / max(node_count, 1)
    inflows = nodes.selectExpr("id", "0D AS inflow").limit(0)
    damped_inflow = zeroifnull("inflow") * damping
    for remaining_iterations in reversed(range(iterations)):
        # Nodes with no incoming edges have no inflow, so their edges can skip the join.
        current_edges = collapsed_edges if remaining_iterations else normalized_edges
        previous_inflows = inflows
        inflows, total_inflow = measured_snapshot(
            lookup_join(current_edges.filter("is_fed"), previous_inflows, ["id"])
            .unionByName(current_edges.filter("NOT is_fed"), allowMissingColumns=True)
            .groupBy(col("target").alias("id"))
            .agg(F.sum((damped_inflow + base_rank) * col("share")).alias("inflow")),
            F.sum("inflow"),
        )
        release_snapshots(previous_inflows)
        # Ranks sum to one, so any rank not propagated along an edge is distributed uniformly.
        base_rank = (1 - damping * (total_inflow or 0)) * uniform_share
    release_snapshots(normalized_edges, collapsed_edges)
    return nodes.join(inflows, "id", "left").select(
        "node", (damped_inflow + base_rank).alias("rank"), "in_degree", "out_degree"
    )


def _index_nodes(edges: DataFrame) -> DataFrame:
    """Compute each node's degrees and total outgoing weight, and assign it a numeric ``id``.

    Using IDs instead of node names makes later shuffles several times smaller.
    """
    return (
        edges.selectExpr(
            "stack(2, src, weight, dst, double(NULL)) AS (node, out_weight)"
        )
        .groupBy("node")
        .agg(
            expr("count_if(out_weight IS NULL) AS in_degree"),
            count("out_weight").alias("out_degree"),
            F.sum("out_weight").alias("out_weight"),
        )
        .withColumn("id", monotonically_increasing_id())
    )


def _normalize_edge_weights(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Compute the transition probability, ``share``, from node ``id`` to node ``target``."""
    sources = nodes.selectExpr(
        "node AS src", "id", "out_weight", "in_degree > 0 AS is_fed"
    )
    targets = nodes.selectExpr(
        "node AS dst", "id AS target", "out_degree > 0 AS leads_on"
    )
    return lookup_join(
        lookup_join(edges, sources, ["src"]), targets, ["dst"]
    ).selectExpr("id", "target", "weight / out_weight AS share", "is_fed", "leads_on")


def _collapse_sources_and_sinks(normalized_edges: DataFrame) -> DataFrame:
    """Collapse all sources (in-degree 0) into one node and all sinks (out-degree 0) into another.

    Sources have equal ranks, and only the total rank of sinks matters before the last iteration.
    Most nodes in a payment graph are sources or sinks.
    """
    return normalized_edges.groupBy(
        "is_fed",
        expr("if(is_fed, id, NULL) AS id"),
        expr("if(leads_on, target, NULL) AS target"),
    ).agg(F.sum("share").alias("share"))


def find_earliest_arrivals(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Find each node's earliest arrival time from the seeds, following edges in strict time order.

    ``seeds`` and the result have ``node`` and ``reached_at``; ``edges`` also have a ``time``.

    The state is a table of temporal edges, each meaning "if ``src`` is reached before ``departs``,
    then ``dst`` is reached at ``arrives``". Confirmed edges are removed from the state. Their
    endpoints form the next iteration's frontier, which avoids rescanning all visited nodes.
    """
    frontiers = [snapshot(seeds.select("node", "reached_at"))]
    temporal_edges = edges.filter("src != dst").selectExpr(
        "src", "dst", "time AS departs", "time AS arrives"
    )
    pending_edges = temporal_edges
    while True:
        incoming_stats = snapshot(
            _aggregate_incoming_edges(pending_edges, frontiers[-1])
        )
        updated_edges, confirmed_count = measured_snapshot(
            _propagate_arrivals(pending_edges, incoming_stats), count_if("holds")
        )
        release_snapshots(temporal_edges, incoming_stats)
        if not confirmed_count:
            release_snapshots(updated_edges)
            return (
                union_all(frontiers)
                .groupBy("node")
                .agg(F.min("reached_at").alias("reached_at"))
            )
        endpoints_expr = "stack(2, src, reached_at, dst, arrives) AS (node, reached_at)"
        frontiers.append(
            snapshot(updated_edges.filter("holds").selectExpr(endpoints_expr))
        )
        temporal_edges = updated_edges
        pending_edges = updated_edges.filter("NOT holds").drop("holds", "reached_at")


def _aggregate_incoming_edges(
    pending_edges: DataFrame, frontier: DataFrame
) -> DataFrame:
    """Aggregate each node's known arrival time and its pending incoming edges."""
    return (
        pending_edges.unionByName(
            frontier.withColumnRenamed("node", "dst"), allowMissingColumns=True
        )
        .groupBy("dst")
        .agg(
            F.min("reached_at").alias("reached_at"),
            expr("if(min(src) = max(src), min(src), NULL) AS only_feeder"),
            F.min("arrives").alias("first_arrival"),
            F.max("arrives").alias("last_arrival"),
            F.max("departs").alias("last_departure"),
        )
    )


def _propagate_arrivals(
    pending_edges: DataFrame, incoming_stats: DataFrame
) -> DataFrame:
    """Confirm edges whose source is reached before departure, and prune unreachable edges.

    If all pending edges into an edge's source come from one predecessor and arrive in time, the
    edge is reachable exactly when the last of them is, so it inherits that edge's ``src`` and
    ``departs``. This path compression halves each linear path per iteration, instead of advancing
    one hop at a time.
    """
    can_compress = "NOT holds AND only_feeder IS NOT NULL AND last_arrival < departs"
    return (
        lookup_join(
            pending_edges, incoming_stats.withColumnRenamed("dst", "src"), ["src"]
        )
        .withColumn("holds", expr("(reached_at < departs) IS TRUE"))
        .withColumn("takes_over", expr(can_compress))
        .filter("holds OR first_arrival < departs")
        .selectExpr(
            "if(takes_over, only_feeder, src) AS src",
            "dst",
            "if(takes_over, last_departure, departs) AS departs",
            "arrives",
            "holds",
            "reached_at",
        )
    )
