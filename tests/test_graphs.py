"""Test graph algorithms against pure Python references, with iteration bounds for long paths."""

import math
import random
from collections import defaultdict
from unittest import mock

import pytest

from crosstally import scratch
from crosstally.operators import graphs
from tests.builders import make_df
from tests.comparing import assert_same_rows

PATH_NODES = list(range(1_000, 1_300))


@pytest.fixture
def iterations():
    """Count iterations by spying on `measured_snapshot`, which is called once per iteration."""
    with mock.patch.object(
        graphs, "measured_snapshot", wraps=graphs.measured_snapshot
    ) as spy:
        yield spy


def random_edges(seed, node_count, edge_count):
    rng = random.Random(seed)
    return [
        (rng.randrange(node_count), rng.randrange(node_count))
        for _ in range(edge_count)
    ]


def test_connected_components_match_set_union_reference(spark, iterations):
    edges = [
        *random_edges(7, 300, 170),
        *zip(PATH_NODES, PATH_NODES[1:]),
        *((-1, -n) for n in range(1, 99)),
    ]
    component_by_node = {}
    for a, b in edges:
        if a != b:
            merged = frozenset(
                {a, b}.union(component_by_node.get(a, ()), component_by_node.get(b, ()))
            )
            component_by_node.update(dict.fromkeys(merged, merged))

    edges_df = graphs.to_undirected(make_df(spark, "src int, dst int", edges))
    actual = defaultdict(list)
    for node, component in graphs.connected_components(edges_df).collect():
        actual[component].append(node)
    assert sorted(map(sorted, actual.values())) == sorted(
        map(sorted, set(component_by_node.values()))
    )
    assert iterations.call_count <= 16


def test_forest_roots_match_parent_traversal_reference(spark, iterations):
    rng = random.Random(8)
    parent_by_node = {node: rng.randrange(node) for node in range(1, 200) if node % 7}
    parent_by_node |= dict(zip(PATH_NODES[1:], PATH_NODES))

    def find_root_and_depth(node):
        depth = 0
        while node in parent_by_node:
            node, depth = parent_by_node[node], depth + 1
        return node, depth

    roots_df = graphs.find_forest_roots(
        make_df(spark, "node int, parent int", parent_by_node.items())
    )
    assert_same_rows(
        roots_df, [(node, *find_root_and_depth(node)) for node in parent_by_node]
    )
    assert iterations.call_count <= 10


def test_page_rank_matches_power_iteration_reference(spark):
    weights = {edge: 1.0 + sum(edge) for edge in random_edges(9, 30, 45)}
    nodes = {node for edge in weights for node in edge}
    out_weights = {
        node: [w for (src, _), w in weights.items() if src == node] for node in nodes
    }
    ranks = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(7):
        dangling_rank = sum(
            rank for node, rank in ranks.items() if not out_weights[node]
        )
        inflow = defaultdict(float)
        for (src, dst), weight in weights.items():
            inflow[dst] += ranks[src] * weight / sum(out_weights[src])
        ranks = {
            n: 0.2 / len(nodes) + 0.8 * (inflow[n] + dangling_rank / len(nodes))
            for n in nodes
        }

    edges_df = make_df(
        spark, "src int, dst int, weight double", [(*e, w) for e, w in weights.items()]
    )
    assert_same_rows(
        graphs.page_rank(edges_df, iterations=7, damping=0.8),
        [
            (n, ranks[n], sum(dst == n for _, dst in weights), len(out_weights[n]))
            for n in nodes
        ],
    )


@pytest.mark.parametrize("edge_count", [400, 1_500])
def test_earliest_arrivals_match_time_ordered_scan_reference(
    spark, iterations, edge_count
):
    rng = random.Random(edge_count)
    edges = [(*edge, rng.randrange(40)) for edge in random_edges(10, 300, edge_count)]
    # Every other hop on the path has two parallel edges with consecutive timestamps.
    edges += [
        (a, b, 2 * a + n)
        for a, b in zip(PATH_NODES, PATH_NODES[1:])
        for n in range(1 + a % 2)
    ]
    edges += [(None, 1, 5), (PATH_NODES[-1], -1, 2 * PATH_NODES[-2])]
    seeds = [(node, rng.randrange(30)) for node in [*range(25), 0, PATH_NODES[0]]]

    arrival_times = defaultdict(lambda: math.inf)
    for node, time in seeds:
        arrival_times[node] = min(arrival_times[node], time)
    for src, dst, time in sorted(edges, key=lambda edge: edge[2]):
        if arrival_times[src] < time:
            arrival_times[dst] = min(arrival_times[dst], time)

    arrivals_df = graphs.find_earliest_arrivals(
        make_df(spark, "node int, reached_at int", seeds),
        make_df(spark, "src int, dst int, time int", edges),
    )
    assert_same_rows(
        arrivals_df, [entry for entry in arrival_times.items() if entry[1] < math.inf]
    )
    assert iterations.call_count <= 12


def test_page_rank_deletes_superseded_snapshots(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(scratch, "_shared_dir", lambda _: str(tmp_path))
    edges_df = make_df(
        spark,
        "src int, dst int, weight double",
        [(1, 2, 1.0), (2, 3, 1.0), (3, 2, 1.0)],
    )
    ranks_df = graphs.page_rank(edges_df, iterations=5, damping=0.8)
    assert len(list(tmp_path.glob("*/snapshot-*"))) == 2
    assert sum(row.rank for row in ranks_df.collect()) == pytest.approx(1)
