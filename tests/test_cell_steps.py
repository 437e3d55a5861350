"""Tests that steps between cells match a brute-force search over each wallet's pairs of moves."""

import random
from collections import defaultdict
from itertools import product

from crosstally.operators import cell_steps
from crosstally.scratch import snapshot
from tests.builders import make_df


def test_shared_cell_pairs_and_steps_match_brute_force(spark, monkeypatch):
    # Synthetic traffic: 5 high-activity wallets (3 set the same bit) and 40 low-activity wallets.
    rng = random.Random(5)
    cells = list(product(range(2), range(30)))
    move_counts = dict.fromkeys([0, 64, -64, 1, 2], 20) | dict.fromkeys(
        range(100, 140), 3
    )
    cells_by_node = {
        node: rng.sample(cells, count) for node, count in move_counts.items()
    }
    steps = defaultdict(list)
    for node, visited in cells_by_node.items():
        for (lane, start), (target_lane, end), start_offset, end_offset in product(
            visited, visited, (0, 1), (0, 1)
        ):
            if end > start + 1:
                steps[lane, start - start_offset, target_lane, end - end_offset].append(
                    (node, start, end)
                )
    shared_pairs = [
        pair for pair in steps if len({step[0] for step in steps[pair]}) >= 4
    ]
    assert 0 < len(shared_pairs) < len(steps)

    monkeypatch.setattr(cell_steps, "_MOVES_PER_PART", 7)
    rows = [
        (node, *cell, None) for node in cells_by_node for cell in cells_by_node[node]
    ]
    moves = make_df(spark, "node bigint, lane bigint, period bigint, band double", rows)
    cell_assignments = snapshot(cell_steps.assign_cells(moves))
    pairs = cell_steps.find_shared_cell_pairs(cell_assignments, 4)
    assert sorted(pairs.collect()) == sorted(shared_pairs)
    result = cell_steps.between(pairs, cell_assignments)
    result = result.select(
        *cell_steps.PAIR_KEY, "node", "origin_period", "target_period"
    )
    assert sorted(result.collect()) == sorted(
        pair + step for pair in shared_pairs for step in steps[pair]
    )
