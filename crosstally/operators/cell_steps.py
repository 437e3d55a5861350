"""Find wallet steps (transitions) between cells without a full self-join on high-activity wallets.

A cell is a two-period sliding window on one ``lane``, beginning at ``start``. Cells overlap, so a
group spanning a period boundary falls entirely within one cell. A step links a wallet's move to any
later one, regardless of intermediate moves. A relayer has too many steps to enumerate, so steps are
only generated for candidate cell pairs. All pruning is lossless.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    dense_rank,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from crosstally.operators.joins import lookup_join
from crosstally.scratch import release_snapshots, snapshot

_CELL_KEY = ["lane", "start"]
_ORIGIN_KEY = ["origin_lane", "origin_start"]
_TARGET_KEY = ["target_lane", "target_start"]
PAIR_KEY = [*_ORIGIN_KEY, *_TARGET_KEY]
_STEP_COLUMNS = [
    "node",
    *PAIR_KEY,
    "origin_period",
    "origin_band",
    "target_period",
    "target_band",
]
_IS_LATER = "target_period > origin_period + 1"

# Target moves per salt bucket. Salting keeps a high-activity wallet from being a hot join key.
_MOVES_PER_PART = 500


def assign_cells(moves: DataFrame) -> DataFrame:
    """Assign each move (wallet ``node``, ``lane``, ``period``, ``band``) to both of its cells.

    ``activity`` is the wallet's move count and ``crowd`` is the cell's wallet count. ``rank`` orders
    the cell's wallets by descending activity; each up to that rank sets one bit in ``marks``.
    """
    activity = moves.groupBy("node").agg(count("*").alias("activity"))
    cell_window = Window.partitionBy(_CELL_KEY)
    rank_window = cell_window.orderBy(desc("activity"), "node")
    return (
        lookup_join(moves, activity, ["node"], "inner")
        .withColumn("start", expr("explode(array(period - 1, period))"))
        .withColumn("rank", dense_rank().over(rank_window))
        .withColumn(
            "marks", expr("bit_or(shiftleft(1L, int(node & 63)))").over(rank_window)
        )
        .withColumn("crowd", F.max("rank").over(cell_window))
    )


def find_shared_cell_pairs(cell_moves: DataFrame, min_wallets: int) -> DataFrame:
    """Return a snapshot of the cell pairs with steps from at least ``min_wallets`` wallets.

    A pair's least active wallet ranks below all its others in both cells. A wallet therefore only
    generates a candidate if both cells may share enough higher-ranked wallets, which prunes the most
    active. Candidates are then verified on all wallets. ``cell_moves`` comes from ``assign_cells``.
    """
    candidate_moves = cell_moves.filter(col("rank") >= min_wallets)
    # The second term accounts for bitmask collisions between wallets in the same cell.
    overlap_upper_bound = expr(
        """bit_count(origin_marks & target_marks)
        + least(origin_rank - bit_count(origin_marks), target_rank - bit_count(target_marks))"""
    )
    candidate_pairs = snapshot(
        _join_later_moves(
            _prefix_columns("origin", candidate_moves),
            _prefix_columns("target", candidate_moves),
        )
        .filter(overlap_upper_bound >= min_wallets)
        .select(PAIR_KEY)
        .distinct()
    )
    steps = between(candidate_pairs, cell_moves.filter(col("crowd") >= min_wallets))
    wallet_counts = steps.groupBy(PAIR_KEY).agg(count_distinct("node").alias("wallets"))
    shared_pairs = snapshot(
        wallet_counts.filter(col("wallets") >= min_wallets).select(PAIR_KEY)
    )
    release_snapshots(candidate_pairs, steps)
    return shared_pairs


def between(pairs: DataFrame, cell_moves: DataFrame) -> DataFrame:
    """Return a snapshot of every wallet's steps between the given distinct cell pairs.

    Each wallet and origin cell uses the join with the lower fan-out: a self-join on the wallet's
    moves, or a join to the cell's outgoing pairs followed by a wallet lookup in the target cells.
    """
    pair_cells = (
        pairs.select(_ORIGIN_KEY)
        .union(pairs.select(_TARGET_KEY))
        .toDF(*_CELL_KEY)
        .distinct()
    )
    matched_moves = snapshot(
        lookup_join(
            cell_moves.drop("rank", "marks", "crowd"),
            pair_cells,
            _CELL_KEY,
            "left_semi",
        )
    )
    out_degrees = pairs.groupBy(_ORIGIN_KEY).agg(count("*").alias("exits"))
    origins = lookup_join(
        _prefix_columns("origin", matched_moves), out_degrees, _ORIGIN_KEY, "inner"
    )
    targets = _prefix_columns("target", matched_moves)
    candidate_steps = _join_later_moves(origins.filter("activity <= exits"), targets)
    target_lookups = lookup_join(
        origins.filter("activity > exits"), pairs, _ORIGIN_KEY, "inner"
    )
    steps_via_moves = lookup_join(candidate_steps, pairs, PAIR_KEY, "left_semi")
    steps_via_pairs = lookup_join(
        target_lookups, targets, ["node", *_TARGET_KEY], "inner"
    ).filter(_IS_LATER)
    steps = snapshot(
        steps_via_moves.select(_STEP_COLUMNS).union(
            steps_via_pairs.select(_STEP_COLUMNS)
        )
    )
    release_snapshots(matched_moves)
    return steps


def _prefix_columns(prefix: str, cell_moves: DataFrame) -> DataFrame:
    """Prefix the move and cell columns, leaving wallet-level columns unchanged."""
    names = [name for name in cell_moves.columns if name not in ("node", "activity")]
    return cell_moves.withColumnsRenamed({name: f"{prefix}_{name}" for name in names})


def _join_later_moves(origins: DataFrame, targets: DataFrame) -> DataFrame:
    """Join each origin to every later target of the same wallet, using a salted join key."""
    num_salt_buckets = ceil(col("activity") / _MOVES_PER_PART)
    return lookup_join(
        origins.withColumn("part", explode(sequence(lit(0), num_salt_buckets - 1))),
        targets.withColumn("part", pmod(xxhash64(*_TARGET_KEY), num_salt_buckets)).drop(
            "activity"
        ),
        ["node", "part"],
        "inner",
    ).filter(_IS_LATER)
