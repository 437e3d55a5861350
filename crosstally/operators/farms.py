"""Detect Sybil farms: groups of wallets controlled by one script and acting in lockstep.

Terminology:

- A *lane* is a combination of route and integrator.
- A *move* is a wallet's aggregated transfers on one lane in one period.
- A *cell* is a short time window on one lane, covering all transfers or a single size band.
- A *step* is a wallet's transition from one cell to another.
- A *link* is a pair of cells that far more wallets step between than make the same step slightly
  earlier or later. This indicates coordination, since independent wallets diverge after sharing
  a cell, regardless of its traffic.
- A *core wallet* uses links repeatedly.
- A *campaign* is a connected component of core wallets that share links.
- A *wave* is a run of consecutive periods in which a campaign is active on a lane.
- A *visit* is a move within a wave.

Every stage aggregates by wallet, cell, link or campaign, avoiding pairwise wallet comparisons.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    explode,
    expr,
    greatest,
    least,
    lit,
    ln,
    median,
    percentile_approx,
    rint,
    row_number,
    sequence,
    xxhash64,
)

from crosstally.functions.columns import all_not_null
from crosstally.functions.dates import period_number
from crosstally.functions.measures import sum_columns, total_volume_usd, transfer_count
from crosstally.operators import cell_steps, graphs
from crosstally.operators.cell_steps import PAIR_KEY
from crosstally.operators.joins import lookup_join
from crosstally.operators.versions import max_row_per_key
from crosstally.scratch import release_snapshots, snapshot
from crosstally.session import discarding_shuffles

_LINK_KEY = ["step", "start"]


@dataclass(frozen=True)
class FarmCriteria:
    """Thresholds for detecting lockstep behaviour.

    Attributes:
        period: Time bucket width. Activity in the same or adjacent periods counts as concurrent.
        min_wallets: Minimum number of wallets in a link or a farm.
        min_waves: Minimum number of a campaign's waves that a member must have joined.
        min_surprise: Minimum log-likelihood ratio for a link to be significant.
        surrounding_periods: Number of periods before and after a cell used as the baseline.
        size_ratio: Ratio between consecutive transfer size bands.
        min_attendance: Minimum number of waves joined, as a fraction of the campaign median.
        min_lockstep_share: Minimum fraction of a member's transfers that fall within waves.
            Excludes relayers and market makers, whose constant activity overlaps every wave.
    """

    period: timedelta = timedelta(minutes=10)
    min_wallets: int = 4
    min_waves: int = 3
    min_surprise: float = 12
    surrounding_periods: int = 36
    size_ratio: float = 1.25
    min_attendance: float = 0.6
    min_lockstep_share: float = 0.02


def coordinated_wallets(
    valued: DataFrame, criteria: FarmCriteria = FarmCriteria()
) -> DataFrame:
    """Return one row per farm wallet, with its participation and the farm's metrics and score.

    ``group_id`` is the farm's smallest address. ``attendance`` is the mean fraction of waves
    joined per member, and ``size_similarity`` is 1 if all send the same USD value in a wave.
    ``score`` ranges from 0 to 1 and increases with both metrics and with the number of waves.
    """
    with discarding_shuffles(valued.sparkSession):
        all_moves = snapshot(_aggregate_moves(valued, criteria.period))
        moves = _drop_low_activity_wallets(all_moves, criteria)
        candidate_moves = snapshot(_filter_near_dense_cells(moves, criteria))
        cell_assignments = snapshot(cell_steps.assign_cells(candidate_moves))
        release_snapshots(all_moves, candidate_moves)
        linked_steps = _find_linked_steps(cell_assignments, criteria)
        release_snapshots(cell_assignments)
        visits = snapshot(
            _add_other_wallet_visits(
                snapshot(_visits(linked_steps, moves, criteria)), moves
            )
        )
        members = snapshot(_assign_campaign_members(visits, moves, criteria))
    groups = _score_groups(members, visits).filter(
        col("group_size") >= criteria.min_wallets
    )
    return lookup_join(members, groups, ["campaign"], "inner").select(
        "group_id",
        "wallet",
        "waves_joined",
        col("transfer_count").alias("lockstep_transfers"),
        col("total_volume_usd").alias("lockstep_volume_usd"),
        "lockstep_share",
        "group_size",
        "wave_count",
        "first_wave_at",
        "last_wave_at",
        "attendance",
        "size_similarity",
        "score",
    )


def _aggregate_moves(valued: DataFrame, period: timedelta) -> DataFrame:
    """Aggregate transfers to one row per wallet, lane and period."""
    return (
        valued.filter(all_not_null("sender", "block_time", "source_chain"))
        .groupBy(
            col("sender").alias("wallet"),
            xxhash64("source_chain", "destination_chain_id", "integrator").alias(
                "lane"
            ),
            period_number(col("block_time"), period).alias("period"),
        )
        .agg(
            transfer_count(), total_volume_usd(), F.min("block_time").alias("moved_at")
        )
    )


def _drop_low_activity_wallets(moves: DataFrame, criteria: FarmCriteria) -> DataFrame:
    """Filter out wallets with too few moves to qualify as farm members."""
    eligible_wallets = (
        moves.groupBy("wallet").count().filter(col("count") >= criteria.min_waves)
    )
    return snapshot(lookup_join(moves, eligible_wallets, ["wallet"], "left_semi"))


def _filter_near_dense_cells(moves: DataFrame, criteria: FarmCriteria) -> DataFrame:
    """Keep moves in or near cells dense enough to be linked; other moves cannot affect links."""
    lane_period_key = ["lane", "period"]
    radius = max(criteria.surrounding_periods, 2) + 1
    lane_window = Window.partitionBy("lane").orderBy("period")
    candidate_periods = (
        moves.groupBy(lane_period_key)
        .count()
        .withColumn("crowd", F.sum("count").over(lane_window.rangeBetween(0, 1)))
        .withColumn(
            "largest", F.max("crowd").over(lane_window.rangeBetween(-radius, radius))
        )
        .filter(col("largest") >= criteria.min_wallets)
    )
    log_size = ln(expr("total_volume_usd / transfer_count")) / ln(
        lit(criteria.size_ratio)
    )
    banded_moves = moves.select(
        xxhash64("wallet").alias("node"), *lane_period_key, rint(log_size).alias("band")
    )
    return lookup_join(
        banded_moves,
        candidate_periods.select(lane_period_key),
        lane_period_key,
        "inner",
    )


def _find_linked_steps(
    cell_assignments: DataFrame, criteria: FarmCriteria
) -> DataFrame:
    """Return a snapshot of the steps that belong to a significant link.

    Only cell pairs shared by enough wallets are tested. A wider baseline window can only raise
    the expected count, so pairs that fail against their nearest neighbours are pruned early.
    """
    linked_steps = cell_steps.find_shared_cell_pairs(
        cell_assignments, criteria.min_wallets
    )
    for radius in sorted({2, max(criteria.surrounding_periods, 2)}):
        previous_snapshot = linked_steps
        pairs = linked_steps.select(PAIR_KEY).distinct()
        nearby_pairs = snapshot(_expand_to_nearby_pairs(pairs, radius))
        steps = cell_steps.between(nearby_pairs, cell_assignments)
        candidate_steps = _with_step_types(
            lookup_join(steps, pairs, PAIR_KEY, "left_semi")
        )
        linked_steps = snapshot(
            lookup_join(
                candidate_steps,
                _find_significant_links(_with_step_types(steps), criteria),
                _LINK_KEY,
                "left_semi",
            )
        )
        release_snapshots(previous_snapshot, nearby_pairs, steps)
    return linked_steps


def _expand_to_nearby_pairs(pairs: DataFrame, radius: int) -> DataFrame:
    """Return cell pairs shifted by up to ``radius`` periods, plus the nearest nested pairs."""
    origin = col("origin_start")
    target = col("target_start")
    shift = col("shift")
    shifted_pairs = pairs.withColumn(
        "shift", explode(sequence(lit(-radius), lit(radius)))
    )
    return (
        shifted_pairs.withColumns(
            {"origin_start": origin + shift, "target_start": target + shift}
        )
        .select(PAIR_KEY)
        .unionByName(
            pairs.withColumns({"origin_start": origin + 2, "target_start": target - 2})
        )
        .distinct()
    )


def _with_step_types(steps: DataFrame) -> DataFrame:
    """Emit each step with and without its size bands, and add the keys used to test links.

    ``start`` is the origin cell's first period. ``step`` identifies the step type: both lanes,
    both size bands if used, and the time between the cells. Steps with the same midpoint that
    differ only in duration share a ``middle`` key.
    """
    route_cols = ["origin_lane", "target_lane", "by_size", "bands"]
    start = col("origin_start")
    end = col("target_start")
    return (
        steps.withColumn("by_size", expr("explode(array(false, true))"))
        .withColumn("bands", expr("if(by_size, array(origin_band, target_band), NULL)"))
        .withColumn("start", start)
        .withColumn("step", xxhash64(*route_cols, end - start))
        .withColumn("middle", xxhash64(*route_cols, end + start))
        .select(
            "node", *PAIR_KEY, "origin_period", "target_period", "middle", *_LINK_KEY
        )
    )


def _find_significant_links(steps: DataFrame, criteria: FarmCriteria) -> DataFrame:
    """Find cell pairs whose wallet count significantly exceeds the baseline.

    In dense traffic, the baseline comes from the nearest non-overlapping steps of the same type.
    A step spanning the whole dataset has none, so the nearest nested step is also considered.
    In sparse traffic, the baseline is the mean over the surrounding periods, with counts capped
    to limit the influence of other waves.
    """
    radius = criteria.surrounding_periods
    wallet_count = col("wallets")
    step_window = Window.partitionBy("step").orderBy("start")
    previous_count, next_count = (
        F.sum(wallet_count).over(step_window.rangeBetween(offset, offset))
        for offset in (-2, 2)
    )
    midpoint_window = Window.partitionBy("middle").orderBy("start")
    nested_count = F.sum(wallet_count).over(midpoint_window.rangeBetween(2, 2))
    capped_sum = F.sum(least(wallet_count, lit(criteria.min_wallets - 1)))
    window_sum, overlap_sum = (
        capped_sum.over(step_window.rangeBetween(-span, span)) for span in (radius, 1)
    )
    # A pseudocount of 0.5, averaged over the window, keeps the expected count above zero.
    expected_count = greatest(
        previous_count,
        next_count,
        nested_count,
        (window_sum - overlap_sum + 0.5) / (2 * radius),
    )
    return (
        steps.groupBy("middle", *_LINK_KEY)
        .agg(count_distinct("node").alias("wallets"))
        .withColumn("expected", expected_count)
        .filter(
            (wallet_count >= criteria.min_wallets)
            & (wallet_count > 3 * col("expected"))
        )
        .filter(
            f"wallets * ln(wallets / expected) - wallets + expected >= {criteria.min_surprise}"
        )
        .select(_LINK_KEY)
    )


def _visits(
    linked_steps: DataFrame, moves: DataFrame, criteria: FarmCriteria
) -> DataFrame:
    """Return the moves that core wallets made in a ``wave`` of their ``campaign``.

    Service wallets are excluded because they would merge all campaigns whose links they use.
    """
    move_key = ["node", "lane", "period"]
    moves = moves.withColumn("node", xxhash64("wallet"))
    endpoints_expr = "stack(2, origin_lane, origin_period, target_lane, target_period) AS (lane, period)"
    endpoints = linked_steps.selectExpr("node", endpoints_expr).distinct()
    linked_share = expr(
        "sum(transfer_count) FILTER (WHERE is_stop) / sum(transfer_count)"
    )
    core_wallets = (
        moves.join(endpoints.withColumn("is_stop", lit(True)), move_key, "left")
        .groupBy("node")
        .agg(count("is_stop").alias("stops"), linked_share.alias("linked_share"))
        .filter(col("stops") >= criteria.min_waves)
        .filter(col("linked_share") >= criteria.min_lockstep_share)
    )
    wallet_link_edges = linked_steps.join(core_wallets, "node", "left_semi").select(
        col("node").alias("src"), xxhash64(*_LINK_KEY).alias("dst")
    )
    campaigns = graphs.connected_components(
        snapshot(graphs.to_undirected(wallet_link_edges))
    )
    core_moves = snapshot(moves.join(campaigns.toDF("node", "campaign"), "node"))
    cell_key = ["campaign", "lane", "period"]
    island_id = col("period") - row_number().over(
        Window.partitionBy(cell_key[:2]).orderBy("period")
    )
    waves = (
        core_moves.join(endpoints, move_key, "left_semi").select(cell_key).distinct()
    )
    waves = waves.withColumn("wave", xxhash64("lane", island_id))
    return lookup_join(core_moves.drop("node"), waves, cell_key, "inner")


def _add_other_wallet_visits(visits: DataFrame, moves: DataFrame) -> DataFrame:
    """Add every wallet's moves in waves where core wallets account for most of the moves.

    When a wave is a small fraction of its lane's traffic, unrelated wallets overlap it by chance,
    and only links can distinguish them from members.
    """
    lane_period_key = ["lane", "period"]
    wave_window = Window.partitionBy("campaign", "wave")
    majority_core_waves = (
        visits.groupBy("campaign", "wave", *lane_period_key)
        .count()
        .join(
            moves.groupBy(lane_period_key).agg(count("*").alias("crowd")),
            lane_period_key,
        )
        .withColumn(
            "is_telling",
            2 * F.sum("count").over(wave_window) > F.sum("crowd").over(wave_window),
        )
        .filter("is_telling")
        .select("campaign", "wave", *lane_period_key)
    )
    return visits.unionByName(
        lookup_join(moves, majority_core_waves, lane_period_key, "inner")
    ).distinct()


def _assign_campaign_members(
    visits: DataFrame, moves: DataFrame, criteria: FarmCriteria
) -> DataFrame:
    """Assign each qualifying wallet to the campaign in which it joined the most waves."""
    participation = visits.groupBy("wallet", "campaign").agg(
        count_distinct("wave").alias("waves_joined"),
        *sum_columns("transfer_count", "total_volume_usd"),
    )
    candidate_members = max_row_per_key(
        participation.filter(col("waves_joined") >= criteria.min_waves),
        ["wallet"],
        ["waves_joined", "campaign", "transfer_count", "total_volume_usd"],
    )
    wallet_totals = moves.groupBy("wallet").agg(
        F.sum("transfer_count").alias("all_transfers")
    )
    campaign_medians = candidate_members.groupBy("campaign").agg(
        median("waves_joined").alias("usual_waves")
    )
    return (
        lookup_join(candidate_members, campaign_medians, ["campaign"])
        .filter(col("waves_joined") >= col("usual_waves") * criteria.min_attendance)
        .join(wallet_totals, "wallet")
        .withColumn("lockstep_share", expr("transfer_count / all_transfers"))
        .filter(col("lockstep_share") >= criteria.min_lockstep_share)
    )


def _score_groups(members: DataFrame, visits: DataFrame) -> DataFrame:
    """Compute each campaign's coordination metrics and score using only its members' visits."""
    # Use quartiles and a median, because one token with incorrect decimals would skew a mean.
    quartiles = percentile_approx(
        expr("ln(total_volume_usd / transfer_count)"), [0.25, 0.75]
    )
    wave_stats = (
        lookup_join(
            visits,
            members.select("wallet", "campaign"),
            ["wallet", "campaign"],
            "left_semi",
        )
        .groupBy("campaign", "wave")
        .agg(
            F.min("moved_at").alias("started_at"),
            (quartiles[1] - quartiles[0]).alias("size_spread"),
        )
        .groupBy("campaign")
        .agg(
            count("*").alias("wave_count"),
            F.min("started_at").alias("first_wave_at"),
            F.max("started_at").alias("last_wave_at"),
            expr("exp(-percentile_approx(size_spread, 0.5)) AS size_similarity"),
        )
    )
    score_expr = "attendance * (1 - pow(2, 1 - wave_count)) * (1 + coalesce(size_similarity, 0)) / 2"
    return (
        members.groupBy("campaign")
        .agg(
            F.min("wallet").alias("group_id"),
            count("*").alias("group_size"),
            avg("waves_joined").alias("mean_waves_joined"),
        )
        .join(wave_stats, "campaign")
        .withColumn("attendance", expr("mean_waves_joined / wave_count"))
        .withColumn("score", expr(score_expr))
    )
