"""Single-pass approximate aggregations using Spark's mergeable, bounded-size sketches."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    lower,
    sort_array,
    spark_partition_id,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    trunc,
    try_divide,
    unix_date,
    when,
    xxhash64,
    zeroifnull,
)

from crosstally.functions.columns import all_not_null
from crosstally.functions.measures import (
    priced_transfer_count,
    sum_columns,
    transfer_count,
)
from crosstally.operators.profiling import transfer_count_sort_keys
from crosstally.operators.staging import with_payload

_HLL_LG_REGISTERS = 14  # Standard error 0.8%.
_THETA_LG_ENTRIES = (
    16  # Standard error 0.4% for counts and at most 0.002 for Jaccard similarity.
)
_KLL_SIZE = 4_000  # Rank error below 0.1% at 99% confidence.
_MERGE_SHARDS = 256


def active_wallets(
    raw: DataFrame, window_days: tuple[int, ...] = (1, 7, 30)
) -> DataFrame:
    """Estimate rolling distinct sender counts per chain and active date, as ``wallets_<n>d``.

    Builds one HLL sketch per chain and day, then unions the daily sketches over each window.
    """
    daily_sketches = (
        raw.filter(all_not_null("chain", "evt_block_date", "evt_tx_from"))
        .groupBy("chain", col("evt_block_date").alias("block_date"))
        .agg(hll_sketch_agg(_wallet_hash(), _HLL_LG_REGISTERS).alias("wallets"))
    )
    chain_window = Window.partitionBy("chain").orderBy(unix_date("block_date"))

    def estimate_rolling_count(days: int) -> Column:
        merged_sketch = hll_union_agg("wallets").over(
            chain_window.rangeBetween(1 - days, 0)
        )
        return hll_sketch_estimate(merged_sketch).alias(f"wallets_{days}d")

    return daily_sketches.select(
        "chain", "block_date", *map(estimate_rolling_count, window_days)
    )


def estimate_bridge_quantiles(
    valued: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate USD transfer size quantiles per bridge and month, as ``p<n>_usd``."""
    sketches = (
        valued.filter("volume_usd IS NOT NULL")
        .groupBy(
            "bridge_name",
            trunc("block_date", "month").alias("month_start"),
            _shard_id(),
        )
        .agg(
            priced_transfer_count(),
            expr(f"kll_sketch_agg_double(volume_usd, {_KLL_SIZE}) AS sizes"),
        )
        .groupBy("bridge_name", "month_start")
        .agg(
            *sum_columns("priced_transfer_count"),
            expr(f"kll_merge_agg_double(sizes, {_KLL_SIZE}) AS sizes"),
        )
    )
    quantile_exprs = [
        f"kll_sketch_get_quantile_double(sizes, {n / 100}D) AS p{n}_usd"
        for n in percentiles
    ]
    return sketches.selectExpr("*", *quantile_exprs).drop("sizes")


def find_frequent_senders(raw: DataFrame, min_share: float) -> DataFrame:
    """Find all wallets that send at least ``min_share`` of a chain's raw events.

    The result may include wallets just below the threshold. The frequent-items sketch is sized
    to keep each wallet's error below a tenth of ``min_share``.
    """
    if not 0.0005 <= min_share <= 1:
        raise ValueError("min_share must lie between 0.0005 and 1")
    share_threshold = 0.9 * min_share
    max_items_tracked = int(30 / min_share)
    top_k = int(
        2 / min_share
    )  # Exceeds the number of wallets that can reach share_threshold.
    sketch = expr(
        f"approx_top_k_accumulate(lower(evt_tx_from), {max_items_tracked}) AS senders"
    )
    top_senders = expr(
        f"approx_top_k_estimate(approx_top_k_combine(senders, {max_items_tracked}), {top_k})"
    )
    return (
        raw.filter(all_not_null("chain", "evt_tx_from"))
        .groupBy("chain", _shard_id())
        .agg(sketch, count("*").alias("chain_rows"))
        .groupBy("chain")
        .agg(top_senders.alias("frequent"), *sum_columns("chain_rows"))
        .select(
            "chain", inline("frequent").alias("wallet", "estimated_rows"), "chain_rows"
        )
        .filter(col("estimated_rows") >= col("chain_rows") * share_threshold)
    )


def estimate_integrator_overlap(raw: DataFrame, k: int) -> DataFrame:
    """Estimate wallet counts and pairwise Jaccard similarity for the ``k`` busiest integrators."""
    integrator_sketches = (
        with_payload(raw, "integrator")
        .select("payload.integrator", _wallet_hash().alias("wallet"))
        .groupBy("integrator", _shard_id())
        .agg(
            transfer_count(),
            theta_sketch_agg("wallet", _THETA_LG_ENTRIES).alias("wallets"),
        )
        .groupBy("integrator")
        .agg(
            *sum_columns("transfer_count"),
            theta_union_agg("wallets", _THETA_LG_ENTRIES).alias("wallets"),
        )
    )
    top_integrators = (
        integrator_sketches.orderBy(*transfer_count_sort_keys("integrator"))
        .limit(k)
        .filter("integrator IS NOT NULL")
        .agg(sort_array(collect_list(struct("integrator", "wallets"))).alias("leaders"))
    )
    pairs = top_integrators.selectExpr(
        "leaders", "posexplode(leaders) AS (position, b)"
    ).selectExpr("explode(slice(leaders, 1, position)) AS a", "b")
    intersection_size = theta_sketch_estimate(
        theta_intersection("a.wallets", "b.wallets")
    )
    union_size = theta_sketch_estimate(
        theta_union("a.wallets", "b.wallets", _THETA_LG_ENTRIES)
    )
    return pairs.select(
        col("a.integrator").alias("integrator_a"),
        col("b.integrator").alias("integrator_b"),
        theta_sketch_estimate("a.wallets").alias("wallets_a"),
        theta_sketch_estimate("b.wallets").alias("wallets_b"),
        least(zeroifnull(try_divide(intersection_size, union_size)), lit(1.0)).alias(
            "overlap"
        ),
    )


def _shard_id() -> Column:
    """Return a salt for two-stage aggregation, so no task merges all of a hot key's sketches."""
    return (spark_partition_id() % _MERGE_SHARDS).alias("shard")


def _wallet_hash() -> Column:
    """Hash non-null senders so empty addresses are counted, since sketches skip empty strings."""
    return when(all_not_null("evt_tx_from"), xxhash64(lower("evt_tx_from")))
