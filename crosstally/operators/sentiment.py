"""Analysis of the relationship between bridge activity and market sentiment."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    datediff,
    desc,
    explode,
    expr,
    lit,
    ln,
    rank,
    sequence,
    try_divide,
)

from crosstally.functions.columns import all_not_null
from crosstally.functions.dates import is_weekend
from crosstally.functions.measures import (
    share_of_group_total,
    total_volume_eur,
    total_volume_usd,
    transfer_count,
)
from crosstally.operators.market_data import aggregate_daily_sentiment
from crosstally.operators.regression import fit_least_squares
from crosstally.scratch import measured_snapshot


def aggregate_volume_by_sentiment(
    valued_df: DataFrame, dimension: str | None = None
) -> DataFrame:
    """Aggregate volume by sentiment label and an optional ``dimension`` such as ``bridge_name``.

    Some labels cover many more days than others, so use the per-day measures for comparisons.
    """
    return (
        valued_df.groupBy("fear_greed_label", *([dimension] if dimension else []))
        .agg(
            count_distinct("block_date").alias("day_count"),
            transfer_count(),
            total_volume_usd(),
            total_volume_eur(),
            avg("volume_usd").alias("avg_volume_usd"),
        )
        .withColumn("volume_usd_per_day", try_divide("total_volume_usd", "day_count"))
        .withColumn("transfers_per_day", try_divide("transfer_count", "day_count"))
    )


def bridge_preference_by_sentiment(valued_df: DataFrame) -> DataFrame:
    """Compute each bridge's transfer share per label and its ``lift`` over its overall share."""
    counts_df, total_transfers = measured_snapshot(
        valued_df.filter(all_not_null("fear_greed_label", "bridge_name"))
        .groupBy("fear_greed_label", "bridge_name")
        .agg(transfer_count(), total_volume_usd()),
        F.sum("transfer_count"),
    )
    bridge_transfers = F.sum("transfer_count").over(Window.partitionBy("bridge_name"))
    rank_window = Window.partitionBy("fear_greed_label").orderBy(desc("transfer_count"))
    return (
        counts_df.withColumn(
            "transfer_share", share_of_group_total("transfer_count", "fear_greed_label")
        )
        .withColumn(
            "lift", col("transfer_share") / (bridge_transfers / lit(total_transfers))
        )
        .withColumn("preference_rank", rank().over(rank_window))
    )


def sentiment_volume_correlation(
    valued_df: DataFrame, raw_sentiment_df: DataFrame, max_lag_days: int
) -> DataFrame:
    """Compute the Pearson correlation of each chain's daily USD volume with the lagged score.

    The correlation is null with fewer than three pairs, or if either series is constant.
    """
    scores_df = aggregate_daily_sentiment(raw_sentiment_df).selectExpr(
        "block_date AS score_date", "fear_greed_score AS score"
    )
    correlation = expr(
        """CASE WHEN count(score) >= 3 AND min(score) < max(score) AND min(volume) < max(volume)
           THEN try_divide(covar_pop(score, volume), stddev_pop(score) * stddev_pop(volume)) END"""
    )
    return (
        valued_df.filter("volume_usd IS NOT NULL")
        .groupBy("source_chain", "block_date")
        .agg(total_volume_usd())
        .withColumn("lag_days", explode(sequence(lit(0), lit(max_lag_days))))
        .join(scores_df, expr("score_date = date_sub(block_date, lag_days)"), "left")
        .withColumn("volume", expr("if(score IS NULL, NULL, total_volume_usd)"))
        .groupBy("source_chain", "lag_days")
        .agg(count("score").alias("day_count"), correlation.alias("correlation"))
    )


def sentiment_effect_model(
    valued_df: DataFrame, origin: date, min_days: int
) -> DataFrame:
    """Per chain, regress log daily USD volume on the score, weekends and days since ``origin``."""
    daily_df = (
        valued_df.filter("volume_usd > 0 AND fear_greed_score IS NOT NULL")
        .groupBy("source_chain", "block_date", "fear_greed_score")
        .agg(ln(F.sum("volume_usd")).alias("log_volume"))
    )
    predictors = {
        "score_effect": col("fear_greed_score"),
        "weekend_effect": is_weekend(col("block_date")),
        "daily_trend": datediff("block_date", lit(origin)),
    }
    fits_df = fit_least_squares(
        daily_df, ["source_chain"], col("log_volume"), predictors, min_days
    )
    return fits_df.withColumnRenamed("row_count", "day_count")
