"""Decomposition of each chain's EUR volume growth into contributing factors."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    expr,
    lag,
    struct,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from crosstally.functions.columns import is_finite


def attribute_volume_growth(valued_transfers: DataFrame) -> DataFrame:
    """Decompose each chain's week-over-week volume growth into four multiplicative factors.

    For tokens sent in both weeks, the previous week's volume is restated cumulatively at the
    current week's quantities, prices and exchange rate, giving one factor per step. The fourth
    covers token turnover. All four are null if the two weeks have no tokens in common.
    """
    volume = col("volume_eur")
    per_token = (
        valued_transfers.filter((volume > 0) & is_finite(volume))
        .groupBy(
            "source_chain",
            "token_address",
            trunc("block_date", "week").alias("week_start"),
        )
        .agg(
            F.sum("amount_adjusted").alias("quantity"),
            F.sum("volume_usd").alias("usd"),
            F.sum(volume).alias("eur"),
        )
    )
    previous_totals = _previous_week_value(
        struct("quantity", "usd", "eur"), "source_chain", "token_address"
    )
    per_chain = (
        per_token.withColumn("before", previous_totals)
        .groupBy("source_chain", "week_start")
        .agg(
            expr("sum(eur) AS volume_eur"),
            expr("count(before) AS common_tokens"),
            expr("sum(before.eur) AS common_before"),
            expr(
                "sum(before.eur * try_divide(quantity, before.quantity)) AS at_new_quantities"
            ),
            expr("sum(before.eur * try_divide(usd, before.usd)) AS at_new_prices"),
            expr("sum(eur) FILTER (WHERE before IS NOT NULL) AS common_now"),
        )
        .withColumn(
            "previous_volume_eur",
            zeroifnull(_previous_week_value(volume, "source_chain")),
        )
    )
    growth = try_divide(volume, "previous_volume_eur")
    return per_chain.select(
        "source_chain",
        "week_start",
        "volume_eur",
        "previous_volume_eur",
        "common_tokens",
        try_divide("at_new_quantities", "common_before").alias("quantity_factor"),
        try_divide("at_new_prices", "at_new_quantities").alias("price_factor"),
        try_divide("common_now", "at_new_prices").alias("currency_factor"),
        try_divide(growth, try_divide("common_now", "common_before")).alias(
            "turnover_factor"
        ),
    )


def _previous_week_value(value: Column, *partition_cols: str) -> Column:
    """Return the previous calendar week's value, or null if the partition has no row for it."""
    week_window = Window.partitionBy(*partition_cols).orderBy("week_start")
    is_consecutive = datediff("week_start", lag("week_start").over(week_window)) == 7
    return when(is_consecutive, lag(value).over(week_window))
