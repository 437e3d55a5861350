"""Daily time series of chain activity: trends, anomalies and forecasts.

Transfers are first aggregated to one row per chain and day, so window sizes are bounded by the
date range.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    date_from_unix_date,
    datediff,
    explode,
    expr,
    floor,
    get,
    greatest,
    lit,
    median,
    sequence,
    sort_array,
    transform,
    trunc,
    try_divide,
    unix_date,
    weekday,
    when,
    zeroifnull,
)

from crosstally.functions.columns import all_not_null
from crosstally.functions.measures import transfer_count
from crosstally.scratch import measured_snapshot, snapshot

_BASELINE_WEEKS = 4


def chain_volume_trend(valued: DataFrame) -> DataFrame:
    """Compute daily EUR volume per chain with trailing, prior 7-day and month-to-date totals."""
    daily_totals = (
        valued.filter(all_not_null("source_chain", "block_date"))
        .groupBy("source_chain", "block_date")
        .agg(transfer_count(), F.sum("volume_eur").alias("volume_eur"))
    )
    chain_window = Window.partitionBy("source_chain").orderBy("block_date")
    month_window = Window.partitionBy(
        "source_chain", trunc("block_date", "month")
    ).orderBy("block_date")
    volume_sum = F.sum("volume_eur")
    return (
        _fill_missing_days(daily_totals, "source_chain")
        .withColumn("trailing_7d_eur", volume_sum.over(chain_window.rowsBetween(-6, 0)))
        .withColumn(
            "prior_7d_eur",
            zeroifnull(volume_sum.over(chain_window.rowsBetween(-13, -7))),
        )
        .withColumn("growth_factor", try_divide("trailing_7d_eur", "prior_7d_eur"))
        .withColumn("month_to_date_eur", volume_sum.over(month_window))
    )


def chain_activity_anomalies(
    events: DataFrame, baseline_days: int, tolerance: float
) -> DataFrame:
    """Classify each chain's daily count against the median of the preceding ``baseline_days``.

    A day is a spike or a drop if it lies more than ``tolerance`` median absolute deviations (MAD)
    away. Using medians prevents one outlier from masking the next. The MAD is floored at one
    transfer.
    """
    baseline_window = (
        Window.partitionBy("chain")
        .orderBy("block_date")
        .rowsBetween(-baseline_days, -1)
    )
    deviations = transform(
        "recent", lambda count: F.abs(count - col("baseline_median"))
    )
    residual = expr("transfer_count - baseline_median")
    threshold = greatest("baseline_deviation", lit(1.0)) * tolerance
    label = (
        when(residual > threshold, "spike")
        .when(residual < -threshold, "drop")
        .otherwise("normal")
    )
    return (
        _fill_missing_days(_count_daily_transfers(events), "chain")
        .withColumn("recent", collect_list("transfer_count").over(baseline_window))
        .filter(F.size("recent") == baseline_days)
        .withColumn("baseline_median", _array_median(col("recent"), baseline_days))
        .withColumn("baseline_deviation", _array_median(deviations, baseline_days))
        .withColumn("verdict", label)
        .drop("recent")
    )


def forecast_chain_activity(events: DataFrame, start: date) -> DataFrame:
    """Forecast each chain's transfers for the seven days from ``start``, using only earlier data.

    The forecast is the chain's recent level times a weekday factor. The factors are pooled across
    chains, so low-volume chains use the seasonality of high-volume ones. Both components use
    medians for robustness to spikes and short outages. ``baseline_count``, the benchmark, is the
    mean of the same weekday over the previous four weeks.
    """
    daily_counts = snapshot(_count_daily_transfers(events))
    history = daily_counts.filter(col("block_date") < start)
    date_range = sequence(
        lit(start - timedelta(weeks=_BASELINE_WEEKS)), lit(start + timedelta(days=6))
    )
    daily_series = (
        history.select("chain")
        .distinct()
        .withColumn("block_date", explode(date_range))
        .join(daily_counts, ["chain", "block_date"], "left")
        .withColumn("weekday", weekday("block_date"))
        .join(_compute_weekday_factors(history, start), "weekday", "left")
        .fillna({"transfer_count": 0, "factor": 1.0})
    )
    days_ago = datediff(lit(start), "block_date")
    historical_count = when(days_ago > 0, col("transfer_count"))

    def estimate_level(lookback_days: int) -> Column:
        deseasonalized = when(
            days_ago <= lookback_days, historical_count / col("factor")
        )
        return median(deseasonalized).over(Window.partitionBy("chain"))

    return daily_series.select(
        "chain",
        "block_date",
        col("transfer_count").alias("actual_count"),
        avg(historical_count)
        .over(Window.partitionBy("chain", "weekday"))
        .alias("baseline_count"),
        ((estimate_level(14) + estimate_level(28)) / 2 * col("factor")).alias(
            "predicted_count"
        ),
    ).filter(col("block_date") >= start)


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """Return one row with the mean absolute error of the forecast and of its baseline."""
    return forecast.selectExpr(
        "avg(abs(predicted_count - actual_count)) AS forecast_error",
        "avg(abs(baseline_count - actual_count)) AS baseline_error",
    )


def _compute_weekday_factors(history: DataFrame, start: date) -> DataFrame:
    """Compute each weekday's median ratio of all-chain traffic to its week's daily mean."""
    week_window = Window.partitionBy(floor(datediff("block_date", lit(start)) / 7))
    return (
        history.groupBy("block_date")
        .agg(F.sum("transfer_count").alias("traffic"))
        .withColumn("ratio", col("traffic") / avg("traffic").over(week_window))
        .groupBy(weekday("block_date").alias("weekday"))
        .agg(median("ratio").alias("factor"))
    )


def _count_daily_transfers(events: DataFrame) -> DataFrame:
    return (
        events.filter(all_not_null("chain", "evt_block_date"))
        .groupBy("chain", col("evt_block_date").alias("block_date"))
        .agg(transfer_count())
    )


def _fill_missing_days(daily_totals: DataFrame, chain_column: str) -> DataFrame:
    """Zero-fill missing dates, from each chain's first date through the last date of any chain."""
    join_keys = [chain_column, "block_date"]
    daily_totals, last_day = measured_snapshot(
        daily_totals, F.max(unix_date("block_date"))
    )
    date_range = sequence(
        F.min("block_date"), date_from_unix_date(lit(last_day).cast("int"))
    )
    return (
        daily_totals.groupBy(chain_column)
        .agg(date_range.alias("days"))
        .select(chain_column, explode("days").alias("block_date"))
        .join(daily_totals, join_keys, "left")
        .withColumns(
            {
                name: zeroifnull(name)
                for name in daily_totals.columns
                if name not in join_keys
            }
        )
    )


def _array_median(values: Column, size: int) -> Column:
    sorted_values = sort_array(values)
    return (get(sorted_values, (size - 1) // 2) + get(sorted_values, size // 2)) / 2
