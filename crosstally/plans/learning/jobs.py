"""Jobs that fit models to the transfers. Prediction jobs also report their holdout error."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from crosstally.operators import bridge_choice, farms, segments, sentiment, trends
from crosstally.plans.models import Models
from crosstally.plans.running import write_report
from crosstally.scratch import snapshot
from crosstally.sources.warehouse import Warehouse


def sentiment_effect_model(
    spark: SparkSession,
    data_dir: str,
    origin: date = date(2025, 11, 1),
    min_days: int = 10,
) -> DataFrame:
    """Estimate sentiment's effect on daily volume per chain, controlling for weekends and trend."""
    valued = Models.over(spark, data_dir).valued(sentiment=True)
    return sentiment.sentiment_effect_model(valued, origin, min_days)


def forecast_chain_activity(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2026, 1, 25),
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Forecast each chain's daily transfers for the week from ``start``, alongside the actuals."""
    forecast = snapshot(
        trends.forecast_chain_activity(Models.over(spark, data_dir).events, start)
    )
    warehouse = Warehouse.for_output(spark, warehouse_dir)
    write_report(warehouse, "forecast_errors", trends.forecast_errors(forecast))
    return forecast


def predict_bridge_choice(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2026, 1, 18),
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Train a bridge choice model on transfers before ``cutoff`` and score the later ones."""
    valued = Models.over(spark, data_dir).valued(sentiment=True)
    training_set, holdout_set = bridge_choice.split_examples(valued, cutoff)
    model = bridge_choice.train(training_set)
    predictions = snapshot(bridge_choice.predict(model, holdout_set))
    warehouse = Warehouse.for_output(spark, warehouse_dir)
    write_report(
        warehouse,
        "bridge_choice_accuracy",
        bridge_choice.evaluate_accuracy(model, predictions),
    )
    return predictions


def wallet_segments(
    spark: SparkSession,
    data_dir: str,
    k: int = 6,
    min_volume_usd: float = 0.01,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Segment wallets by behaviour to distinguish dust farmers, retail users and institutions."""
    features = segments.build_wallet_features(
        Models.over(spark, data_dir).valued(), min_volume_usd
    )
    segmented = segments.assign_segments(features, k)
    warehouse = Warehouse.for_output(spark, warehouse_dir)
    write_report(warehouse, "wallet_segments", segments.describe_segments(segmented))
    return segmented


def detect_coordinated_wallets(
    spark: SparkSession,
    data_dir: str,
    period_minutes: float = 10,
    min_wallets: int = 4,
    min_waves: int = 3,
) -> DataFrame:
    """Detect and score wallet farms that inflate activity through coordinated transfers."""
    criteria = farms.FarmCriteria(
        timedelta(minutes=period_minutes), min_wallets, min_waves
    )
    return farms.coordinated_wallets(Models.over(spark, data_dir).valued(), criteria)
