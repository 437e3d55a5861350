"""Naive Bayes classifier that predicts a transfer's bridge from route, size and market sentiment.

The model is a weight table built from a single counting pass. Unlike an iterative fit, it is
fully deterministic, and it needs no predefined list of routes or bridges.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, expr, ln

from crosstally.functions.columns import all_not_null
from crosstally.operators.joins import lookup_join
from crosstally.scratch import snapshot

# Categorical feature expressions. A missing size or sentiment gets its own category.
_FEATURES = {
    "route": "to_json(struct(source_chain, destination_chain_id))",
    "size": "coalesce(string(floor(2 * log10(volume_usd + 1))), 'unpriced')",
    "mood": "coalesce(string(fear_greed_score div 20), 'unknown')",
}

# Pseudocount added to each category, distributed according to the class priors. This prevents
# overfitting to rare routes.
_SMOOTHING = 20


def split_examples(
    valued_transfers: DataFrame, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Extract features and split into train (before ``cutoff``) and test (on or after) sets."""
    examples = snapshot(
        valued_transfers.filter(all_not_null("bridge_name", "block_date")).selectExpr(
            "tx_hash",
            "log_index",
            "block_date",
            "bridge_name",
            *(f"{sql} AS {name}" for name, sql in _FEATURES.items()),
        )
    )
    is_train = col("block_date") < cutoff
    return examples.filter(is_train), examples.filter(~is_train)


def train(examples: DataFrame) -> DataFrame:
    """Compute the log ``weight`` for each combination of ``feature``, ``value`` and ``bridge``.

    The ``overall`` feature holds the log priors. Unseen combinations have zero weight and are
    omitted. Weights are stored as decimals so that their sums do not depend on row order.
    """
    counts = snapshot(
        _explode_features(examples)
        .groupBy("feature", "value", col("bridge_name").alias("bridge"))
        .count()
    )
    class_counts = counts.filter("feature = 'overall'")
    prior = col("count") / class_counts.agg(F.sum("count")).scalar()
    odds = expr(f"if(feature = 'overall', prior, 1 + count / ({_SMOOTHING} * prior))")
    return counts.join(
        class_counts.select("bridge", prior.alias("prior")), "bridge"
    ).select(
        "feature", "value", "bridge", ln(odds).cast("decimal(18, 12)").alias("weight")
    )


def predict(model: DataFrame, examples: DataFrame) -> DataFrame:
    """Predict the most likely bridge for each example, along with its probability.

    Many transfers share the same features, so each distinct combination is scored only once.
    """
    feature_cols = list(_FEATURES)
    likelihood = exp("score")
    predictions = (
        _explode_features(examples.select(feature_cols).distinct())
        .join(model, ["feature", "value"])
        .groupBy(*feature_cols, "bridge")
        .agg(F.sum("weight").alias("score"))
        .groupBy(feature_cols)
        .agg(
            expr("min_by(bridge, struct(-score, bridge)) AS predicted_bridge"),
            F.round(F.max(likelihood) / F.sum(likelihood), 9).alias("confidence"),
        )
    )
    return lookup_join(examples, predictions, feature_cols, "inner").selectExpr(
        "tx_hash",
        "log_index",
        "bridge_name AS actual_bridge",
        "predicted_bridge",
        "confidence",
    )


def evaluate_accuracy(model: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return one row with the accuracy of the model and of a majority-class baseline."""
    majority_class = model.filter("feature = 'overall'").selectExpr(
        "min_by(bridge, struct(-weight, bridge))"
    )
    return predictions.withColumn("commonest", majority_class.scalar()).selectExpr(
        "count(*) AS scored_transfers",
        "avg(int(actual_bridge = predicted_bridge)) AS model_accuracy",
        "avg(int(actual_bridge = commonest)) AS baseline_accuracy",
    )


def _explode_features(df: DataFrame) -> DataFrame:
    entries = ", ".join(f"'{name}', {name}" for name in _FEATURES)
    return df.selectExpr(
        "*", f"explode(map('overall', '', {entries})) AS (feature, value)"
    )
