"""Behavioural segmentation of sender wallets using k-means."""

from math import ceil

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    expr,
    lit,
    stddev_pop,
    struct,
    when,
    zeroifnull,
)

from crosstally.functions.columns import is_finite
from crosstally.scratch import measured_snapshot

FEATURES = ("log_transfers", "log_size", "swap_share")

_WALLETS_PER_TASK = 100_000
_SEEDS = range(8)
_TOLERANCE = (
    1e-12  # Smaller standard deviations are floating-point noise on a constant feature.
)


def build_wallet_features(valued_df: DataFrame, min_volume_usd: float) -> DataFrame:
    """Compute log transfer count, log mean transfer size and swap share per wallet."""
    return (
        valued_df.filter(
            col("sender").isNotNull() & (col("volume_usd") >= min_volume_usd)
        )
        .groupBy("sender")
        .agg(
            expr("ln(count(*)) AS log_transfers"),
            expr("log1p(avg(volume_usd)) AS log_size"),
            expr("count_if(has_source_swaps) / count(*) AS swap_share"),
        )
    )


def assign_segments(features_df: DataFrame, k: int) -> DataFrame:
    """Assign each wallet to one of ``k`` segments, numbered by ascending typical transfer size.

    Features are scaled by their standard deviation so that they are weighted equally.
    """
    finite_cols = [when(is_finite(col(name)), col(name)) for name in FEATURES]
    features_df, (wallet_count, *stddevs) = measured_snapshot(
        features_df, struct(count("*"), *map(stddev_pop, finite_cols))
    )
    stddevs = [stddev if stddev and stddev > _TOLERANCE else None for stddev in stddevs]
    if not any(stddevs):
        return features_df.withColumn("segment", lit(0))
    vectors_df = features_df.withColumn(
        "point", array_to_vector(array(*map(_scale_feature, finite_cols, stddevs)))
    )
    # Initial centroids are sampled per partition, so reruns need the same partitioning and order.
    partitioned_df = vectors_df.repartition(
        ceil(wallet_count / _WALLETS_PER_TASK), "sender"
    )
    model = _fit(partitioned_df.sortWithinPartitions("sender").select("point"), k)

    size_index = FEATURES.index("log_size")
    centroids = model.clusterCenters()
    clusters_by_size = sorted(
        range(len(centroids)), key=lambda i: centroids[i][size_index]
    )
    segment = array_position(lit(clusters_by_size), col("prediction")).cast("int") - 1
    return model.transform(vectors_df).select(
        *features_df.columns, segment.alias("segment")
    )


def describe_segments(df: DataFrame) -> DataFrame:
    """Return the wallet count and mean feature values for each segment."""
    means = [avg(name).alias(f"mean_{name}") for name in FEATURES]
    return (
        df.groupBy("segment").agg(count("*").alias("wallets"), *means).sort("segment")
    )


def _scale_feature(feature: Column, spread: float | None) -> Column:
    """Scale a feature by its standard deviation, ``spread``. Constant features become zero.

    Rounding removes floating-point noise that varies between runs.
    """
    return zeroifnull(F.round(feature / spread, 9)) if spread else lit(0.0)


def _fit(vectors_df: DataFrame, k: int) -> KMeansModel:
    """Fit k-means, retrying with a new seed if a cluster is empty despite enough unique points."""
    k_means = KMeans(featuresCol="point", k=k, initSteps=5, maxIter=100, tol=2e-3)
    for seed in _SEEDS:
        model = k_means.setSeed(seed).fit(vectors_df)
        nonempty_count = sum(size > 0 for size in model.summary.clusterSizes)
        if nonempty_count == k or nonempty_count == vectors_df.distinct().count():
            return model
    raise RuntimeError(
        f"k-means left a segment empty in {len(_SEEDS)} starts; ask for fewer"
    )
