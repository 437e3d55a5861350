"""Spark session setup with recommended settings, none of which affect job results."""

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # AQE sizes shuffle partitions, picks broadcast joins by runtime size and handles join skew.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    # Streaming state grows with the number of tokens, so keep it off-heap in RocksDB.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Recording the Python call site of every expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs and iterations repeat the same stages, so cache generated code to avoid recompiling it.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

_SHUFFLE_CLEANUP_SETTINGS = (
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
    "spark.sql.shuffle.orderIndependentChecksum.enabled",
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch",
)
_lock = threading.Lock()
_active_contexts: Counter[SparkSession] = Counter()
_previous_settings: dict[SparkSession, dict[str, str]] = {}


def build_session(
    app_name: str, master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, ``spark-submit`` supplies it."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def discarding_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each action while the context is active.

    Shuffle files otherwise remain until garbage collection, although a step that ends in a
    snapshot never reuses them. Spark also retries downstream stages if a task rerun after executor
    loss partitions its rows differently. Contexts may overlap across threads.
    """
    with _lock:
        if not _active_contexts[spark]:
            _previous_settings[spark] = {
                name: spark.conf.get(name) for name in _SHUFFLE_CLEANUP_SETTINGS
            }
            for name in _SHUFFLE_CLEANUP_SETTINGS:
                spark.conf.set(name, "true")
        _active_contexts[spark] += 1
    try:
        yield
    finally:
        with _lock:
            _active_contexts[spark] -= 1
            if not _active_contexts[spark]:
                for name, value in _previous_settings.pop(spark).items():
                    spark.conf.set(name, value)
