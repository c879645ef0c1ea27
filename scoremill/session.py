"""Spark session configuration and a helper for running independent writes concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
# Cluster and caller settings take precedence over these defaults.
TUNING_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Allow shuffled hash joins, to avoid sorting the attempts when a dimension is too large to broadcast.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Unlike the default encoding, this one has min/max statistics for data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streams keep state for every key they have seen. RocksDB holds it on disk and checkpoints only the changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Maps (session ID, config key) to the original value followed by the active overrides.
_active_overrides: dict[tuple[int, str], list[str]] = {}
_overrides_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for the jobs. Tuning affects only performance, never results."""
    builder = SparkSession.builder.appName("scoremill").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in TUNING_DEFAULTS.items():
        spark.conf.set(key, spark.conf.get(key, value))
    return spark


@contextmanager
def temporary_setting(
    spark: SparkSession, key: str, value: str | int
) -> Iterator[None]:
    """Temporarily override a performance-only setting. Overrides from multiple threads may overlap."""
    with _overrides_lock:
        values = _active_overrides.setdefault((id(spark), key), [spark.conf.get(key)])
        values.append(str(value))
        spark.conf.set(key, value)
    try:
        yield
    finally:
        with _overrides_lock:
            del values[values.index(str(value), 1)]
            spark.conf.set(key, values[-1])
            if len(values) == 1:
                del _active_overrides[id(spark), key]


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap file listing parallelism, so Spark does not launch one task per path."""
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    return temporary_setting(spark, setting, spark.sparkContext.defaultParallelism)


def run_concurrently[Item, Result](
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Submit Spark jobs for a few independent items concurrently, so small tables do not wait for large ones.

    All items run to completion before the first failure is raised.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]
