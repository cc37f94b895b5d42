"""Spark session configuration and concurrent job execution."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Defaults, applied only to keys that are not already set on the session.
TUNING_CONF = {
    # Optimize skewed joins even when that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Readings compress so well that a file or shuffle of a few megabytes is worth several tasks.
    "spark.sql.files.openCostInBytes": str(256 * 1024),
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": str(256 * 1024),
    # Nearly all readings are distinct, so a small first-level hash map only adds a lookup miss.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
}

# Per-series state grows with the station network, so store it on disk rather than on the heap.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def set_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> None:
    """Apply defaults for config keys that are not already set on the session."""
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def configure(spark: SparkSession) -> SparkSession:
    """Apply tuning defaults and set the session time zone to UTC, since stations report in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    set_defaults(spark, TUNING_CONF)
    return spark


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, action: Callable, items: Iterable) -> list:
    """Run an action on each item concurrently, in the caller's job group and scheduler pool."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
