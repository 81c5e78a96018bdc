"""Spark session setup and default SQL configuration."""

import sys
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

from farelake.sources import files

SQL_DEFAULTS = {
    # Allow duplicate keys in JSON objects; the last value is kept.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile larger methods, so those stages run faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Preserve parallelism for compute-heavy stages with small inputs.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Arrow batches sent to Python have several off-heap copies, and rows may contain entire pages or documents.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

# Streaming state grows with the number of IDs seen, so clusters store it on disk in RocksDB instead of on the heap.
CLUSTER_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, it is taken from spark-submit."""
    builder = SparkSession.builder.appName("farelake").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.session.timeZone": "UTC",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            **(settings or {}),
        }
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_defaults(spark)
    if is_local(spark):
        files.skip_local_checksums(spark)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def apply_defaults(spark: SparkSession) -> None:
    """Apply the library's default SQL settings without overriding user-provided values."""
    parallelism = str(spark.sparkContext.defaultParallelism)
    local_defaults = {
        "spark.sql.shuffle.partitions": parallelism,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism,
    }
    defaults = SQL_DEFAULTS | (local_defaults if is_local(spark) else CLUSTER_DEFAULTS)
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def default_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily apply a SQL setting unless it is already set."""
    is_unset = spark.conf.get(key, None) is None
    if is_unset:
        spark.conf.set(key, value)
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps in parallel threads so that their Spark jobs can use otherwise idle cores.

    Returns the results in input order. Waits for all steps to finish before raising the first failure.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def register_module_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so that executors do not need the library installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
