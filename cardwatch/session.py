"""Helpers for creating a Spark session and running actions concurrently."""

import os
import sys
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Daily runs repeat the same plans, which together generate more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Local runs process small data, where task startup and re-planning overhead outweighs processing time.
LOCAL_SETTINGS = {
    "spark.buffer.pageSize": "2m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    "spark.sql.ui.explainMode": "simple",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms2g -XX:ReservedCodeCacheSize=512m",
}

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
FILE_BATCH_SIZE = "1m"


def get_default_session() -> SparkSession:
    """Return the active session, or create one with the `spark-submit` master and sizing, or else in local mode."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    if "PYSPARK_GATEWAY_PORT" in os.environ:
        return (
            SparkSession.builder.appName("cardwatch").config(map=SETTINGS).getOrCreate()
        )
    return get_local_session()


def get_local_session(cores: int | None = None, memory: str = "8g") -> SparkSession:
    """Return a local-mode session with one shuffle partition per core. `memory` must be at least 2g."""
    cores = cores or os.cpu_count()
    resource_settings = {
        "spark.sql.shuffle.partitions": str(cores),
        "spark.driver.memory": memory,
    }
    builder = SparkSession.builder.appName("cardwatch").master(f"local[{cores}]")
    return builder.config(
        map=SETTINGS | LOCAL_SETTINGS | resource_settings
    ).getOrCreate()


def get_parallelism(spark: SparkSession) -> int:
    """Return the target task count: the larger of the default parallelism and the configured shuffle partitions."""
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return max(spark.sparkContext.defaultParallelism, int(shuffle_partitions or 0))


@contextmanager
def small_arrow_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily reduce the size of the Arrow batches sent to Python workers, for rows that contain whole files.

    A worker holds several copies of a batch, and a default batch contains thousands of rows. Rows are never split.
    """
    previous_size = spark.conf.get(ARROW_BATCH_SETTING)
    spark.conf.set(ARROW_BATCH_SETTING, FILE_BATCH_SIZE)
    try:
        yield
    finally:
        if previous_size != FILE_BATCH_SIZE:
            spark.conf.set(ARROW_BATCH_SETTING, previous_size)


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    This lets small writes use the cores that a large one leaves idle. All actions finish before a failure is raised.
    """
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def pickle_module_by_value(module_name: str) -> None:
    """Serialize a module's functions with the tasks that use them, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
