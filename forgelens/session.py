"""Spark session configuration and a helper for running independent writes concurrently."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from forgelens.sources.folders import Folder

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings do not affect results; performance on skewed data depends on the AQE settings.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # One value can be a whole listing page, so the default of 4,096 rows may not fit in memory.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Concurrent writers let a task skip the sort when it writes to only a few partitions.
    "spark.sql.maxConcurrentOutputFileWriters": "3",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The plan is rendered after every AQE update, which is slow in the more verbose modes.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Target compressed input size per shuffle partition, and a cap to limit partition overhead.
INPUT_BYTES_PER_PARTITION = 128 << 20
MAX_SHUFFLE_PARTITIONS = 200_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("forgelens")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def tune_shuffle_partitions(spark: SparkSession, source: str) -> None:
    """Scale up the initial shuffle partition count to the source size, unless it is already set.

    AQE coalesces small partitions, but cannot split the oversized partitions of an aggregation.
    """
    config_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    if spark.conf.get(config_key, None) is None:
        num_partitions = (
            Folder(spark, source).total_bytes() // INPUT_BYTES_PER_PARTITION
        )
        if num_partitions > int(spark.conf.get("spark.sql.shuffle.partitions")):
            spark.conf.set(config_key, min(num_partitions, MAX_SHUFFLE_PARTITIONS))


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Call ``action`` on each item in a thread pool so that their Spark jobs share the cluster."""
    with ThreadPoolExecutor() as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        }
        return {item: future.result() for item, future in futures.items()}
