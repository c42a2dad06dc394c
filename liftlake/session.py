"""Spark session settings. These affect performance only; results are the same in any session."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    # Split skewed join partitions even if doing so introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Raw text compresses about 30x, so even a small split or partition justifies its own task.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # For the same reason, sorting or aggregating a default 128 MB split would spill to disk.
    "spark.sql.files.maxPartitionBytes": "16m",
    # The JVM does not JIT-compile larger methods, and the generated code that casts a row is close to this limit.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

# Settings that take effect only when the application starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Above 2,000 partitions Spark reports average block sizes, which would hide hot keys from skew join detection.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Recording a call site for every column makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A run compiles several hundred classes, and a stream reuses them in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Every sort, aggregation and broadcast zeroes a full memory page first, and most handle very little data.
    "spark.buffer.pageSize": "4m",
    # Spark regenerates the plan description after each stage, and the default verbose format is slow to build.
    "spark.sql.ui.explainMode": "simple",
}


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Apply any ``DEFAULT_SETTINGS`` not already set, and tune local sessions for their core count."""
    defaults = dict(DEFAULT_SETTINGS)
    if is_local(spark):
        cores = spark.sparkContext.defaultParallelism
        # Use several splits per core, because the loads a job reads are clustered in only a few splits.
        defaults |= {
            "spark.sql.shuffle.partitions": str(cores),
            "spark.sql.files.minPartitionNum": str(4 * cores),
        }
        # Listing local partition directories on the driver is faster than launching a listing job.
        defaults["spark.sql.sources.parallelPartitionDiscovery.threshold"] = "1024"
        # Small table writes are dominated by file open overhead, so keep partitions small to parallelize it.
        defaults["spark.sql.adaptive.coalescePartitions.minPartitionSize"] = "2k"
    return set_if_unset(spark, defaults)


def set_if_unset(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Apply the settings without overriding values already configured on the session."""
    for name, value in settings.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, it is taken from ``spark-submit``."""
    builder = SparkSession.builder.appName("liftlake").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return apply_defaults(builder.getOrCreate())


def is_local(spark: SparkSession) -> bool:
    """Return whether the session is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_parallelism(spark: SparkSession) -> int:
    """Return the larger of the default parallelism and the shuffle partition count, if explicitly set."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions", "1")),
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in argument order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
