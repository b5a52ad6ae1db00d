"""SparkSession defaults, configurable size limits, and concurrent execution of independent Spark actions."""

import math
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

MAX_BROADCAST_BYTES_KEY = "spark.docktide.maxBroadcastBytes"
MAX_WINDOW_ROWS_KEY = "spark.docktide.maxWindowRows"
DEFAULT_LIMITS = {
    MAX_BROADCAST_BYTES_KEY: 32 * 1024 * 1024,
    MAX_WINDOW_ROWS_KEY: 250_000,
}

SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Jobs reuse generated code across many stages, exceeding the default codegen cache size of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every expression slows down the construction of wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}
MAX_CONCURRENT_ACTIONS = 8


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for these jobs. The tuning does not affect results."""
    builder = SparkSession.builder.appName("docktide").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_size_limit(spark: SparkSession, config_key: str) -> int:
    """Read a size limit from the session config, falling back to the library default."""
    return int(spark.conf.get(config_key, str(DEFAULT_LIMITS[config_key])))


def estimate_num_tasks(spark: SparkSession, total_work: int, work_per_task: int) -> int:
    """Estimate the task count for a compute-heavy stage, where partitioning by input size would give too few tasks."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(total_work / work_per_task)
    )


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], Result]],
    max_workers: int = MAX_CONCURRENT_ACTIONS,
) -> list[Result]:
    """Run independent Spark actions in a thread pool, since small sequential jobs underutilize the cluster."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
