"""SparkSession setup and helpers for this package's jobs."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even when doing so introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The feature table alone generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # Recording the call site of every column expression is slow for wide feature tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_CONCURRENT_JOBS = 8


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, spark-submit determines it.

    Results do not depend on these settings, so any other session works too.
    """
    builder = SparkSession.builder.appName("formbook").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, preferring AQE's initial partition count if set."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def round_up_to_full_waves(spark: SparkSession, num_tasks: float) -> int:
    """Round ``num_tasks`` up to a multiple of the core count, so the last wave uses every core."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(1, math.ceil(num_tasks / cores))


def run_concurrently(spark: SparkSession, *tasks: Callable[[], Any]) -> list[Any]:
    """Submit independent Spark jobs from a thread pool and return their results in order.

    This lets one model's small stages use the executors that another model leaves idle.
    """
    with ThreadPoolExecutor(_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
        return [future.result() for future in futures]
