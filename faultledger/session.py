"""Spark session configuration, and helpers for running independent jobs concurrently."""

import math
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings affect performance only, never results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimise skewed joins even when that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this encoding has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Required to read files with nanosecond timestamps.
    "spark.sql.legacy.parquet.nanosAsLong": "true",
    # One job generates more than the default 100 classes, and evicted classes must be recompiled and warmed up again.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_CONCURRENT_JOBS = 8

# Aggregating this many narrow rows uses a few hundred megabytes of memory per task.
ROWS_PER_TASK = 1_000_000
# Fewer rows do not justify the overhead of a separate task or output file.
MIN_ROWS_PER_TASK = 100_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings; ``settings`` override them.

    In local mode, the shuffle partition count defaults to one per core unless set explicitly.
    """
    builder = SparkSession.builder.appName("faultledger")
    if master:
        builder = builder.master(master)
    spark = builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()
    if (
        is_single_machine(spark)
        and spark.conf.get("spark.sql.shuffle.partitions", None) is None
    ):
        spark.conf.set(
            "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
        )
    return spark


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def partitions_for(spark: SparkSession, row_count: int) -> int:
    """Return ``shuffle_partitions``, reduced for small inputs or increased to cap tasks at ``ROWS_PER_TASK`` rows."""
    preferred_partitions = min(
        shuffle_partitions(spark), row_count // MIN_ROWS_PER_TASK
    )
    return max(1, preferred_partitions, math.ceil(row_count / ROWS_PER_TASK))


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` on each item in a thread pool, so that one job's straggler tasks do not leave the cluster idle.

    The jobs inherit the caller's job group, scheduler pool and scratch scope. Results are returned in the order of
    ``items``; the first exception in that order is raised after all jobs have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
    return [future.result() for future in futures]
