"""Spark session setup with the recommended settings for the jobs.

The jobs accept any session; none of these settings affects their results.
"""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    # A load compiles more stages than the default codegen cache holds, and streaming reuses them every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of each column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
MAX_PARALLEL_STEPS = 8

_MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master and resource settings come from spark-submit or `settings`."""
    return (
        SparkSession.builder.appName("coverstar")
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, preferring the AQE initial partition count if set."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def unsorted_writes(spark: SparkSession, folders: int) -> Iterator[None]:
    """Temporarily let each task of a partitioned write use concurrent writers for up to `folders` partitions.

    By default, a task first sorts its rows by partition, buffering or spilling all of them. In this block it
    sorts only the remaining rows, and only once the number of partitions exceeds `folders`.
    """
    previous_limit = spark.conf.get(_MAX_FILE_WRITERS_KEY)
    spark.conf.set(_MAX_FILE_WRITERS_KEY, folders + 1)
    try:
        yield
    finally:
        spark.conf.set(_MAX_FILE_WRITERS_KEY, previous_limit)


def run_in_parallel(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent Spark or I/O-bound steps in a thread pool and return their results once all have finished."""
    with ThreadPoolExecutor(MAX_PARALLEL_STEPS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]
