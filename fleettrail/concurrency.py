"""Parallelism helpers for job steps or inputs that are too small to use all cores."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run all actions concurrently to completion and return their results.

    If any fail, the first exception in argument order is raised. Actions inherit the caller's
    job group, so cancelling the caller cancels them too.
    """
    with ThreadPoolExecutor(max_workers=len(actions) or 1) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def repartition_across_cores(df: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    A micro-batch may be one file with one row group, which a single task would have to parse.
    An input with more partitions than cores is returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, *unique_key)
        if df.rdd.getNumPartitions() <= num_cores
        else df
    )
