"""Submit independent Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_MAX_CONCURRENT_JOBS = 8


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` for each item in a thread pool and return the results in input order.

    A feed has a few very large tables and many small ones. Writing the small ones sequentially
    would leave most of the cluster idle. Jobs inherit the caller's job group. If one fails,
    in-flight jobs finish before its exception is raised.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run zero-argument callables concurrently. See :func:`map_concurrently`."""
    return map_concurrently(spark, lambda job: job(), jobs)
