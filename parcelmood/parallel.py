"""Submit independent Spark jobs concurrently, so that one job's straggler tasks do not leave cores idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULT_CONCURRENCY = 8


def map_jobs(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    concurrency: int = DEFAULT_CONCURRENCY,
) -> list[Result]:
    """Run `job` concurrently for each item, in the caller's job group, and return the results in input order."""
    with ThreadPoolExecutor(concurrency) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def run_jobs(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run zero-argument jobs concurrently and return their results in input order."""
    return map_jobs(spark, lambda job: job(), jobs)
