"""Submit independent Spark jobs concurrently, so that short stages do not leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    parallelism: int = 4,
) -> list[Result]:
    """Apply ``action`` to every item under the caller's job group and return the results in order.

    If one call fails, the others still run to completion before its exception is raised.
    """
    with ThreadPoolExecutor(parallelism) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run a few independent actions concurrently. See :func:`map_concurrently`."""
    return map_concurrently(spark, lambda action: action(), actions, len(actions))
