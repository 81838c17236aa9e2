"""Submit independent Spark jobs concurrently, so that one job's straggler tasks do not leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `job` on every item and return the results in order.

    A failure does not stop the other items. All failures are raised together once every job has ended.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    failures = [future.exception() for future in futures if future.exception()]
    if failures:
        raise ExceptionGroup(
            f"{len(failures)} of {len(futures)} jobs failed: {failures[0]}", failures
        )
    return [future.result() for future in futures]
