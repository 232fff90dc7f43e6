"""Run independent Spark jobs concurrently so that small jobs don't block each other."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, names: Sequence[str], func: Callable[[str], Result]
) -> dict[str, Result]:
    """Call ``func`` for each name in a thread that inherits the caller's job group and tags."""
    with ThreadPoolExecutor(max(len(names), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), name) for name in names
        ]
    return {name: future.result() for name, future in zip(names, futures)}
