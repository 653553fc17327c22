"""Run independent Spark actions concurrently so straggler tasks do not leave the cluster idle."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, action: Callable[[str], Result], names: Sequence[str]
) -> dict[str, Result]:
    """Run `action` concurrently for each name and return the results keyed by name.

    The Spark jobs inherit the caller's job group and tags.
    """
    with ThreadPoolExecutor(len(names)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), name)
            for name in names
        ]
    return {name: future.result() for name, future in zip(names, futures)}
