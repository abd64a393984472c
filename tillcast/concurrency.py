"""Run independent Spark actions concurrently so that small jobs don't leave executors idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Apply ``action`` to each item in a thread pool and return the results keyed by item.

    Threads inherit the caller's job group and scratch scope.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        # Wrap the action per item: each thread needs its own copy of Spark's local properties.
        futures = {
            item: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        }
        return {item: future.result() for item, future in futures.items()}
