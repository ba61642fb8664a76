"""Submit independent Spark jobs concurrently, so that small jobs do not leave the cluster idle.

The jobs inherit the caller's job group and scheduler pool, so cancelling the group cancels them.
"""

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import ContextVar
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_previous_load: ContextVar[Future | None] = ContextVar("load_before", default=None)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run the actions concurrently, wait for all to finish and raise the first failure, if any."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply `action` to each item concurrently."""
    return run_concurrently(spark, *(partial(action, item) for item in items))


def run_with_ordered_commits(
    spark: SparkSession, *loads: Callable[[], Result]
) -> list[Result]:
    """Load different tables concurrently, committing them in the given order.

    All loads compute and stage their rows in parallel, but each commits only after the previous
    one has finished. If a load fails, no later load commits.
    """

    def run_load(load: Callable[[], Result], previous: Future | None) -> Result:
        _previous_load.set(previous)
        result = load()
        wait_for_previous_commit()
        return result

    futures: list[Future] = []
    with ThreadPoolExecutor() as pool:
        for load in loads:
            previous = futures[-1] if futures else None
            futures.append(
                pool.submit(inheritable_thread_target(spark)(run_load), load, previous)
            )
    return [future.result() for future in futures]


def wait_for_previous_commit() -> None:
    """Block until the previous load has finished.

    Tables call this before committing. It is a no-op outside `run_with_ordered_commits`.
    """
    if previous := _previous_load.get():
        previous.result()
