"""Session set-up, and running independent Spark jobs side by side."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import wraps
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A job has several hundred generated classes, and folds and experiments use the same ones again.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a call site for every column expression dominates the time to build wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the library's defaults; ``spark-submit`` decides whatever is not given."""
    builder = SparkSession.builder.appName("staywise").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """The number of tasks that the session is tuned to spread a shuffle over."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def parallel_map(
    spark: SparkSession,
    work: Callable[[Item], Result],
    items: Iterable[Item],
    threads: int = 8,
) -> list[Result]:
    """Call ``work`` on every item from its own thread, so that their Spark jobs share the cluster.

    The caller's job group, scheduler pool and context variables carry over. Results are in the order of ``items``.
    """
    with ThreadPoolExecutor(threads) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(work), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps as with :func:`in_parallel` and return their results."""
    return parallel_map(spark, lambda step: step(), steps)


def computed_once(compute: Callable[[Item], Result]) -> Result:
    """A property that is computed on first use; threads that ask meanwhile wait rather than repeat its jobs."""

    @wraps(compute)
    def get(owner: Item) -> Result:
        state = vars(owner)
        with state.setdefault(f"_{compute.__name__}_lock", Lock()):
            if compute.__name__ not in state:
                state[compute.__name__] = compute(owner)
        return state[compute.__name__]

    return property(get)
