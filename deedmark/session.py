"""Spark session configuration for the CLI, and helpers for running independent actions concurrently."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 10

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column expression takes longer than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Let Spark drop a checkpoint once no DataFrame refers to it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# Per (session, config key): the original value, followed by the overrides of active `with_setting` blocks.
_overrides: dict[tuple[SparkSession, str], dict[object, str | None]] = {}
_overrides_lock = Lock()


def session_builder(app_name: str) -> SparkSession.Builder:
    """Return a builder with the recommended settings. Master and resource sizing are left to `spark-submit`."""
    return SparkSession.builder.appName(app_name).config(map=SESSION_SETTINGS)


@contextmanager
def with_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session setting for the duration of the `with` block.

    Blocks may overlap across threads. The most recent active override takes precedence, and the
    last block to exit restores the original value.
    """
    token = object()
    with _overrides_lock:
        previous_value = spark.conf.get(name, None)
        spark.conf.set(name, value)
        values = _overrides.setdefault((spark, name), {spark: previous_value})
        values[token] = value
    try:
        yield
    finally:
        with _overrides_lock:
            del values[token]
            *earlier_values, latest_value = values.values()
            if not earlier_values:
                del _overrides[spark, name]
            if latest_value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, latest_value)


@contextmanager
def in_background(
    spark: SparkSession,
    actions: Iterable[Callable[[], T]],
    at_once: int = MAX_CONCURRENT_ACTIONS,
) -> Iterator[list[Future[T]]]:
    """Run independent Spark actions in background threads and wait for them when the `with` block exits.

    The threads inherit the caller's job group, so cancelling the caller cancels them too.
    """
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        yield futures
        for future in futures:
            future.result()


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], T]],
    at_once: int = MAX_CONCURRENT_ACTIONS,
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with in_background(spark, actions, at_once) as futures:
        return [future.result() for future in futures]
