"""Submit independent Spark jobs concurrently so that small jobs do not leave executors idle."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_JOBS = 8

T = TypeVar("T")


def run_concurrently(spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run steps concurrently in the caller's job group and return their results in order.

    If a step fails, its exception is raised after all running steps have finished.
    """
    pool = ThreadPoolExecutor(MAX_JOBS)
    try:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
