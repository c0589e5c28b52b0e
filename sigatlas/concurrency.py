"""Submit independent Spark jobs concurrently to keep the cluster utilized."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run the steps in threads that share the caller's job group, and return their results."""
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(step)) for step in steps
        ]
        return [future.result() for future in futures]
