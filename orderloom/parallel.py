"""Helpers for submitting independent Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run the steps concurrently so that straggler tasks do not leave the cluster idle.

    Returns results in input order. If a step fails, the others finish before its error is raised.
    """
    with in_background(spark, *steps) as result_getters:
        return [get_result() for get_result in result_getters]


@contextmanager
def in_background(
    spark: SparkSession, *steps: Callable[[], Any]
) -> Iterator[list[Callable]]:
    """Start the steps in threads and yield one callable per step that blocks for its result.

    Exiting the ``with`` block waits for all steps to finish.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        yield [
            pool.submit(inheritable_thread_target(spark)(step)).result for step in steps
        ]
