"""Run a job's independent Spark actions concurrently and report failures by step name."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from forecourt.errors import StepFailedError
from forecourt.sources.warehouse import Warehouse, WriteResult

log = logging.getLogger(__name__)

Result = TypeVar("Result")


def run_step(name: str, action: Callable[[], Result]) -> Result:
    """Run an action, wrapping any failure in a ``StepFailedError`` that names the innermost step."""
    log.info("step %s started", name)
    try:
        return action()
    except StepFailedError:
        raise
    except Exception as error:
        raise StepFailedError(name, error) from error


def run_concurrently(
    spark: SparkSession, steps: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run steps concurrently so that one step's straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(run_step), name, action)
            for name, action in steps.items()
        }
    return {name: future.result() for name, future in futures.items()}


def write_tables_concurrently(
    warehouse: Warehouse, table_builders: Mapping[str, Callable[[], DataFrame]]
) -> dict[str, WriteResult]:
    """Build and write multiple tables concurrently, without publishing them."""

    def make_writer(name: str) -> Callable[[], WriteResult]:
        return lambda: warehouse.write(name, table_builders[name]())

    return run_concurrently(
        warehouse.spark, {name: make_writer(name) for name in table_builders}
    )


def replace_tables(
    warehouse: Warehouse, table_builders: Mapping[str, Callable[[], DataFrame]]
) -> None:
    """Replace multiple tables, publishing only after all writes succeed."""
    publish_tables(warehouse, write_tables_concurrently(warehouse, table_builders))


def publish_tables(
    warehouse: Warehouse, write_results: Mapping[str, WriteResult]
) -> None:
    for name, write_result in write_results.items():
        warehouse.replace(name, write_result)
