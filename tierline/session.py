"""Spark session setup and helpers for running independent jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SESSION_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Jobs share wide projections. These two options let them reuse the generated classes and JIT-compiled code.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site costs several JVM calls for every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_spark_session(
    name: str = "tierline", options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session; the master and the resources come from ``spark-submit`` or ``options``."""
    return (
        SparkSession.builder.appName(name)
        .config(map={**SESSION_OPTIONS, **(options or {})})
        .getOrCreate()
    )


@contextmanager
def default_options(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Apply any ``options`` not already set on the session, and unset them on exit."""
    missing_keys = [key for key in options if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, options[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)


def map_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Run ``job`` on each item in a thread pool so the Spark jobs overlap, and return results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently and return their results in input order."""
    return map_concurrently(spark, lambda job: job(), jobs)
