"""SparkSession setup and concurrent execution of independent Spark jobs."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A load compiles a few hundred classes, which streaming reuses in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The first upper() or lower() would otherwise spend seconds per JVM building ICU tables.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the CLI and tests. The library works without these settings."""
    builder = SparkSession.builder.appName("runsheet")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def run_concurrently(spark: SparkSession, steps: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent steps concurrently so that small jobs do not leave the cluster idle.

    All steps finish before the first exception, if any, is raised.
    """
    thread_targets = [inheritable_thread_target(spark)(step) for step in steps]
    with ThreadPoolExecutor(max(len(thread_targets), 1)) as pool:
        futures = [pool.submit(step) for step in thread_targets]
    return [future.result() for future in futures]
