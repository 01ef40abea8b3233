"""SparkSession configuration and concurrent execution of independent Spark jobs."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Split skewed partitions in every join, even at the cost of an extra shuffle.
_FORCE_SKEW_JOIN_KEY = "spark.sql.adaptive.forceOptimizeSkewedJoin"
# A Python worker uses many times the memory of its largest batch and retains it while idle.
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    _FORCE_SKEW_JOIN_KEY: "true",
    # Graph algorithms write a checkpoint per iteration but only need the latest one.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs create many query plans; these two settings reduce plan building and codegen overhead.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings; ``spark-submit`` supplies the rest."""
    builder = SparkSession.builder.appName("pagetrawl")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def enable_skew_join_optimization(spark: SparkSession) -> None:
    """Force skew join optimization on an externally created session, unless already configured."""
    if spark.conf.get(_FORCE_SKEW_JOIN_KEY, None) is None:
        spark.conf.set(_FORCE_SKEW_JOIN_KEY, "true")


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 3 MiB, unless a size is already configured."""
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "3m")


def run_concurrently(spark: SparkSession, *tasks: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently and return their results in submission order.

    Jobs inherit the caller's job group and scheduler pool. All jobs finish before any exception
    is raised.
    """
    targets = [inheritable_thread_target(spark)(task) for task in tasks]
    with ThreadPoolExecutor(len(targets)) as pool:
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]
