"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable
from contextvars import copy_context
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    get,
    lit,
    sequence,
    transform,
    when,
)

from pagetrawl.session import enable_skew_join_optimization
from pagetrawl.sources.files import repartition_small_input
from pagetrawl.sources.scratch import materialize_with_metrics, scratch_scope
from pagetrawl.sources.tables import table_path

MAX_BROADCAST_BYTES = 32 * 2**20
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
# Evenly distributed partition keys for tables whose rows are expensive to process.
_REPARTITION_KEYS = {"documents": "doc_id", "pages": "page_id"}


def _apply_session_defaults(spark: SparkSession) -> None:
    """Enable skew join optimization and small Arrow batches, unless already configured."""
    enable_skew_join_optimization(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "8m")


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``pages``, ``labels`` or ``benchmark`` with all its columns."""
    _apply_session_defaults(spark)
    rows = spark.read.parquet(table_path(data_dir, name))
    return (
        repartition_small_input(rows, _REPARTITION_KEYS[name])
        if name in _REPARTITION_KEYS
        else rows
    )


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select the operator input columns: ``doc_id`` as a long and a non-null ``text``."""
    _apply_session_defaults(docs.sparkSession)
    return docs.select(col("doc_id").cast("long"), null_to_empty("text").alias("text"))


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Apply :func:`select_texts` and drop rows with a null ``doc_id``."""
    return select_texts(docs).filter("doc_id IS NOT NULL")


def store(rows: DataFrame, **totals: str) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize rows in the shared scratch directory and clean up upstream shuffle files.

    Returns the materialized DataFrame and its metrics: the row count as ``n_rows``, plus any SQL
    aggregates given in ``totals``.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize_with_metrics(rows, n_rows="count(*)", **totals)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def materialize_and_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame], **totals: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize the result of ``build`` with :func:`store` and delete its intermediate tables."""
    outer_context = copy_context()
    with scratch_scope(spark):
        return outer_context.run(store, build(), **totals)


def broadcast_if_small(rows: DataFrame, n_bytes: int | None) -> DataFrame:
    """Add a broadcast hint to avoid a shuffle join if the measured size is within the limit."""
    return broadcast(rows) if (n_bytes or 0) <= MAX_BROADCAST_BYTES else rows


def materialize_lookup_table(rows: DataFrame, row_bytes: str = "32") -> DataFrame:
    """Materialize a lookup table and broadcast it if small, so joins avoid shuffling the texts.

    ``row_bytes`` is a SQL expression for the in-memory size of one row.
    """
    materialized, metrics = store(rows, n_bytes=f"sum({row_bytes})")
    return broadcast_if_small(materialized, metrics["n_bytes"])


def evaluate_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Catalyst inlines a plain column expression into the lambdas that use it, which would
    re-evaluate it for every array element.
    """
    return transform(F.array(value), body)[0]


def index_range(count: Column) -> Column:
    """Return the array 0, 1, ..., ``count - 1``, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(F.array())


def consecutive_elements(array: Column, start: Column, count: int) -> list[Column]:
    """Return ``count`` consecutive elements from index ``start``, with nulls past the end.

    Avoids ``slice``, which would copy the whole array on every call inside a lambda.
    """
    return [get(array, start + offset if offset else start) for offset in range(count)]
