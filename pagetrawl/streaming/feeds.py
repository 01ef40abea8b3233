"""Streaming Parquet file sources for the input tables."""

import math

from pyspark.sql import DataFrame, SparkSession

from pagetrawl.sources.files import SPLIT_BYTES, estimate_size_in_bytes
from pagetrawl.sources.scratch import new_scratch_path
from pagetrawl.sources.tables import SCHEMAS, table_path

_MIN_FILE_BYTES = 2**18


def read_file_stream(
    spark: SparkSession, path: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a directory with the schema of the named input table."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def replay_as_stream(
    spark: SparkSession, data_dir: str, name: str, n_batches: int = 2
) -> DataFrame:
    """Replay a stored table as a stream of micro-batches to backfill a streaming job.

    A table with enough files is read in place. Otherwise it is first range-partitioned by arrival
    order into a scratch directory.
    """
    path = table_path(data_dir, name)
    table = spark.read.schema(SCHEMAS[name]).parquet(path)
    if files_per_batch := len(table.inputFiles()) // n_batches:
        return read_file_stream(spark, path, name, files_per_batch)
    batch_bytes = estimate_size_in_bytes(table) / n_batches
    parallelism = min(
        spark.sparkContext.defaultParallelism, int(batch_bytes / _MIN_FILE_BYTES)
    )
    files_per_batch = max(1, parallelism, math.ceil(batch_bytes / SPLIT_BYTES))
    range_columns = [
        column for column in ("logged_at", table.columns[0]) if column in table.columns
    ]
    staging_path = new_scratch_path(spark, name)
    table.repartitionByRange(n_batches * files_per_batch, *range_columns).write.parquet(
        staging_path
    )
    return read_file_stream(spark, staging_path, name, files_per_batch)
