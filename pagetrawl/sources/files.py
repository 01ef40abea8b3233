"""I/O helpers for text files, Parquet tables and marker files on any Hadoop file system."""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

SPLIT_BYTES = 128 * 2**20
# Compresses text much better than the default Parquet codec.
HIGH_COMPRESSION_CODEC = "zstd"
_STATE_MARKER = "_state"
_UNFINISHED = "unfinished"


class UnfinishedOutputError(ValueError):
    """An output directory was only partially written. Rerun the job that writes it to repair it."""


def resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop file system and fully qualified Hadoop path for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)


def resolve_path_in_task(uri: str) -> tuple[FileSystem, str]:
    """Resolve a qualified URI with pyarrow. Use instead of :func:`resolve_path` in Python tasks."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a marker file that records a job's progress."""
    file_system, hadoop_path = resolve_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.writeUTF(text)
    finally:
        stream.close()


@contextmanager
def replacing(spark: SparkSession, folder: str, kind: str) -> Iterator[None]:
    """Mark ``folder`` as unfinished while its tables are rewritten; record ``kind`` on success."""
    write_marker(spark, f"{folder}/{_STATE_MARKER}", _UNFINISHED)
    yield
    write_marker(spark, f"{folder}/{_STATE_MARKER}", kind)


def read_output_kind(spark: SparkSession, folder: str) -> str | None:
    """Return the output kind recorded by :func:`replacing`, or None if there is no state marker."""
    file_system, marker_path = resolve_path(spark, f"{folder}/{_STATE_MARKER}")
    if not file_system.exists(marker_path):
        return None
    stream = file_system.open(marker_path)
    try:
        kind = stream.readUTF()
    finally:
        stream.close()
    if kind == _UNFINISHED:
        raise UnfinishedOutputError(f"the run that wrote {folder} did not finish")
    return kind


def validate_output_paths(
    spark: SparkSession, inputs: Sequence[str], outputs: Sequence[str]
) -> None:
    """Raise ValueError if overwriting an output would delete an input or another output."""
    paths = [
        resolve_path(spark, path)[1].toString().rstrip("/") + "/"
        for path in (*outputs, *inputs)
    ]
    for i, output_path in enumerate(paths[: len(outputs)]):
        for other_path in paths[:i] + paths[i + 1 :]:
            if other_path.startswith(output_path):
                raise ValueError(f"writing {output_path} would replace {other_path}")


def estimate_size_in_bytes(df: DataFrame) -> int:
    """Estimate the size of a file scan from plan statistics, which reflect its listed files."""
    return int(str(df._jdf.queryExecution().analyzed().stats().sizeInBytes()))


def repartition_small_input(df: DataFrame, key: str) -> DataFrame:
    """Repartition an input that has too few files and splits to use all cores.

    Large inputs are returned unchanged, so at most one split per core is ever shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if (
        estimate_size_in_bytes(df) >= parallelism * SPLIT_BYTES
        or len(df.inputFiles()) >= parallelism
    ):
        return df
    return df.repartition(parallelism, key)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file or directory into a single ``line`` column."""
    return spark.read.text(path).select(col("value").alias("line"))


def write_lines(df: DataFrame, line_column: Column | str, path: str) -> None:
    """Overwrite a directory with one line of text per row."""
    df.select(line_column).write.mode("overwrite").text(path)


def overwrite_table(
    df: DataFrame, path: str, partition_by: str | None = None, codec: str | None = None
) -> DataFrame:
    """Overwrite an entire Parquet table and read it back."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.parquet(path, partitionBy=partition_by, compression=codec)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def overwrite_partitions(df: DataFrame, path: str, *partition_by: str) -> None:
    """Overwrite only the partitions of a Parquet table that are present in ``df``."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.parquet(path, partitionBy=list(partition_by))
