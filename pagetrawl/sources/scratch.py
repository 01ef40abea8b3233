"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names.

A result that is read more than once is written there as Parquet. Unlike a cache it survives the
loss of executors, and Spark knows its size: a join broadcasts it only if it is under the
session's threshold, and otherwise shuffles both sides and splits the partitions of hot keys.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from pagetrawl.sources.files import HIGH_COMPRESSION_CODEC, resolve_path

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)
_application_folders: dict[str, str] = {}


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(
            configured_dir
            or _create_temp_folder(spark, Path(tempfile.gettempdir()).as_uri())
        )
    return sc.getCheckpointDir()


def _create_temp_folder(spark: SparkSession, parent: str) -> str:
    """Create a directory that is deleted when the application exits."""
    folder = f"{parent}/pagetrawl-{uuid.uuid4().hex}"
    file_system, hadoop_path = resolve_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return folder


def _get_application_folder(spark: SparkSession) -> str:
    parent = get_checkpoint_folder(spark)
    if parent not in _application_folders:
        _application_folders[parent] = _create_temp_folder(spark, parent)
    return _application_folders[parent]


def new_scratch_path(spark: SparkSession, prefix: str = "table") -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{_scope_folder.get() or _get_application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write scratch tables created in this context to a new directory, and delete it on exit."""
    folder = new_scratch_path(spark, "scope")
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        file_system, hadoop_path = resolve_path(spark, folder)
        file_system.delete(hadoop_path, True)


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, using ``spark`` if provided."""
    spark = spark or rows.sparkSession
    path = new_scratch_path(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_texts(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but with higher compression for text-heavy data."""
    path = new_scratch_path(rows.sparkSession)
    rows.write.parquet(path, compression=HIGH_COMPRESSION_CODEC)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def observe_metrics(rows: DataFrame, **totals: str) -> tuple[DataFrame, Observation]:
    """Attach an Observation that computes the given SQL aggregates during the next action."""
    observation = Observation()
    aggregates = [expr(f"{sql} AS {name}") for name, sql in totals.items()]
    return rows.observe(observation, *aggregates), observation


def materialize_with_metrics(
    rows: DataFrame, **totals: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and compute the given SQL aggregates in the same pass."""
    rows, observation = observe_metrics(rows, **totals)
    return materialize(rows), observation.get
