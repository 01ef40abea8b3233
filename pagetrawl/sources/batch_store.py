"""Crash-safe Parquet tables that are updated in atomic batches.

Each batch writes its changes to ``batch=<n>`` partitions, followed by a commit marker. Readers see
only committed batches, so all tables in a store update atomically and an interrupted batch can
simply be retried.
"""

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, unix_micros
from pyspark.sql.types import StructType

from pagetrawl.session import run_concurrently
from pagetrawl.sources import files
from pagetrawl.sources.keyed import SHARD_COLUMN, KeySet, repartition_by_shard
from pagetrawl.sources.tables import create_local_table

_MICROS_PER_HOUR = 3_600_000_000


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, batch merge strategy and partitioning.

    By default the table is append-only. If set, ``fold`` merges rows from multiple batches,
    ordered by their ``batch`` column, into the current state. A full snapshot of that state is
    written every ``snapshot_every`` batches, and reads start from the latest snapshot. A
    ``replaced`` table is fully rewritten by every batch.

    A table with a ``key`` is sharded by that column. An append-only table may instead specify a
    ``time`` column to be partitioned by day.
    """

    schema: str
    fold: Callable[[DataFrame], DataFrame] | None = None
    snapshot_every: int = 25
    replaced: bool = False
    key: str | None = None
    time: str | None = None

    def folders(self, last_batch: int) -> range:
        """Return the ``batch`` partition numbers needed to read the table as of ``last_batch``.

        Snapshots alternate between two partition ranges, so superseded batches are overwritten.
        """
        if not (self.fold or self.replaced):
            return range(last_batch + 1)
        period = 1 if self.replaced else self.snapshot_every
        last_partition = last_batch % (2 * period)
        return range(last_partition - last_partition % period, last_partition + 1)


def make_sum_fold(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Return a fold that sums counter deltas by key and drops rows whose counters are all 0."""

    def sum_deltas(deltas: DataFrame) -> DataFrame:
        counter_columns = deltas.drop(*keys, "batch").columns
        totals = deltas.groupBy(*keys).agg(
            *[F.sum(name).alias(name) for name in counter_columns]
        )
        return totals.filter(" OR ".join(f"{name} != 0" for name in counter_columns))

    return sum_deltas


def epoch_hour(timestamp: Column | str) -> Column:
    """Convert a timestamp to whole hours since the Unix epoch (UTC)."""
    return floor(unix_micros(timestamp) / _MICROS_PER_HOUR)


def epoch_day(timestamp: Column | str) -> Column:
    """Convert a timestamp to whole days since the Unix epoch (UTC)."""
    return floor(epoch_hour(timestamp) / 24)


def read_day_partitions(
    spark: SparkSession, path: str, schema: str, days: Collection[int]
) -> DataFrame:
    """Read the given ``day=`` partitions of a table without listing the others."""
    file_system, _ = files.resolve_path(spark, path)
    partition_paths = [f"{path}/day={day}" for day in sorted(days)]
    if existing_paths := [
        p
        for p in partition_paths
        if file_system.exists(files.resolve_path(spark, p)[1])
    ]:
        return (
            spark.read.schema(f"{schema}, day bigint")
            .option("basePath", path)
            .parquet(*existing_paths)
        )
    return create_local_table(spark, [], f"{schema}, day bigint")


class BatchStore:
    """A single-writer directory of tables. Batches are numbered consecutively from 0."""

    def __init__(self, spark: SparkSession, root: str, tables: Mapping[str, TableSpec]):
        self.spark = spark
        self.root = root
        self.tables = tables
        file_system, marker_dir = files.resolve_path(spark, f"{root}/_batches")
        self.n_batches = (
            len(file_system.listStatus(marker_dir))
            if file_system.exists(marker_dir)
            else 0
        )

    def read(self, name: str, keys: KeySet | None = None) -> DataFrame:
        """Read a table as of the last committed batch, optionally filtered to ``keys``.

        An unfiltered read of a keyed table retains the ``shard`` column for later lookups.
        """
        df = self._stored_rows(name)
        fold = self.tables[name].fold
        df = keys.rows_of(df) if keys else df
        return (fold(df) if fold else df).drop("batch")

    def read_hours(self, name: str, hours: Collection[int]) -> DataFrame:
        """Read the committed rows of a time-partitioned table for the given epoch hours."""
        schema = f"{self.tables[name].schema}, hour bigint, batch int"
        df = read_day_partitions(
            self.spark, f"{self.root}/{name}", schema, {hour // 24 for hour in hours}
        )
        predicate = (col("batch") < self.n_batches) & col("hour").isin(list(hours))
        return df.filter(predicate).drop("day", "hour", "batch")

    def append(self, changes: Mapping[str, DataFrame], expected_bytes: int = 0) -> None:
        """Write and commit the next batch. ``changes`` must have an entry for every table.

        ``expected_bytes`` determines the number of shards for keyed tables.
        """
        writes = [
            partial(self._write, name, changes[name], expected_bytes)
            for name in self.tables
        ]
        run_concurrently(self.spark, *writes)
        files.write_marker(self.spark, f"{self.root}/_batches/{self.n_batches}")
        self.n_batches += 1

    def no_rows(self, name: str) -> DataFrame:
        """Return an empty DataFrame with a table's schema, for batches with no changes to it."""
        return create_local_table(self.spark, [], self.tables[name].schema)

    def _stored_rows(self, name: str) -> DataFrame:
        if not self.n_batches:
            return self.no_rows(name).withColumn("batch", lit(0))
        spec = self.tables[name]
        base_path = f"{self.root}/{name}"
        schema = f"{spec.schema}, batch int" + (
            f", {SHARD_COLUMN} string" if spec.key else ""
        )
        partition_paths = [
            f"{base_path}/batch={batch}" for batch in spec.folders(self.n_batches - 1)
        ]
        return (
            self.spark.read.schema(schema)
            .option("basePath", base_path)
            .parquet(*partition_paths)
        )

    def _write(self, name: str, df: DataFrame, expected_bytes: int) -> None:
        spec = self.tables[name]
        schema = StructType.fromDDL(spec.schema)
        partitions = spec.folders(self.n_batches)
        df = df.to(schema)
        path = f"{self.root}/{name}/batch={partitions[-1]}"
        if spec.fold and self.n_batches and len(partitions) == 1:
            existing_df = self._stored_rows(name)
            expected_bytes += files.estimate_size_in_bytes(existing_df)
            batch_df = df.withColumn("batch", lit(self.n_batches))
            df = spec.fold(existing_df.drop(SHARD_COLUMN).unionByName(batch_df)).to(
                schema
            )
        if spec.time:
            time_columns = {"hour": epoch_hour(spec.time), "day": epoch_day(spec.time)}
            dated_df = df.withColumns(time_columns | {"batch": lit(self.n_batches)})
            sorted_df = dated_df.hint("rebalance", "day").sortWithinPartitions(
                "day", "batch", "hour"
            )
            files.overwrite_partitions(sorted_df, f"{self.root}/{name}", "day", "batch")
        elif spec.key:
            files.overwrite_table(
                repartition_by_shard(df, spec.key, expected_bytes),
                path,
                partition_by=SHARD_COLUMN,
            )
        else:
            files.overwrite_table(df, path)
