"""Base classes for streaming jobs that commit each micro-batch to a batch store."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_distinct, col, explode, expr
from pyspark.sql.streaming import StreamingQuery

from pagetrawl.session import limit_arrow_batch_size, enable_skew_join_optimization
from pagetrawl.sources.batch_store import BatchStore, TableSpec, epoch_hour
from pagetrawl.sources.scratch import materialize, scratch_scope


def hours_around(time_col: Column, margin_minutes: int = 0) -> Column:
    """Return the distinct epoch hours within ``margin_minutes`` (at most 30) of a timestamp."""
    margin = expr(f"INTERVAL {margin_minutes} MINUTES")
    return array_distinct(
        array(epoch_hour(time_col - margin), epoch_hour(time_col + margin))
    )


def get_affected_hours(
    df: DataFrame, time_col: Column, margin_minutes: int = 0
) -> list[int]:
    """Collect the distinct :func:`hours_around` values; a late row adds only its own hours."""
    hours = (
        df.select(explode(hours_around(time_col, margin_minutes))).dropna().distinct()
    )
    return [hour for (hour,) in hours.collect()]


class StreamingJob(ABC):
    """Incrementally updates the tables under ``root``, resuming from its checkpoint on restart.

    Spark replays an interrupted micro-batch with the same batch ID, and the store tracks whether
    that batch was committed, which gives exactly-once semantics. The stream itself is stateless
    and has no watermark, so late data is never dropped.
    """

    tables: Mapping[str, TableSpec] = {}
    # Number of batches that _seed commits before the first micro-batch.
    seed_batches = 0

    def __init__(self, spark: SparkSession, root: str):
        enable_skew_join_optimization(spark)
        limit_arrow_batch_size(spark)
        self.spark = spark
        self.store = self._open_store(root)

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every``, or with ``availableNow`` by default."""
        if self.store.n_batches < self.seed_batches:
            with scratch_scope(self.spark):
                self._seed()
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self._prepare(*streams)
            .writeStream.foreachBatch(self._process)
            .trigger(**trigger)
        )
        return writer.start(checkpointLocation=f"{self.store.root}/_checkpoint")

    def run(self, *streams: DataFrame) -> DataFrame:
        """Process all available data and return the :meth:`result`."""
        self.start(*streams).awaitTermination()
        return self.result()

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last committed batch."""

    @abstractmethod
    def _apply(self, batch_df: DataFrame) -> None:
        """Process a materialized micro-batch and append one batch to the store."""

    def _prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), streams)

    def _seed(self) -> None:
        """Write the initial state to the store before the stream starts."""

    def _publish(self) -> None:
        """Publish the last committed batch to tables outside the store. Must be idempotent."""

    def _open_store(self, root: str) -> BatchStore:
        return BatchStore(self.spark, root, self.tables)

    def _process(self, micro_batch: DataFrame, batch_id: int) -> None:
        next_batch_id = self.store.n_batches - self.seed_batches
        if batch_id not in (next_batch_id, next_batch_id - 1):
            raise RuntimeError(
                f"checkpoint and tables under {self.store.root} do not match"
            )
        with scratch_scope(self.spark):
            if batch_id == next_batch_id:
                self._apply(materialize(micro_batch, self.spark))
            self._publish()


class DeduplicatingEventJob(StreamingJob):
    """Base class for jobs that deduplicate events from an at-least-once source.

    Duplicates are identical rows, so they share the same ``logged_at``. Previously seen IDs are
    partitioned by that timestamp, and a batch reads only the hours in which its rows were logged.
    """

    # The ID column of each input stream.
    ids: tuple[str, ...]

    @abstractmethod
    def _changes(self, events: DataFrame) -> dict[str, DataFrame]:
        """Return the rows to append to each table, given new, deduplicated, materialized events."""

    def _open_store(self, root: str) -> BatchStore:
        id_fields = "".join(f"{name} bigint, " for name in self.ids)
        seen_spec = TableSpec(f"{id_fields}logged_at timestamp", time="logged_at")
        return BatchStore(self.spark, root, {**self.tables, "seen": seen_spec})

    def _apply(self, batch_df: DataFrame) -> None:
        seen_ids = self.store.read_hours(
            "seen", get_affected_hours(batch_df, col("logged_at"))
        )
        join_condition = [
            batch_df[name].eqNullSafe(seen_ids[name]) for name in self.ids
        ]
        new_events = materialize(
            batch_df.distinct().join(seen_ids, join_condition, "left_anti")
        )
        self.store.append(self._changes(new_events) | {"seen": new_events})
