"""Shared support for iterative graph algorithms: cached edges and checkpointed node values."""

import math
from collections.abc import Callable, Mapping
from typing import Any, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from pagetrawl.sources.scratch import (
    get_checkpoint_folder,
    materialize,
    observe_metrics,
)

MIN_PARTITION_ROWS = 50_000
# Hash join tables cannot spill, so partitions must be small enough for any executor.
MAX_PARTITION_ROWS = 2_000_000
# A hub (skewed key) is a node with more edges than fit in one slice of a partition.
SLICES_PER_PARTITION = 4
MIN_SLICE_ROWS = 50_000

_LOOP_SETTINGS = {
    "spark.sql.adaptive.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    # Reduce per-iteration planning and explain overhead; there are no filters to infer.
    "spark.sql.constraintPropagation.enabled": False,
    "spark.sql.ui.explainMode": "simple",
}


class GraphLoop:
    """Context manager for iterative message passing over a fixed set of edges.

    Edges are partitioned by source once and cached. Node values stay co-partitioned with them, so
    each iteration shuffles only its pre-aggregated messages. Adaptive query execution (AQE) would
    lose that partitioning at every checkpoint, so the loop runs in a separate session with AQE
    disabled and any extra ``settings`` applied. It sizes its partitions from ``n_rows`` and
    handles skew by salting high-degree nodes.
    """

    def __init__(
        self,
        spark: SparkSession,
        n_rows: int,
        settings: Mapping[str, Any] | None = None,
    ):
        get_checkpoint_folder(spark)
        parallelism = min(
            spark.sparkContext.defaultParallelism, n_rows // MIN_PARTITION_ROWS
        )
        n_partitions = max(2, parallelism, math.ceil(n_rows / MAX_PARTITION_ROWS))
        self._caller = spark
        self._session = spark.newSession()
        shuffle_settings = {"spark.sql.shuffle.partitions": n_partitions}
        for key, value in {
            **_LOOP_SETTINGS,
            **shuffle_settings,
            **(settings or {}),
        }.items():
            self._session.conf.set(key, value)
        self._slice_rows = max(
            MIN_SLICE_ROWS, n_rows // (SLICES_PER_PARTITION * n_partitions)
        )
        self._may_have_hubs = n_rows > 2 * self._slice_rows
        self._cached: list[DataFrame] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        for edges in self._cached:
            edges.unpersist()

    def route(self, edges: DataFrame) -> Callable[[DataFrame], DataFrame]:
        """Partition and cache ``(src, dst, ...)`` edges; return a function joining values to them.

        Values are joined by ``node``. A hub's edges are salted into slices and its values are
        replicated to each, so the broadcast list of hubs has at most
        :data:`SLICES_PER_PARTITION` rows per partition.
        """
        edges = self._adopt(edges).withColumnRenamed("src", "node")
        hubs = self._find_hubs(edges)
        n_slices = coalesce("n_slices", lit(1))
        join_keys = ["node"] if hubs is None else ["node", "slice"]

        def add_salt(df: DataFrame, salt: Column) -> DataFrame:
            if hubs is None:
                return df
            with_hubs = df.join(broadcast(hubs), col("node") == col("hub_node"), "left")
            return (
                with_hubs.withColumn("slice", salt)
                .drop(*hubs.columns)
                .repartition(*join_keys)
            )

        partitioned_edges = (
            add_salt(edges, pmod(xxhash64("dst"), n_slices))
            .repartition(*join_keys)
            .persist()
        )
        self._cached.append(partitioned_edges)
        all_salts = explode(sequence(lit(0), n_slices - 1))
        return lambda values: partitioned_edges.join(
            add_salt(values, all_salts).hint("shuffle_hash"), join_keys
        )

    def start(self, values: DataFrame) -> DataFrame:
        """Bind the initial values to the loop's session and partition them by ``node``."""
        return self._adopt(values).repartition("node")

    def settle(
        self, values: DataFrame, **totals: str
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Checkpoint values, and compute SQL aggregates over them in the same pass."""
        values, observation = observe_metrics(values, **totals)
        return values.checkpoint(), observation.get

    def settle_measured(
        self, values: DataFrame, **totals: str
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Run :meth:`settle` with accurate size statistics, for steps that self-join earlier values.

        A checkpoint inherits its size estimate and a join multiplies estimates, so the estimate's
        digit count would grow exponentially. Caching first replaces it with the actual size.
        """
        self._cached.append(values.persist())
        values.count()
        result = self.settle(values, **totals)
        self._cached.pop().unpersist()
        return result

    def finish(self, values: DataFrame) -> DataFrame:
        """Materialize the result for the caller's session."""
        return materialize(values, self._caller)

    def _adopt(self, df: DataFrame) -> DataFrame:
        """Bind ``df`` to the loop's session.

        A plan runs in the session of its leftmost input, so union onto an empty DataFrame.
        """
        return (
            self._session.range(0)
            .limit(0)
            .select()
            .unionByName(df, allowMissingColumns=True)
        )

    def _find_hubs(self, edges: DataFrame) -> DataFrame | None:
        if not self._may_have_hubs:
            return None
        n_slices = ceil(count("*") / self._slice_rows).alias("n_slices")
        hubs = (
            edges.groupBy(col("node").alias("hub_node"))
            .agg(n_slices)
            .filter("n_slices > 1")
        )
        hubs, metrics = self.settle(hubs, n_hubs="count(*)")
        return hubs if metrics["n_hubs"] else None


def step_constant_sql(value: float) -> str:
    """Build SQL for a constant that changes each iteration. Requires a ``node`` column.

    A plain literal is inlined into the generated code, forcing a recompile on every iteration.
    """
    return f"array({value!r}D, {value!r}D)[int(node > 0)]"
