"""Ranking and numbering rows without shuffling a large group into a single task."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id

from pagetrawl.sources.scratch import materialize
from pagetrawl.sources.tables import create_local_table

# The most ordinary rows a task sorts or aggregates in memory, and the fewest that justify a task.
MAX_PORTION_ROWS = 1_000_000
MIN_ROWS_PER_PARTITION = 20_000


def repartition_by_workload(
    df: DataFrame, n_rows: int, *keys: Column | str
) -> DataFrame:
    """Repartition by ``keys`` for a workload equivalent to ``n_rows`` ordinary rows.

    Adaptive query execution sizes partitions by shuffle bytes, ignoring how much a task expands them.
    """
    parallelism = min(
        df.sparkSession.sparkContext.defaultParallelism,
        n_rows // MIN_ROWS_PER_PARTITION,
    )
    return df.repartition(
        max(2, parallelism, math.ceil(n_rows / MAX_PORTION_ROWS)), *keys
    )


def top_k_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``rank_col``.

    For ``k`` up to 1000 Spark applies the group limit on the map side, so no task shuffles more
    than ``k`` rows per group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)


def first_row_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_k_per_group(df, group_by, order_by, 1, "place").drop("place")


def with_prefix_sum(
    df: DataFrame, order_by: Sequence[str], weight: Column, output_col: str
) -> DataFrame:
    """Add the global exclusive prefix sum of ``weight``; the ``order_by`` keys must be unique.

    Each range partition is summed by its own task; only one total per partition is collected.
    """
    partitioned = df.repartitionByRange(*order_by).withColumn(
        "range_no", spark_partition_id()
    )
    partitioned = materialize(partitioned)
    totals = dict(sorted(partitioned.groupBy("range_no").agg(F.sum(weight)).collect()))
    offsets = create_local_table(
        df.sparkSession,
        zip(totals, accumulate(totals.values(), initial=0)),
        "range_no int, range_start bigint",
    )
    partition_window = Window.partitionBy("range_no").orderBy(*order_by)
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        partitioned.join(broadcast(offsets), "range_no")
        .withColumn(
            output_col, col("range_start") + F.sum(weight).over(running_window) - weight
        )
        .drop("range_no", "range_start")
    )
