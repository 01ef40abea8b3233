"""Posting lists as compressed blocks with skip data.

For each posting, a block stores the delta from the previous doc id (0 for the first), the number of
offsets, the first offset and the deltas between offsets. Each number is a base-128 varint, least
significant byte first, with the continuation bit set on all bytes but the last.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_list,
    count,
    expr,
    lag,
    row_number,
    sort_array,
    struct,
)

from pagetrawl.functions import varints
from pagetrawl.functions.arrays import lengths_to_offsets, concat_ranges
from pagetrawl.operators.grouping import repartition_by_workload
from pagetrawl.operators.index import compute_document_frequencies
from pagetrawl.sources.scratch import materialize, materialize_with_metrics

BLOCK_POSTINGS = 128
# Longer posting lists are split by doc id into runs of about this size, encoded by separate tasks.
RUN_POSTINGS = 50_000


def compress_postings(
    postings: DataFrame, block_size: int = BLOCK_POSTINGS
) -> DataFrame:
    """Encode materialized ``(term, doc_id, tf, offsets)`` rows as ``packed`` blocks by term and id.

    Readers skip blocks using ``first_doc_id``, ``last_doc_id`` and ``max_tf``. Postings are
    shuffled once, into runs; a block that spans runs is concatenated from encoded partial blocks.
    """
    run_window = Window.partitionBy("term", "start").orderBy("doc_id")
    block_no = expr(f"int(place DIV {block_size} + 1) AS block_no")
    gap_from = f"if(min(place) % {block_size} = 0, min(doc_id), max(id_before))"
    partial_blocks = (
        _partition_into_runs(postings)
        .withColumn("place", col("start") + row_number().over(run_window) - 1)
        .groupBy("term", "start", block_no)
        .agg(
            F.min("doc_id").alias("first_doc_id"),
            F.max("doc_id").alias("last_doc_id"),
            count("*").alias("n_postings"),
            F.max("tf").alias("max_tf"),
            expr(gap_from).alias("gap_from"),
            sort_array(collect_list(struct("doc_id", "offsets"))).alias("packed"),
        )
        .withColumn("packed", arrow_udf(_encode_blocks, "binary")("packed", "gap_from"))
    )
    sorted_parts = "sort_array(collect_list(struct(start, packed))).packed"
    return partial_blocks.groupBy("term", "block_no").agg(
        F.min("first_doc_id").alias("first_doc_id"),
        F.max("last_doc_id").alias("last_doc_id"),
        F.sum("n_postings").cast("int").alias("n_postings"),
        F.max("max_tf").alias("max_tf"),
        expr(
            f"aggregate({sorted_parts}, X'', (block, piece) -> concat(block, piece)) AS packed"
        ),
    )


def _partition_into_runs(postings: DataFrame) -> DataFrame:
    """Partition postings by run, adding its ``start`` position and preceding id, ``id_before``.

    The broadcast tables have at most two rows per :data:`RUN_POSTINGS` postings.
    """
    frequent_terms, metrics = materialize_with_metrics(
        compute_document_frequencies(postings)
        .selectExpr("term", f"ceil(df / {RUN_POSTINGS}) AS n_runs")
        .filter("n_runs > 1"),
        most="max(n_runs)",
    )
    if not metrics["most"]:
        by_term = repartition_by_workload(postings, postings.count(), "term")
        return by_term.selectExpr("*", "0L AS start", "bigint(NULL) AS id_before")
    n_ranges = 4 * metrics["most"]
    with_run_counts = postings.join(broadcast(frequent_terms), "term", "left")
    probs = [n / n_ranges for n in range(1, n_ranges)]
    quantiles = with_run_counts.filter("n_runs > 1").approxQuantile(
        "doc_id", probs, 0.1 / n_ranges
    )
    splits = [-math.inf, *sorted(set(quantiles)), math.inf]
    bucketed = Bucketizer(
        splits=splits, inputCol="doc_id", outputCol="range_no"
    ).transform(with_run_counts)
    bucketed = bucketed.withColumn(
        "run_no", expr(f"bigint(range_no) * n_runs DIV {n_ranges}")
    )
    term_window = Window.partitionBy("term").orderBy("run_no")
    runs = (
        bucketed.filter("n_runs > 1")
        .groupBy("term", "run_no")
        .agg(count("*").alias("n"), F.max("doc_id").alias("last_id"))
        .select(
            "term",
            "run_no",
            (F.sum("n").over(term_window) - col("n")).alias("start"),
            lag("last_id").over(term_window).alias("id_before"),
        )
    )
    with_runs = bucketed.join(broadcast(materialize(runs)), ["term", "run_no"], "left")
    with_runs = with_runs.select(*postings.columns, "start", "id_before").fillna(
        0, ["start"]
    )
    return repartition_by_workload(with_runs, postings.count(), "term", "start")


def _delta_encode(
    values: np.ndarray, starts: np.ndarray, initial: np.ndarray | int
) -> np.ndarray:
    """Return unsigned deltas between adjacent values, using ``initial`` at each run start."""
    deltas = np.diff(values, prepend=0)
    deltas[starts] = initial
    return deltas.view(np.uint64)


def _encode_blocks(blocks: pa.Array, gap_from: pa.Array) -> pa.Array:
    ids, offset_lists = blocks.flatten().flatten()
    doc_ids = ids.to_numpy()
    block_bounds = lengths_to_offsets(pc.list_value_length(blocks).to_numpy())
    counts = pc.list_value_length(offset_lists).to_numpy()
    offsets = offset_lists.flatten().to_numpy()
    starts = lengths_to_offsets(counts)[:-1]
    bounds = lengths_to_offsets(counts + 2)
    values = np.empty(bounds[-1], np.uint64)
    initial_deltas = doc_ids[block_bounds[:-1]] - gap_from.to_numpy()
    values[bounds[:-1]] = _delta_encode(doc_ids, block_bounds[:-1], initial_deltas)
    values[bounds[:-1] + 1] = counts
    values[concat_ranges(bounds[:-1] + 2, counts)] = _delta_encode(
        offsets, starts, offsets[starts]
    )
    return varints.encode(values, bounds[block_bounds])
