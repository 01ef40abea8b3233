"""Approximate neighbourhood metrics for every title, at a cost linear in the edge count."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    expr,
    get,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    posexplode,
    struct,
)

from pagetrawl.operators.graph.links import LinkGraph, reverse_edges
from pagetrawl.operators.graph.loop import GraphLoop, step_constant_sql
from pagetrawl.operators.graph.pagerank import DAMPING
from pagetrawl.sources.scratch import materialize

# 2**9 HyperLogLog registers per title give a standard error of 4.6%.
REACH_SKETCH_PRECISION = 9
# For partition sizing, a sketch or a node's pending pushes count as this many ordinary rows.
_ROW_WEIGHT = 8

# Upper bound on the absolute error of a personalised PageRank estimate.
MAX_ERROR = 0.018
_RESIDUAL_LOG_SETTINGS = {
    # Let tables partitioned by node be unioned, and joined on additional keys, without a shuffle.
    "spark.sql.unionOutputPartitioning": True,
    "spark.sql.requireAllClusterKeysForCoPartition": False,
    # Codegen stage IDs change as the log grows, which would force recompilation at every step.
    "spark.sql.codegen.useIdInClassName": False,
}


def estimate_supporters(graph: LinkGraph, max_hops: int = 3) -> DataFrame:
    """Estimate how many other titles can reach each title within 1 to ``max_hops`` links.

    Each title has a HyperLogLog sketch of those titles and itself. Every hop merges in the
    sketches of its in-neighbours (HyperANF; Boldi, Rosa and Vigna, 2011).
    """
    edges = graph.edges.unionByName(
        graph.nodes.selectExpr("node AS src", "node AS dst")
    )
    with GraphLoop(edges.sparkSession, graph.size * _ROW_WEIGHT) as loop:
        propagate = loop.route(edges)
        sketches = loop.start(graph.nodes.select("node"))
        sketch_agg = hll_sketch_agg("node", REACH_SKETCH_PRECISION)
        estimates = sketches.selectExpr("node", "0L AS within_0")
        for hops in range(1, max_hops + 1):
            merged = (
                propagate(sketches)
                .groupBy("dst")
                .agg(sketch_agg)
                .toDF("node", "sketch")
            )
            sketches, sketch_agg = merged.checkpoint(), hll_union_agg("sketch")
            estimate = greatest(hll_sketch_estimate("sketch") - 1, f"within_{hops - 1}")
            estimates = estimates.join(sketches, "node").withColumn(
                f"within_{hops}", estimate
            )
            estimates = estimates.drop("sketch")
        estimates = loop.finish(estimates)
    by_hops = posexplode(array(*estimates.columns[1:])).alias(
        "hops", "approx_supporters"
    )
    return (
        estimates.join(graph.titles(), "node")
        .select("title", by_hops)
        .filter("hops > 0")
    )


def estimate_personalized_pagerank(
    graph: LinkGraph, min_rank: float = 0.03, max_error: float = MAX_ERROR
) -> DataFrame:
    """Estimate personalised PageRank from every title to the other titles in a single run.

    Uses reverse push (Andersen et al., 2007) to propagate the expected visits to each target
    (``goal``) backwards along the edges. A node adds incoming mass to its residual and pushes it
    once it reaches ``max_error``. When no residual does, ``max_error`` bounds the error of every
    rank. A node's visits sum to at most the walk length, which bounds its number of pushes. The
    null target matches any node, so its visits are the expected walk length, used to normalise
    the other visit counts.

    Each step shuffles only its pushes and logs only the changed residuals. The log is append-only
    and never shuffled, so disk usage scales with the number of pushes rather than steps.
    """
    transition_probs = graph.edges.groupBy("src").agg(
        (DAMPING / F.count("*")).alias("step_chance")
    )
    edges = reverse_edges(graph.edges.join(materialize(transition_probs), "src"))
    initial_residuals = graph.nodes.selectExpr(
        "node", "explode(array(node, NULL)) AS goal", "1D AS residual"
    )
    unpushed_sql = "coalesce(max_by(if(is_due, 0D, residual), step), 0D)"
    with GraphLoop(
        edges.sparkSession, graph.size * _ROW_WEIGHT, _RESIDUAL_LOG_SETTINGS
    ) as loop:
        propagate_back, updated, log = (
            loop.route(edges),
            loop.start(initial_residuals),
            None,
        )
        for step in count():
            latest = _pack_residuals(updated, step, max_error)
            latest, metrics = loop.settle_measured(latest, n_due="count_if(is_due)")
            log = latest if log is None else log.union(latest)
            if not metrics["n_due"]:
                break
            pushes = propagate_back(latest.filter("is_due"))
            receivers = pushes.selectExpr("dst AS node").distinct().hint("shuffle_hash")
            inflow = (
                _explode_residuals(pushes)
                .selectExpr("dst", "goal AS aim", "residual * step_chance AS amount")
                .repartition("dst")
                .groupBy("dst", "aim")
                .agg(F.sum("amount").alias("amount"))
            )
            updated = (
                _explode_residuals(log.join(receivers, "node"))
                .join(
                    inflow.hint("shuffle_hash"),
                    expr("node = dst AND goal <=> aim"),
                    "right",
                )
                .groupBy("dst", "aim")
                .agg(expr(f"max(amount) + {unpushed_sql}"))
                .toDF(*initial_residuals.columns)
            )
        total_visits = expr(f"sum(if(is_due, residual, 0D)) + {unpushed_sql} AS visits")
        visits = _explode_residuals(log).groupBy("node", "goal").agg(total_visits)
        visits = loop.finish(visits.filter(col("visits") >= min_rank))
    walk_lengths = visits.filter("goal IS NULL").selectExpr(
        "node", "visits AS walk_length"
    )
    return (
        visits.filter("goal != node")
        .join(walk_lengths, "node")
        .withColumn("approx_rank", col("visits") / col("walk_length"))
        .filter(col("approx_rank") >= min_rank)
        .join(graph.titles(), "node")
        .join(graph.titles("goal", "related_title"), "goal")
        .select("title", "related_title", "approx_rank")
    )


def _pack_residuals(residuals: DataFrame, step: int, max_error: float) -> DataFrame:
    """Pack each node's residuals into arrays: one row for those to push and one for the rest."""
    return (
        residuals.groupBy("node", (col("residual") >= max_error).alias("is_due"))
        .agg(collect_list(struct("goal", "residual")).alias("held"))
        .selectExpr(
            "node",
            "is_due",
            f"{step_constant_sql(step)} AS step",
            "held.goal AS goals",
            "held.residual AS residuals",
        )
    )


def _explode_residuals(packed: DataFrame) -> DataFrame:
    """Explode :func:`_pack_residuals` output into one row per ``goal`` and ``residual`` pair."""
    exploded = packed.selectExpr("*", "posexplode(goals) AS (place, goal)")
    return exploded.withColumn("residual", get("residuals", "place")).drop(
        "goals", "residuals"
    )
