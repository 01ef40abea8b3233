"""Minimum-value propagation along edges, used for shortest paths and component labelling."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from pagetrawl.operators.graph.loop import GraphLoop
from pagetrawl.sources.scratch import materialize_with_metrics

HOPS_PER_STRIDE = 4
STRIDES_PER_PHASE = 4


def neighbourhood_minimum(
    values: DataFrame, edges: DataFrame, n_rows: int
) -> DataFrame:
    """Update each ``(node, value)`` row to the minimum value within ``HOPS_PER_STRIDE`` hops."""
    state, _ = _run_phase(
        _init_frontier(values), _with_cost(edges, 0), n_rows, n_strides=1
    )
    return state.drop("changed")


def spread_minimum(
    values: DataFrame, edges: DataFrame, n_rows: int, cost: int = 0
) -> DataFrame:
    """Update each ``(node, value)`` row to the minimum value that can reach it.

    A value increases by ``cost`` per edge traversed, and null marks an unreached node.
    Only the frontier (the values that just changed) is propagated. After each phase, nodes that
    can no longer improve are pruned along with their edges. A graph that needs a second phase is
    deep, so shortcut edges are added to traverse its chains in O(log n) hops.
    """
    state = _init_frontier(values)
    edges = _with_cost(edges, cost)
    converged_batches = []
    while True:
        state, frontier_min = _run_phase(state, edges, n_rows, STRIDES_PER_PHASE)
        if frontier_min is None:
            return reduce(DataFrame.unionByName, converged_batches, state).drop(
                "changed"
            )
        may_improve = coalesce(col("value") > frontier_min, lit(True))
        is_active = may_improve | col("changed")
        converged_batches.append(state.filter(~is_active))
        state = state.filter(is_active)
        edges = edges.join(state.selectExpr("node AS src"), "src", "left_semi")
        edges = edges.join(
            state.filter(may_improve).selectExpr("node AS dst"), "dst", "left_semi"
        )
        edges, metrics = materialize_with_metrics(edges, n="count(*)")
        n_rows = metrics["n"]
        if len(converged_batches) == 1:
            edges, n_rows = _with_shortcuts(edges, n_rows)


def _init_frontier(values: DataFrame) -> DataFrame:
    return values.selectExpr("node", "value", "value IS NOT NULL AS changed")


def _with_cost(edges: DataFrame, cost: int) -> DataFrame:
    return edges.filter("src != dst").selectExpr("src", "dst", f"{cost} AS cost")


def _run_phase(
    state: DataFrame, edges: DataFrame, n_rows: int, n_strides: int
) -> tuple[DataFrame, int | None]:
    """Run one phase; return the new ``(node, value, changed)`` state and the frontier's minimum."""
    # Self-loops carry each node's value forward, so a hop reads the previous hop's result only once.
    self_loops = state.selectExpr("node AS src", "node AS dst", "0 AS cost")
    min_value_sql = "min(value + cost)"
    prev_value_sql = "min(if(node = dst, value, NULL))"
    with GraphLoop(state.sparkSession, n_rows) as loop:
        join_edges, state = loop.route(edges.unionByName(self_loops)), loop.start(state)
        for _ in range(n_strides):
            reached = state.filter("changed")
            for _ in range(HOPS_PER_STRIDE):
                reached = (
                    join_edges(reached)
                    .filter("changed OR node = dst")
                    .groupBy("dst")
                    .agg(
                        expr(min_value_sql),
                        expr(f"{min_value_sql} IS DISTINCT FROM {prev_value_sql}"),
                    )
                    .toDF("node", "value", "changed")
                )
            next_state = state.join(
                reached.toDF("node", "offer", "is_new"), "node", "left"
            ).selectExpr(
                "node",
                "least(value, offer) AS value",
                "is_new IS TRUE AND (offer >= value) IS NOT TRUE AS changed",
            )
            state, metrics = loop.settle(
                next_state, lowest="min(if(changed, value, NULL))"
            )
            if metrics["lowest"] is None:
                break
        return loop.finish(state), metrics["lowest"]


def _with_shortcuts(edges: DataFrame, n_edges: int) -> tuple[DataFrame, int]:
    """Add shortcuts spanning 2, 4, 8, ... hops along chains; return the edges and their count.

    A chain continues through a node with one or two out-edges, exactly one of which does not lead
    back to the previous node.
    """
    successors = edges.groupBy(col("src").alias("dst")).agg(
        count("*").alias("n_exits"),
        F.min("dst").alias("one"),
        F.max("dst").alias("other"),
    )
    next_node = expr(
        "CASE WHEN one = src THEN other WHEN other IN (src, one) THEN one END"
    )
    # A shortcut starts with the edge src -> first, and its chain continues with dst -> onward.
    shortcuts, metrics = materialize_with_metrics(
        edges.join(successors.filter("n_exits <= 2"), "dst")
        .select(
            "src", col("dst").alias("first"), "dst", next_node.alias("onward"), "cost"
        )
        .filter("onward != src"),
        n="count(*)",
    )
    n_hops, max_chain_length = 1, metrics["n"]
    while metrics["n"] and n_hops < max_chain_length:
        continuations = shortcuts.toDF("dst", "onward", "end", "beyond", "rest")
        doubled = shortcuts.join(continuations, ["dst", "onward"]).selectExpr(
            "src", "first", "end AS dst", "beyond AS onward", "cost + rest AS cost"
        )
        shortcuts, metrics = materialize_with_metrics(doubled, n="count(*)")
        edges = edges.unionByName(shortcuts.filter("src != dst").select(edges.columns))
        n_hops = 2 * n_hops
        n_edges = n_edges + metrics["n"]
    return edges, n_edges
