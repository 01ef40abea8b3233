"""Graph connectivity: weakly and strongly connected components, and shortest-path distances."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    struct,
    when,
    xxhash64,
)

from pagetrawl.operators.graph.frontier import neighbourhood_minimum, spread_minimum
from pagetrawl.operators.graph.links import LinkGraph, reverse_edges, with_degree
from pagetrawl.session import run_concurrently
from pagetrawl.sources.scratch import materialize, materialize_with_metrics


def _random_labels(edges: DataFrame, seed: int) -> DataFrame:
    """Assign a unique pseudorandom ``value`` to every node that appears in ``edges``.

    xxHash64 permutes the 64-bit integers for any fixed seed, so no two nodes share a label.
    """
    nodes = edges.select(explode(array("src", "dst")).alias("node")).distinct()
    return materialize(nodes.withColumn("value", xxhash64(lit(seed), "node")))


def _label_sql(iteration: int, value: str) -> str:
    """Build SQL for a label that cannot collide with labels from other iterations."""
    return f"struct({iteration} AS draw, {value} AS value)"


def with_endpoint_labels(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``src_label`` and ``dst_label`` from a table of nodes and their labels."""
    with_src_label = edges.join(labels.toDF("src", "src_label"), "src")
    return with_src_label.join(labels.toDF("dst", "dst_label"), "dst")


def _propagate_bidirectional(
    values: DataFrame, edges: DataFrame, n_rows: int, cost: int = 0
) -> DataFrame:
    """Propagate minimum values in both edge directions and return ``(node, forward, backward)``."""
    forward, backward = run_concurrently(
        values.sparkSession,
        partial(spread_minimum, values, edges, n_rows, cost),
        partial(spread_minimum, values, reverse_edges(edges), n_rows, cost),
    )
    return forward.toDF("node", "forward").join(
        backward.toDF("node", "backward"), "node"
    )


def summarise_components(graph: LinkGraph, labels: DataFrame) -> DataFrame:
    """Add component names and sizes to ``labels(node, label)``; unlabelled nodes are singletons."""
    members = materialize(graph.titles().join(labels, "node", "left"))
    groups = members.filter("label IS NOT NULL").groupBy("label")
    components = materialize(
        groups.agg(F.min("title").alias("name"), count("*").alias("size"))
    )
    return members.join(components, "label", "left").selectExpr(
        "title",
        "coalesce(name, title) AS component",
        "coalesce(size, 1) AS component_size",
        "label",
    )


def weakly_connected_components(graph: LinkGraph) -> DataFrame:
    """Return each title's weakly connected component, named by its smallest title.

    Nodes are contracted into the minimum random label within a few hops, repeating on the
    contracted graph until no edges remain. Even a long path takes only O(log n) levels.
    """
    edges, n_edges = graph.edges, graph.n_edges
    levels = []
    while n_edges:
        undirected_edges = edges.unionByName(reverse_edges(edges))
        labels = _random_labels(edges, len(levels))
        levels.append(neighbourhood_minimum(labels, undirected_edges, 2 * n_edges))
        contracted = with_endpoint_labels(edges, levels[-1]).selectExpr(
            "src_label AS src", "dst_label AS dst"
        )
        edges, metrics = materialize_with_metrics(
            contracted.filter("src != dst").distinct(), n="count(*)"
        )
        n_edges = metrics["n"]

    # A component is identified by the level at which it was fully contracted and its label there.
    final_labels = graph.nodes.limit(0).selectExpr(
        "node", f"{_label_sql(0, 'node')} AS label"
    )
    for level, labels in reversed(list(enumerate(levels))):
        final_labels = labels.join(
            final_labels.toDF("value", "label"), "value", "left"
        ).selectExpr("node", f"coalesce(label, {_label_sql(level, 'value')}) AS label")
    return summarise_components(graph, final_labels).drop("label")


def compute_scc_labels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return materialized ``(node, label)`` rows, with one label per strongly connected component.

    Each node gets the minimum random label among the nodes that reach it and among those it
    reaches. If the two match, it is in the same component as that label's node. An edge whose
    endpoints have different labels lies on no cycle and is dropped, which splits the remaining
    graph into progressively smaller subgraphs that are processed in parallel.
    """
    label_batches = [
        nodes.limit(0).selectExpr("node", f"{_label_sql(0, 'node')} AS label")
    ]
    edges = edges.filter("src != dst")
    while True:
        edges, metrics = materialize_with_metrics(
            _trim_sources_and_sinks(edges), n="count(*)"
        )
        if not metrics["n"]:
            break
        min_labels = _propagate_bidirectional(
            _random_labels(edges, len(label_batches)), edges, metrics["n"]
        )
        assigned = min_labels.filter("forward = backward")
        label_batches.append(
            assigned.selectExpr(
                "node", f"{_label_sql(len(label_batches), 'forward')} AS label"
            )
        )
        subgraph_key = struct("forward", "backward").alias("piece")
        unassigned = min_labels.filter("forward != backward").select(
            "node", subgraph_key
        )
        labelled_edges = with_endpoint_labels(edges, materialize(unassigned))
        edges = materialize(
            labelled_edges.filter("src_label = dst_label").select("src", "dst")
        )

    labels = nodes.join(reduce(DataFrame.unionByName, label_batches), "node", "left")
    singleton_label = _label_sql(0, "node")
    return materialize(
        labels.selectExpr("node", f"coalesce(label, {singleton_label}) AS label")
    )


def strongly_connected_components(graph: LinkGraph) -> DataFrame:
    """Return each title's strongly connected component and whether it is a rank trap."""
    labels = compute_scc_labels(graph.nodes, graph.edges)
    rank_traps = (
        with_endpoint_labels(graph.edges, labels)
        .groupBy(col("src_label").alias("label"))
        .agg(expr("every(src_label = dst_label) AS rank_trap"))
        .filter("rank_trap")
    )
    components = summarise_components(graph, labels).join(
        materialize(rank_traps), "label", "left"
    )
    return components.drop("label").fillna(False, ["rank_trap"])


def _trim_sources_and_sinks(edges: DataFrame) -> DataFrame:
    """Drop edges that start at a source node or end at a sink, since they cannot be on a cycle."""
    nodes_with_in_edges = edges.selectExpr("dst AS src").distinct()
    nodes_with_out_edges = edges.selectExpr("src AS dst").distinct()
    return edges.join(nodes_with_in_edges, "src", "left_semi").join(
        nodes_with_out_edges, "dst", "left_semi"
    )


def distances_from_and_to_centre(graph: LinkGraph) -> DataFrame:
    """Return hop distances from and to the highest in-degree title; null if there is no path."""
    in_degrees = with_degree(graph.titles(), graph.edges, "dst", "in_degree")
    centre = [
        row.node for row in in_degrees.orderBy(desc("in_degree"), "title").take(1)
    ]
    initial_distances = graph.nodes.select(
        "node", when(col("node").isin(centre), 0).alias("value")
    )
    hops = _propagate_bidirectional(initial_distances, graph.edges, graph.size, cost=1)
    return hops.join(graph.titles(), "node").selectExpr(
        "title", "forward AS hops_from_centre", "backward AS hops_to_centre"
    )
