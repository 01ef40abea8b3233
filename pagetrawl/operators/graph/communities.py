"""Detect communities of densely interlinked titles with a parallel Louvain method."""

import math
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit

from pagetrawl.operators.graph.connectivity import (
    with_endpoint_labels,
    summarise_components,
)
from pagetrawl.operators.graph.links import LinkGraph, reverse_edges
from pagetrawl.operators.graph.loop import GraphLoop
from pagetrawl.sources.scratch import materialize, materialize_with_metrics

# Percentage of nodes allowed to move per iteration. Moving all at once would oscillate forever.
MOVE_PERCENT = 70
# A level converges when the number of nodes with an improving move falls to this fraction of its
# initial value. Levels repeat until no merge of two groups improves modularity.
MAX_UNCONVERGED_FRACTION = 0.001
# Groups with at least 1 / MAX_LARGE_GROUPS of the total edge weight would skew the join, so their
# volumes are broadcast. There can be at most this many. Other groups use a regular join.
MAX_LARGE_GROUPS = 200_000


def detect_communities(graph: LinkGraph) -> DataFrame:
    """Return each title's ``community`` (named by its smallest title), its size and internal share.

    ``internal_share`` is the fraction of the members' links, in either direction, that stay within
    the community; a value near 1 indicates an isolated cluster or a link farm. It is null for a
    title without neighbours.
    """
    links = graph.edges.filter("src != dst").withColumn("weight", lit(1))
    edges = links.unionByName(reverse_edges(links))
    labels = graph.nodes.selectExpr("node", "node AS label")
    for level in count():
        edges, metrics = materialize_with_metrics(
            edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight")),
            n="count(*)",
            weight="sum(weight)",
        )
        if not metrics["n"]:
            break
        groups, has_merged = _move_nodes(edges, metrics["n"], metrics["weight"], level)
        if not has_merged:
            break
        labels = labels.join(groups.toDF("label", "group"), "label", "left")
        labels = labels.selectExpr("node", "coalesce(group, label) AS label")
        edges = with_endpoint_labels(edges, groups)
        edges = edges.selectExpr("src_label AS src", "dst_label AS dst", "weight")

    internal_shares = edges.groupBy(col("src").alias("label")).agg(
        expr("sum(if(src = dst, weight, 0)) / sum(weight) AS internal_share")
    )
    return (
        summarise_components(graph, labels)
        .join(materialize(internal_shares), "label", "left")
        .selectExpr(
            "title",
            "component AS community",
            "component_size AS community_size",
            "internal_share",
        )
    )


def _move_nodes(
    edges: DataFrame, n_edges: int, total_weight: int, level: int
) -> tuple[DataFrame, bool]:
    """Move nodes to the neighbouring group with the highest modularity gain.

    Returns ``(node, group)`` and whether any nodes merged. Simultaneous moves can cancel out, so
    each iteration that lowers modularity halves the move percentage; a new best resets it.
    """
    volumes = materialize(
        edges.groupBy("src").agg(F.sum("weight")).toDF("node", "volume")
    )
    # A zero-weight self-loop keeps each node's current group among its candidates.
    self_loops = volumes.selectExpr(
        "node AS src", "node AS dst", "0L AS weight", "volume AS dst_volume"
    )
    neighbour_edges = edges.filter("src != dst").join(
        volumes.toDF("dst", "dst_volume"), "dst"
    )
    move_percent = MOVE_PERCENT
    best_modularity = -math.inf
    prev_modularity = -math.inf
    unconverged_counts = []
    with GraphLoop(edges.sparkSession, n_edges) as loop:
        join_edges = loop.route(materialize(neighbour_edges.unionByName(self_loops)))
        state = loop.start(volumes.withColumn("group", col("node")))
        for iteration in count():
            can_move_sql = f"pmod(xxhash64(concat('{level}/{iteration}/', dst)), 100) < {move_percent}"
            next_state = _choices(state, join_edges(state), total_weight).selectExpr(
                "dst AS node",
                "dst_volume AS volume",
                f"if({can_move_sql}, best_group, own_group) AS group",
                "best_group != own_group AS is_restless",
                "own_fit",
            )
            state, metrics = loop.settle(
                next_state,
                n="count_if(is_restless)",
                fit=f"round(sum(own_fit) / {total_weight}, 12)",
            )
            unconverged_counts.append(metrics["n"])
            if (
                unconverged_counts[-1]
                <= MAX_UNCONVERGED_FRACTION * unconverged_counts[0]
            ):
                return (
                    loop.finish(state.select("node", "group")),
                    unconverged_counts[0] > 0,
                )
            if metrics["fit"] > best_modularity:
                move_percent, best_modularity = MOVE_PERCENT, metrics["fit"]
            elif metrics["fit"] < prev_modularity:
                move_percent = math.ceil(move_percent / 2)
            prev_modularity = metrics["fit"]


def _choices(state: DataFrame, offers: DataFrame, total_weight: int) -> DataFrame:
    """Return each ``dst`` node's current group, that group's score, and its best-scoring group.

    The score (``fit``) is the node's edge weight into a group minus the weight expected by chance.
    """
    group_volumes = state.groupBy("group").agg(F.sum("volume").alias("group_volume"))
    large_groups = group_volumes.filter(
        col("group_volume") >= total_weight / MAX_LARGE_GROUPS
    )
    volume_excluding_node = (
        "(coalesce(group_volume, joined_volume) - if(own, dst_volume, 0))"
    )
    tie_break = "if(own, 1e-7, pmod(xxhash64(group), 100000) * 1e-12)"
    return (
        offers.groupBy("dst", "dst_volume", "group")
        .agg(expr("sum(weight) AS weight"), expr("any(node = dst) AS own"))
        .join(broadcast(large_groups), "group", "left")
        .withColumn("key", expr("if(group_volume IS NULL, group, dst)"))
        .join(group_volumes.toDF("key", "joined_volume"), "key", "left")
        .withColumn(
            "fit",
            expr(f"weight - dst_volume / {total_weight} * {volume_excluding_node}"),
        )
        .groupBy("dst")
        .agg(
            expr("max(dst_volume) AS dst_volume"),
            expr("max(if(own, group, NULL)) AS own_group"),
            expr(f"max_by(group, fit + {tie_break}) AS best_group"),
            expr("max(if(own, fit, NULL)) AS own_fit"),
        )
    )
