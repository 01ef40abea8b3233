"""Hub and authority scores (Kleinberg's HITS)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from pagetrawl.operators.graph.links import LinkGraph, reverse_edges
from pagetrawl.operators.graph.loop import GraphLoop


def hub_and_authority_scores(
    graph: LinkGraph, tolerance: float = 0.001, max_iterations: int = 100
) -> DataFrame:
    """Return ``(title, hub, authority)``, with each score normalized to sum to 1.

    Iterates until the L1 change in hub scores is below ``tolerance``, up to ``max_iterations``.
    A good authority is linked from good hubs, and a good hub links to good authorities.
    """
    if not graph.n_edges:
        return graph.nodes.selectExpr("title", "0D AS hub", "0D AS authority")
    with GraphLoop(graph.nodes.sparkSession, graph.size) as loop:
        join_out_edges = loop.route(graph.edges)
        join_in_edges = loop.route(reverse_edges(graph.edges))
        hubs = loop.start(
            graph.nodes.select("node", lit(1 / graph.n_nodes).alias("hub"))
        )
        for _ in range(max_iterations):
            raw_authorities = (
                join_out_edges(hubs).groupBy("dst").agg(F.sum("hub"), count("*"))
            )
            # Each authority score is sent to all its sources, so the next hub total is known here.
            authorities, score_sums = loop.settle(
                raw_authorities.toDF("node", "authority", "in_degree"),
                authority="sum(authority)",
                hub="sum(authority * in_degree)",
            )
            new_hubs = (
                join_in_edges(authorities)
                .groupBy("dst")
                .agg(F.sum("authority") / score_sums["hub"])
            )
            hubs_with_previous = hubs.join(
                new_hubs.toDF("node", "earned"), "node", "left"
            ).selectExpr("node", "coalesce(earned, 0D) AS hub", "hub AS previous")
            hubs, metrics = loop.settle(
                hubs_with_previous, delta="sum(abs(hub - previous))"
            )
            if metrics["delta"] < tolerance:
                break
        authority = coalesce(col("authority") / score_sums["authority"], lit(0.0))
        scores = hubs.join(authorities, "node", "left").withColumn(
            "authority", authority
        )
        scores = loop.finish(scores.select("node", "hub", "authority"))
    return graph.titles().join(scores, "node").drop("node")
