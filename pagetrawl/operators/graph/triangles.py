"""Triangle and mutual link counts, common indicators of a link farm."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, count, expr, greatest, least

from pagetrawl.operators.graph.connectivity import with_endpoint_labels
from pagetrawl.operators.graph.links import LinkGraph
from pagetrawl.sources.scratch import materialize


def clustering(graph: LinkGraph) -> DataFrame:
    """Compute each title's undirected degree, mutual links, triangles and clustering coefficient.

    Every edge is oriented towards its higher-degree endpoint, which bounds out-degree by
    ``sqrt(2 * edges)`` and leaves hubs with almost no out-edges. Each triangle is then found once,
    by intersecting the adjacency lists of an edge's endpoints.
    """
    undirected_edges = materialize(
        graph.edges.filter("src != dst")
        .groupBy(least("src", "dst").alias("src"), greatest("src", "dst").alias("dst"))
        .agg(expr("count(*) = 2 AS is_mutual"))
    )
    degrees = materialize(
        undirected_edges.selectExpr("explode(array(src, dst)) AS node", "is_mutual")
        .groupBy("node")
        .agg(expr("count(*) AS n_neighbours"), expr("count_if(is_mutual) AS n_mutual"))
    )
    oriented_edges = materialize(
        with_endpoint_labels(
            undirected_edges, degrees.select("node", "n_neighbours")
        ).selectExpr(
            "if(src_label <= dst_label, src, dst) AS src",
            "if(src_label <= dst_label, dst, src) AS dst",
        )
    )
    adjacency = materialize(
        oriented_edges.groupBy("src").agg(collect_list("dst").alias("above"))
    )
    triangles = (
        with_endpoint_labels(oriented_edges, adjacency)
        .selectExpr(
            "src", "dst", "explode(array_intersect(src_label, dst_label)) AS apex"
        )
        .selectExpr("explode(array(src, dst, apex)) AS node")
        .groupBy("node")
        .agg(count("*").alias("n_triangles"))
    )
    coefficient = expr(
        "try_divide(2 * n_triangles, double(n_neighbours) * (n_neighbours - 1))"
    )
    node_stats = (
        graph.titles().join(degrees, "node", "left").join(triangles, "node", "left")
    )
    return node_stats.drop("node").withColumn("clustering", coefficient).fillna(0)
