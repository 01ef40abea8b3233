"""Connected components of linked documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, greatest, least

from pagetrawl.llm.frames import materialize_lookup_table, store


def connected_components(links: DataFrame) -> DataFrame:
    """Map each linked ``doc_id`` to ``component_id``, the smallest id in its component.

    ``links`` is an edge list with two id columns. The smallest id itself gets no output row.

    In each iteration, a vertex takes its smallest neighbour as its parent and shortcuts to its
    grandparent, while all other edges are moved to the parents of their endpoints (Liu and Tarjan,
    2019), so even long chains converge in few iterations. Minimums are partially aggregated before
    the shuffle, so a very large component is never collected in a single task.
    """
    endpoints = links.columns
    ordered = links.select(
        greatest(*endpoints).alias("high"), least(*endpoints).alias("low")
    )
    edges, _ = store(ordered.filter("low < high"))
    while True:
        parents = materialize_lookup_table(
            edges.groupBy("high").agg(F.min("low").alias("parent"))
        )
        edges, metrics = store(
            _contract_edges(edges, parents), n_moved="count_if(moved)"
        )
        if not metrics["n_moved"]:
            return edges.selectExpr("high AS doc_id", "low AS component_id")


def _contract_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    endpoints = expr("if(low = parent, high, parent)"), coalesce("beyond", "low")
    return (
        edges.join(parents, "high")
        .join(parents.toDF("low", "beyond"), "low", "left")
        .groupBy(greatest(*endpoints).alias("high"), least(*endpoints).alias("low"))
        .agg(expr("any(low != parent OR beyond IS NOT NULL) AS moved"))
        .filter("low < high")
    )
