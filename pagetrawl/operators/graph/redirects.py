"""Resolution of redirect pages to their target articles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from pagetrawl.functions.links import link_target, redirect_link
from pagetrawl.operators.graph.links import LinkGraph, store_graph
from pagetrawl.sources.scratch import materialize, materialize_with_metrics


def with_redirect_target(pages: DataFrame) -> DataFrame:
    """Add ``next_title``, the target of a redirect page; null for other pages."""
    link = redirect_link("body")
    return pages.withColumn("next_title", when(link != "", link_target(link)))


def follow_redirects(pages: DataFrame) -> DataFrame:
    """Find each redirect's final target from materialized pages with ``title`` and ``next_title``.

    A title is a redirect if its page with the lowest ``doc_id`` is one. ``status`` is ``resolved``,
    ``broken`` if the chain ends at a title with no page, or ``loop`` if it enters a cycle.
    """
    first_pages = materialize(
        pages.groupBy("title").agg(F.min("doc_id").alias("doc_id"))
    )
    redirects = pages.filter("next_title IS NOT NULL").join(
        first_pages, "doc_id", "left_semi"
    )
    articles = first_pages.filter("title != ''").selectExpr(
        "title AS final_title", "true AS known"
    )
    return (
        _resolve_chains(redirects)
        .join(articles, "final_title", "left")
        .selectExpr(
            "title",
            "next_title",
            "CASE WHEN open THEN 'loop' WHEN known THEN 'resolved' ELSE 'broken' END AS status",
            "if(open, NULL, final_title) AS final_title",
            "int(if(open, NULL, hops)) AS hops",
        )
    )


def _resolve_chains(redirects: DataFrame) -> DataFrame:
    """Apply pointer jumping until no more chains resolve; those still ``open`` enter a cycle."""
    chains = redirects.selectExpr(
        "title",
        "next_title",
        "next_title AS final_title",
        "1L AS hops",
        "next_title != '' AS open",
    )
    prev_n_open = None
    while True:
        chains, metrics = materialize_with_metrics(chains, n_open="count_if(open)")
        if metrics["n_open"] in (0, prev_n_open):
            return chains
        prev_n_open = metrics["n_open"]
        successors = chains.selectExpr(
            "title AS via", "struct(final_title, hops, open) AS onward"
        )
        chains = chains.join(
            successors, expr("open AND final_title = via"), "left"
        ).selectExpr(
            "title",
            "next_title",
            "coalesce(onward.final_title, final_title) AS final_title",
            "hops + coalesce(onward.hops, 0) AS hops",
            "coalesce(onward.open, false) AS open",
        )


def collapse_redirects(graph: LinkGraph, redirects: DataFrame) -> LinkGraph:
    """Remove redirect nodes and repoint links from resolved redirects to their target articles.

    Each remaining node gets ``n_redirects``, the number of redirects that resolve to it.
    """
    redirect_map = materialize(
        redirects.withColumn(
            "final_title", expr("if(status = 'resolved', final_title, NULL)")
        )
        .join(graph.titles(), "title")
        .join(graph.titles("article", "final_title"), "final_title", "left")
        .select("node", "article")
    )
    redirect_counts = (
        redirect_map.groupBy("article").count().toDF("node", "n_redirects")
    )
    nodes = graph.nodes.join(redirect_map, "node", "left_anti").join(
        redirect_counts, "node", "left"
    )
    edges = (
        graph.edges.join(redirect_map, col("src") == col("node"), "left_anti")
        .join(redirect_map, col("dst") == col("node"), "left")
        .filter("node IS NULL OR article IS NOT NULL")
        .selectExpr("src", "coalesce(article, dst) AS dst")
    )
    return store_graph(nodes.fillna(0, ["n_redirects"]), edges)
