"""Plans that rank pages using the link graph."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pagetrawl.jobs import indexing
from pagetrawl.operators.graph import redirects
from pagetrawl.operators.graph.categories import category_totals, category_tree
from pagetrawl.operators.graph.hits import hub_and_authority_scores
from pagetrawl.operators.graph.links import link_graph
from pagetrawl.operators.graph.pagerank import (
    pagerank,
    get_top_contributions,
    compute_topic_ranks,
)
from pagetrawl.plans.inputs import scan_pages, materialize_graph, materialize_pages
from pagetrawl.session import run_concurrently
from pagetrawl.sources.scratch import materialize, new_scratch_path
from pagetrawl.sources.tables import read_table, create_local_table


def rank_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and write every page's PageRank, then read it back."""
    pages = materialize_pages(spark, data_dir, "title", "links")
    title_map_path = new_scratch_path(spark, "map")
    ranks_path = new_scratch_path(spark, "rank")
    indexing.write_title_map(pages, title_map_path)
    indexing.write_ranks(pages, title_map_path, ranks_path)
    return pages.select("doc_id", "title").join(
        indexing.read_ranks(spark, ranks_path), "doc_id"
    )


def pagerank_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the delta, dangling mass, total mass and maximum rank of each PageRank iteration.

    This shows how fast the ranks converge, and how much rank is lost to duplicate page titles.
    """
    iterations = pagerank(materialize_graph(spark, data_dir)).iterations
    return create_local_table(
        spark,
        [
            (iteration_no, *iteration)
            for iteration_no, iteration in enumerate(iterations, start=1)
        ],
        "round_no int, delta double, dangling_mass double, total_mass double, max_rank double",
    )


def rank_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's top ten backlinks by PageRank contribution.

    Use them to explain a page's rank.
    """
    graph = materialize_graph(spark, data_dir)
    return get_top_contributions(graph, pagerank(graph).ranks)


def rank_through_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute article PageRank, crediting links to redirects to their final targets."""
    pages = redirects.with_redirect_target(
        scan_pages(spark, data_dir, "title", "body", "links")
    )
    pages = materialize(pages.select("doc_id", "title", "links", "next_title"))
    graph, resolved_redirects = run_concurrently(
        spark, partial(link_graph, pages), partial(redirects.follow_redirects, pages)
    )
    article_graph = redirects.collapse_redirects(graph, resolved_redirects)
    ranks = pagerank(article_graph, population=article_graph.n_nodes).ranks.select(
        "node", "rank"
    )
    return article_graph.nodes.join(ranks, "node").selectExpr(
        "title", "n_redirects", "rank AS pagerank"
    )


def topic_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute topic-sensitive PageRank, teleporting only to the pages labeled with each topic."""
    pages = materialize_pages(spark, data_dir, "title", "links")
    topic_pages = read_table(spark, data_dir, "page_topics").join(pages, "doc_id")
    return compute_topic_ranks(link_graph(pages), topic_pages)


def hubs_and_authorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each title's HITS hub and authority scores."""
    return hub_and_authority_scores(materialize_graph(spark, data_dir))


def category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each category's articles, subcategories and total PageRank across all levels."""
    graph = materialize_graph(spark, data_dir)
    tree, pagerank_result = run_concurrently(
        spark, partial(category_tree, graph), partial(pagerank, graph)
    )
    return category_totals(tree, pagerank_result.ranks)
