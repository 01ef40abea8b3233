"""Fast estimates of corpus size and skew."""

from pyspark.sql import DataFrame, SparkSession

from pagetrawl.functions.text import token_count
from pagetrawl.operators import sketches
from pagetrawl.operators.graph.links import link_graph, with_degree
from pagetrawl.operators.index import compute_term_counts
from pagetrawl.plans.inputs import scan_pages, materialize_pages


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return page, token and approximate distinct term counts per dump file and overall.

    Useful for sizing an index before building it.
    """
    return sketches.estimate_vocabulary_sizes(scan_pages(spark, data_dir, "body"))


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stop words: terms that account for roughly 0.1% or more of all tokens.

    These terms produce oversized posting lists. A sketch finds them without counting every term.
    """
    return sketches.find_frequent_terms(scan_pages(spark, data_dir, "body"))


def approx_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of page lengths, posting list lengths and link degrees.

    These indicate how much data skew to expect in other jobs.
    """
    pages = materialize_pages(spark, data_dir, "title", "body", "links")
    graph = link_graph(pages)
    return sketches.estimate_quantiles(
        {
            "page_tokens": pages.select(token_count("body")),
            "term_df": compute_term_counts(pages).select("df"),
            "in_degree": with_degree(graph.nodes, graph.edges, "dst", "degree").select(
                "degree"
            ),
            "out_degree": with_degree(graph.nodes, graph.edges, "src", "degree").select(
                "degree"
            ),
        }
    )
