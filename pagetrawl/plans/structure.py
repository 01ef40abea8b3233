"""Structural analysis of the link graph."""

from pyspark.sql import DataFrame, SparkSession

from pagetrawl.operators.graph import connectivity, neighbourhoods
from pagetrawl.operators.graph.cocitation import top_cocited_titles
from pagetrawl.operators.graph.communities import detect_communities
from pagetrawl.operators.graph.triangles import clustering
from pagetrawl.plans.inputs import materialize_graph


def link_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the weakly connected components of the link graph."""
    return connectivity.weakly_connected_components(materialize_graph(spark, data_dir))


def strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the strongly connected components of the link graph and flag rank sinks.

    A rank sink has internal links but no outgoing links, so it accumulates PageRank.
    """
    return connectivity.strongly_connected_components(
        materialize_graph(spark, data_dir)
    )


def link_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each title's shortest-path distance from and to the most linked title."""
    return connectivity.distances_from_and_to_centre(materialize_graph(spark, data_dir))


def link_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect densely linked communities of titles and compute their share of internal links.

    Communities group the wiki by topic. A community whose links are almost all internal may be a
    link farm.
    """
    return detect_communities(materialize_graph(spark, data_dir))


def cocited_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five titles most often co-cited with each title (linked from the same pages).

    Useful for recommending related pages without analysing their text.
    """
    return top_cocited_titles(materialize_graph(spark, data_dir))


def approx_link_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many titles can reach each title within one, two and three hops.

    A high PageRank with few such supporters has probably been inflated.
    """
    return neighbourhoods.estimate_supporters(materialize_graph(spark, data_dir))


def approx_personal_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each title, return other titles with a personalized PageRank of about 3% or more."""
    return neighbourhoods.estimate_personalized_pagerank(
        materialize_graph(spark, data_dir)
    )


def link_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute link farm signals per title: triangles, mutual links and clustering coefficient."""
    return clustering(materialize_graph(spark, data_dir))
