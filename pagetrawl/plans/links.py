"""Plans that extract and analyze the links between pages."""

from pyspark.sql import DataFrame, SparkSession

from pagetrawl.operators.graph import links
from pagetrawl.operators.graph.redirects import follow_redirects, with_redirect_target
from pagetrawl.operators.mentions import find_unlinked_mentions
from pagetrawl.plans.inputs import scan_pages, materialize_pages
from pagetrawl.sources.scratch import materialize


def build_link_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each title's adjacency list of the existing titles it links to.

    This is the graph used for ranking. Links from pages with the same title are merged, duplicate
    links count once, and redirects are not followed.
    """
    return links.adjacency_lists(materialize_pages(spark, data_dir, "title", "links"))


def extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every link with its target, its anchor text and whether the target exists."""
    return links.numbered_links(materialize_pages(spark, data_dir, "title", "links"))


def link_and_page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the links to each title and the pages with that title into one DataFrame."""
    return links.title_records(materialize_pages(spark, data_dir, "title", "links"))


def page_link_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each title's degrees and broken links, flagging dead ends and orphans."""
    return links.link_profile(materialize_pages(spark, data_dir, "title", "links"))


def wanted_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find link targets with no matching page, and suggest the likely intended titles."""
    return links.missing_targets(materialize_pages(spark, data_dir, "title", "links"))


def anchor_text_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each title by the anchor text of its incoming links.

    Anchor text often describes a page better than its own text does.
    """
    return links.build_anchor_index(
        materialize_pages(spark, data_dir, "title", "links")
    )


def resolve_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve redirect chains of any length to their final target, flagging broken or cyclic ones."""
    pages = with_redirect_target(scan_pages(spark, data_dir, "title", "body"))
    return follow_redirects(materialize(pages.select("doc_id", "title", "next_title")))


def unlinked_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest links by finding titles that a page mentions but does not link to."""
    pages = materialize_pages(spark, data_dir, "title", "body", "links")
    return find_unlinked_mentions(pages, links.link_graph(pages))
