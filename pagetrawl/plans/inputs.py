"""Input loading and setup helpers shared by the plans."""

from collections.abc import Callable
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from pagetrawl.operators.graph.links import LinkGraph, link_graph
from pagetrawl.operators.graph.pagerank import page_ranks
from pagetrawl.operators.index import build_index
from pagetrawl.operators.pages import filter_valid_records, parse_records
from pagetrawl.operators.search.matching import Matcher
from pagetrawl.operators.search.queries import QueryBatch
from pagetrawl.session import run_concurrently
from pagetrawl.sources.scratch import materialize_texts
from pagetrawl.sources.tables import read_table

T = TypeVar("T")


def scan_pages(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Parse the given columns of the dump's valid pages, for plans that read them only once."""
    return filter_valid_records(
        parse_records(read_table(spark, data_dir, "wiki_dump"), columns)
    )


def materialize_pages(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Materialize ``doc_id`` and the given page columns, so the dump is parsed only once."""
    return materialize_texts(
        scan_pages(spark, data_dir, *columns).select("doc_id", *columns)
    )


def materialize_graph(spark: SparkSession, data_dir: str) -> LinkGraph:
    """Build the dump's link graph."""
    return link_graph(materialize_pages(spark, data_dir, "title", "links"))


def build_matcher(
    pages: DataFrame, batch: QueryBatch, *positional_columns: str
) -> Matcher:
    """Build a matcher over an index restricted to the batch's query terms."""
    return Matcher(
        batch.terms(), build_index(pages, positional_columns, batch.vocabulary())
    )


def run_alongside_pagerank(
    pages: DataFrame, func: Callable[[], T]
) -> tuple[T, DataFrame]:
    """Run ``func`` during PageRank's many short stages, and return its result and the ranks."""
    result, ranks = run_concurrently(
        pages.sparkSession, func, partial(page_ranks, pages)
    )
    return result, ranks
