"""Incremental updates that apply page edits to the tables built from the dump."""

from pyspark.sql import DataFrame, SparkSession

from pagetrawl.jobs import search, updates
from pagetrawl.operators.edits import latest_edits
from pagetrawl.operators.graph.links import compute_edge_changes
from pagetrawl.operators.pages import LINK_COLUMNS, filter_valid_records
from pagetrawl.sources.scratch import materialize, new_scratch_path
from pagetrawl.sources.tables import read_table, table_path


def _get_input_paths(data_dir: str) -> tuple[str, str]:
    return table_path(data_dir, "wiki_dump"), table_path(data_dir, "page_edits")


def merge_page_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each page's latest valid edit or deletion into the stored documents."""
    return updates.update_documents(
        spark, *_get_input_paths(data_dir), new_scratch_path(spark, "documents")
    )


def update_inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the edits to the stored index, re-tokenizing only the edited pages."""
    return updates.update_index(
        spark, *_get_input_paths(data_dir), new_scratch_path(spark, "index")
    )


def link_graph_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return edges added or removed by edits, including target creations, renames and deletions."""
    dump, edits = updates.load_parsed_inputs(
        spark, *_get_input_paths(data_dir), LINK_COLUMNS
    )
    return compute_edge_changes(
        filter_valid_records(dump),
        materialize(latest_edits(filter_valid_records(edits))),
    )


def refresh_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank before and after the edits, warm-starting the second run from the first."""
    return updates.update_ranks(
        spark, *_get_input_paths(data_dir), new_scratch_path(spark, "ranks")
    )


def search_updated_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the edits to the stores, then return hits with snippets for the saved queries."""
    stores_path = new_scratch_path(spark, "stores")
    updates.update_stores(spark, *_get_input_paths(data_dir), stores_path)
    hits = search.search_folder(
        stores_path, read_table(spark, data_dir, "search_queries")
    )
    return hits.select("query_id", "hit_no", "doc_id", "title", "score", "snippets")
