"""Jobs that apply page edits to the document, index and rank stores.

A job reads the dump only for the initial load of a new store, then applies the edits. Each step
commits one batch atomically, so an interrupted job can safely be rerun.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pagetrawl.jobs.stores import DocumentStore, IndexStore, RankStore
from pagetrawl.operators.edits import parse_edits
from pagetrawl.operators.pages import (
    LINK_COLUMNS,
    PAGE_COLUMNS,
    TEXT_COLUMNS,
    parse_records,
)
from pagetrawl.operators.search.ranking import Corpus
from pagetrawl.session import run_concurrently
from pagetrawl.sources.files import replacing
from pagetrawl.sources.scratch import materialize, scratch_scope
from pagetrawl.sources.tables import read_parquet

STORES = "stores"


def update_documents(
    spark: SparkSession, dump_path: str, edits_path: str, store_path: str
) -> DataFrame:
    """Apply page edits to a dump's document store and return the documents."""
    store = DocumentStore(spark, store_path)
    _apply_updates([store], dump_path, edits_path, TEXT_COLUMNS)
    return store.documents().select("doc_id", "title", "body", "edit_id")


def update_index(
    spark: SparkSession, dump_path: str, edits_path: str, store_path: str
) -> DataFrame:
    """Apply page edits to a dump's index store and return the postings."""
    store = IndexStore(spark, store_path)
    _apply_updates([store], dump_path, edits_path, TEXT_COLUMNS)
    return store.postings()


def update_ranks(
    spark: SparkSession, dump_path: str, edits_path: str, store_path: str
) -> DataFrame:
    """Apply page edits to a dump's rank store and return each title's old and new rank."""
    store = RankStore(spark, store_path)
    _apply_updates([store], dump_path, edits_path, LINK_COLUMNS)
    return store.read("ranks")


def update_stores(
    spark: SparkSession, dump_path: str, edits_path: str, stores_path: str
) -> None:
    """Apply page edits to a dump's document, index and rank stores in one searchable directory."""
    with replacing(spark, stores_path, STORES):
        _apply_updates(
            _init_stores(spark, stores_path), dump_path, edits_path, PAGE_COLUMNS
        )


def open_stores(spark: SparkSession, stores_path: str) -> Corpus:
    """Open the directory written by :func:`update_stores` as a corpus."""
    document_store, index_store, rank_store = _init_stores(spark, stores_path)
    pages = document_store.documents().withColumnRenamed("body", "content")
    page_ranks = pages.join(rank_store.ranks(), "title").selectExpr(
        "doc_id", "rank AS pagerank"
    )
    return Corpus(
        index_store.index(), materialize(page_ranks), titles=pages, contents=pages
    )


def load_parsed_inputs(
    spark: SparkSession, dump_path: str, edits_path: str, columns: Sequence[str]
) -> list[DataFrame]:
    """Parse and materialise a ``wiki_dump`` table and a ``page_edits`` table concurrently."""
    dump = parse_records(read_parquet(spark, dump_path, "wiki_dump"), columns)
    return run_concurrently(
        spark,
        partial(materialize, dump),
        partial(_load_parsed_edits, spark, edits_path, columns),
    )


def _load_parsed_edits(
    spark: SparkSession, path: str, columns: Sequence[str]
) -> DataFrame:
    return materialize(parse_edits(read_parquet(spark, path, "page_edits"), columns))


def _init_stores(
    spark: SparkSession, path: str
) -> tuple[DocumentStore, IndexStore, RankStore]:
    return (
        DocumentStore(spark, f"{path}/documents"),
        IndexStore(spark, f"{path}/index"),
        RankStore(spark, f"{path}/ranks"),
    )


def _apply_updates(
    stores: Sequence[DocumentStore | IndexStore | RankStore],
    dump_path: str,
    edits_path: str,
    columns: Sequence[str],
) -> None:
    spark = stores[0].spark
    with scratch_scope(spark):
        if empty_stores := [store for store in stores if not store.n_batches]:
            dump, edits = load_parsed_inputs(spark, dump_path, edits_path, columns)
            run_concurrently(
                spark, *[partial(store.add_pages, dump) for store in empty_stores]
            )
        else:
            edits = _load_parsed_edits(spark, edits_path, columns)
        run_concurrently(
            spark, *[partial(store.apply_edits, edits) for store in stores]
        )
