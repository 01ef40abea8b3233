"""Plans that build the inverted index and derive term and page statistics."""

from pyspark.sql import DataFrame, SparkSession

from pagetrawl.jobs import indexing, updates
from pagetrawl.operators import index
from pagetrawl.operators.blocks import compress_postings
from pagetrawl.operators.history import build_term_history
from pagetrawl.operators.pages import filter_valid_records
from pagetrawl.operators.tokens import extract_postings
from pagetrawl.plans.inputs import scan_pages, materialize_pages
from pagetrawl.sources.files import estimate_size_in_bytes, write_lines
from pagetrawl.sources.keyed import SHARD_COLUMN, write_keyed
from pagetrawl.sources.scratch import materialize, new_scratch_path
from pagetrawl.sources.tables import read_table, table_path


def build_inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a positional index of tab-separated document lines, then read and decode it."""
    documents_path = new_scratch_path(spark, "documents")
    index_path = new_scratch_path(spark, "index")
    lines = read_table(spark, data_dir, "doc_lines")
    write_lines(lines.filter("line IS NOT NULL"), "line", documents_path)
    indexing.index_documents(spark, documents_path, index_path)
    return indexing.read_index(spark, index_path)


def index_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the whole dump and return a per-page summary of the output."""
    export_path = new_scratch_path(spark, "export")
    indexing.export_dump(spark, table_path(data_dir, "wiki_dump"), export_path)
    return indexing.summarize_export(spark, export_path)


def term_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the term dictionary with document frequency, occurrences, IDF and maximum TF."""
    return index.compute_dictionary_statistics(
        materialize_pages(spark, data_dir, "body")
    )


def tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's sparse TF-IDF vector, both raw and L2-normalized."""
    vectors = index.build_unit_vectors(
        index.build_index(materialize_pages(spark, data_dir, "body"))
    )
    return vectors.select("doc_id", "term", "tf", "weight", "unit_weight")


def page_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the top ten keywords for each page."""
    return index.extract_keywords(
        index.build_index(materialize_pages(spark, data_dir, "body"))
    )


def champion_lists(
    spark: SparkSession, data_dir: str, keep_path: str | None = None
) -> DataFrame:
    """Build a first-tier index of each term's top 50 postings, keyed by term.

    ``rest_max_tf`` is the highest TF among the omitted postings, so it bounds what a search of this
    tier can miss.
    """
    full_index = index.build_index(materialize_pages(spark, data_dir, "body"))
    path = keep_path or new_scratch_path(spark)
    return write_keyed(
        index.build_champion_lists(full_index),
        path,
        "term",
        estimate_size_in_bytes(full_index.terms),
    ).drop(SHARD_COLUMN)


def term_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bigrams that occur at least five times, with their pointwise mutual information.

    Bigrams with a high ``pmi`` are candidates for a phrase index.
    """
    return index.find_collocations(scan_pages(spark, data_dir, "body"))


def index_shard_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the term dictionary into at most 16 ranges with roughly equal posting counts.

    Use them as split points to balance load across the shards of a serving table.
    """
    terms = index.compute_term_counts(scan_pages(spark, data_dir, "body"))
    return index.compute_shard_ranges(terms.select("term", "df"))


def compress_index(
    spark: SparkSession, data_dir: str, keep_path: str | None = None
) -> DataFrame:
    """Compress the positional index into blocks of 128 postings with skip data, keyed by term.

    This keeps long posting lists compact and allows partial reads.
    """
    postings = materialize(
        extract_postings(scan_pages(spark, data_dir, "body"), ["offsets"])
    )
    blocks = compress_postings(postings.select("term", "doc_id", "tf", "offsets"))
    path = keep_path or new_scratch_path(spark)
    stored_blocks = write_keyed(
        blocks, path, "term", estimate_size_in_bytes(postings), "block_no"
    ).drop(SHARD_COLUMN)
    return stored_blocks.selectExpr(
        "* EXCEPT (packed)", "lower(hex(packed)) AS packed_hex"
    )


def index_page_history(
    spark: SparkSession, data_dir: str, keep_path: str | None = None
) -> DataFrame:
    """Build a versioned index of the dump and its edits, keyed by term, for point-in-time search."""
    paths = (table_path(data_dir, name) for name in ("wiki_dump", "page_edits"))
    dump, edits = updates.load_parsed_inputs(spark, *paths, ["body"])
    term_history = build_term_history(
        filter_valid_records(dump), filter_valid_records(edits)
    )
    path = keep_path or new_scratch_path(spark)
    n_bytes = estimate_size_in_bytes(dump) + estimate_size_in_bytes(edits)
    return write_keyed(term_history, path, "term", n_bytes).drop(SHARD_COLUMN)
