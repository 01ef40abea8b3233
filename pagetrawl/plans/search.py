"""Search plans for the saved queries. Most plans index only the terms used in those queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pagetrawl.jobs import search
from pagetrawl.operators.graph.categories import page_categories
from pagetrawl.operators.index import InvertedIndex, build_index
from pagetrawl.operators.pages import PAGE_COLUMNS
from pagetrawl.operators.search import (
    assistance,
    matching,
    positional,
    ranking,
    variants,
)
from pagetrawl.operators.search.matching import Matcher
from pagetrawl.operators.search.queries import QueryBatch
from pagetrawl.plans.inputs import (
    build_matcher,
    materialize_pages,
    run_alongside_pagerank,
)
from pagetrawl.session import run_concurrently
from pagetrawl.sources.files import overwrite_table
from pagetrawl.sources.scratch import new_scratch_path
from pagetrawl.sources.tables import read_table, table_path

EXAMPLE_QUERY = "glopim vusul"
_HIT_COLUMNS = ("query_id", "hit_no", "doc_id")


def _load_pages_and_queries(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = PAGE_COLUMNS,
    ordered: bool = False,
) -> tuple[DataFrame, QueryBatch]:
    pages, batch = run_concurrently(
        spark,
        lambda: materialize_pages(spark, data_dir, *columns),
        lambda: QueryBatch(
            read_table(spark, data_dir, "search_queries"), ordered=ordered
        ),
    )
    return pages, batch


def _load_queries_and_index(
    spark: SparkSession, data_dir: str, *position_columns: str, ordered: bool = False
) -> tuple[QueryBatch, InvertedIndex]:
    pages, batch = _load_pages_and_queries(spark, data_dir, ["body"], ordered)
    return batch, build_index(pages, position_columns, batch.vocabulary())


def search_single(
    spark: SparkSession, data_dir: str, query: str = EXAMPLE_QUERY
) -> DataFrame:
    """Build the corpus tables and return one query's top 10 pages with titles and snippets."""
    corpus_path = new_scratch_path(spark, "corpus")
    search.build_corpus(spark, table_path(data_dir, "wiki_dump"), corpus_path)
    hits = search.search(spark, corpus_path, query)
    return hits.select(
        "hit_no", "doc_id", "title", "score", "cosine", "pagerank", "snippets"
    )


def search_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each query's top 10 pages containing all its terms, ranked by cosine and PageRank.

    Ties are broken by ascending ``doc_id``. Null, blank and unmatched queries return no rows.
    """
    pages, batch = _load_pages_and_queries(spark, data_dir)
    matcher, ranks = run_alongside_pagerank(pages, lambda: build_matcher(pages, batch))
    hits = ranking.get_standard_hits(matcher, ranks).join(
        pages.select("doc_id", "title"), "doc_id"
    )
    return batch.answer(hits).select(
        *_HIT_COLUMNS, "title", "score", "cosine", "pagerank"
    )


def dump_to_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end, from dump to export, serving tables and hits with snippets."""
    queries = read_table(spark, data_dir, "search_queries")
    dump_path = table_path(data_dir, "wiki_dump")
    hits = search.search_dump(spark, dump_path, queries, new_scratch_path(spark, "run"))
    return hits.select(*_HIT_COLUMNS, "title", "score", "snippets")


def parse_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each query into a term vector weighted by term count and IDF."""
    vectors = matching.build_query_vectors(*_load_queries_and_index(spark, data_dir))
    return vectors.select("query_id", "term", "term_count", "df", "idf", "weight")


def query_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each query's match count, or the reason it has no matches."""
    outcomes = matching.get_query_outcomes(*_load_queries_and_index(spark, data_dir))
    return outcomes.select("query_id", "outcome", "n_terms", "n_unknown", "n_matches")


def match_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offsets of each query term in every page that matches the query.

    Includes all matches, not just the top 10, for highlighting or export.
    """
    offsets = matching.get_matched_offsets(
        *_load_queries_and_index(spark, data_dir, "offsets")
    )
    return offsets.select("query_id", "doc_id", "term", "term_no", "offsets")


def approx_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each query's match count without intersecting full posting lists."""
    counts = matching.estimate_match_counts(*_load_queries_and_index(spark, data_dir))
    return counts.select("query_id", "rarest_df", "approx_matches")


def approx_top_hits(
    spark: SparkSession, data_dir: str, tier_path: str | None = None
) -> DataFrame:
    """Return 10 top-scoring hits per query, mostly from a small persisted first-tier index."""
    pages, batch = _load_pages_and_queries(spark, data_dir)
    matcher, ranks = run_alongside_pagerank(pages, lambda: build_matcher(pages, batch))
    tier = overwrite_table(
        ranking.build_first_tier(matcher.index, ranks),
        tier_path or new_scratch_path(spark),
    )
    return batch.answer(ranking.get_tiered_hits(matcher, ranks, tier)).select(
        *_HIT_COLUMNS, "score"
    )


def search_any_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 pages matching any query term (OR search), tolerating unknown terms."""
    pages, batch = _load_pages_and_queries(spark, data_dir)
    index, ranks = run_alongside_pagerank(
        pages, lambda: build_index(pages, vocabulary=batch.vocabulary())
    )
    hits = variants.get_any_term_hits(batch, index, ranks)
    return batch.answer(hits).select(*_HIT_COLUMNS, "n_matched", "cosine", "score")


def search_with_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the standard search, excluding pages that contain a negated term (``-term``)."""
    pages, batch = _load_pages_and_queries(spark, data_dir)
    vocabulary = variants.get_required_and_excluded_terms(batch)
    index, ranks = run_alongside_pagerank(
        pages, lambda: build_index(pages, vocabulary=vocabulary)
    )
    return batch.answer(variants.get_hits_with_exclusions(batch, index, ranks)).select(
        *_HIT_COLUMNS, "score"
    )


def search_phrase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pages that contain a query's terms as an exact phrase."""
    batch, index = _load_queries_and_index(
        spark, data_dir, "positions", "offsets", ordered=True
    )
    matches = batch.answer(positional.find_phrase_matches(batch, index))
    return matches.select("query_id", "doc_id", "occurrences", "first_offset")


def search_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each query's top 10 pages, ranked by the shortest span containing all its terms."""
    batch, index = _load_queries_and_index(spark, data_dir, "positions", "offsets")
    hits = positional.get_proximity_hits(batch, index)
    return batch.answer(hits).select(*_HIT_COLUMNS, "span", "start_offset")


def search_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each query's top 10 pages, treating ``term*`` as a prefix match."""
    pages, batch = _load_pages_and_queries(spark, data_dir, ["body"])
    return batch.answer(variants.get_prefix_hits(batch, build_index(pages))).select(
        *_HIT_COLUMNS, "score"
    )


def search_bm25(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each query's top 10 pages by BM25 score."""
    pages, batch = _load_pages_and_queries(spark, data_dir, ["body"])
    return batch.answer(variants.get_bm25_hits(batch, pages)).select(
        *_HIT_COLUMNS, "score"
    )


def search_full_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the standard search on full page vectors, so cosine also ranks single-term queries."""
    pages, batch = _load_pages_and_queries(spark, data_dir)
    matches, ranks = run_alongside_pagerank(
        pages, lambda: variants.get_full_cosine_matches(batch, build_index(pages))
    )
    hits = ranking.best_hits(ranking.with_blended_score(matches, ranks))
    return batch.answer(hits).select(*_HIT_COLUMNS, "cosine", "score")


def search_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each query's top 10 pages, scored across title, inbound anchor text and body."""
    pages, batch = _load_pages_and_queries(spark, data_dir)
    return batch.answer(variants.get_field_hits(batch, pages)).select(
        *_HIT_COLUMNS, "score"
    )


def search_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each query's top 5 categories by number of matching pages."""
    pages, batch = _load_pages_and_queries(spark, data_dir, ["body", "links"])
    facets = assistance.facets(build_matcher(pages, batch), page_categories(pages))
    return batch.answer(facets).select("query_id", "facet_no", "category", "n_pages")


def expand_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five expansion terms per query from its top hits (pseudo-relevance feedback).

    Adding these terms retrieves pages that cover the same topic with different vocabulary.
    """
    pages, batch = _load_pages_and_queries(spark, data_dir)
    index, ranks = run_alongside_pagerank(pages, lambda: build_index(pages))
    hits = ranking.get_standard_hits(
        Matcher(batch.terms(), batch.index_needed(index)), ranks
    )
    expansion_terms = assistance.further_terms(batch, hits, index)
    return batch.answer(expansion_terms).select("query_id", "term_no", "term", "weight")
