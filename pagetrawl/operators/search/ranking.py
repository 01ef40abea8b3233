"""Standard search: match all query terms and rank by TF-IDF cosine blended with PageRank."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    flatten,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from pagetrawl.functions import scoring
from pagetrawl.functions.scoring import HITS_PER_QUERY, SNIPPETS_PER_HIT
from pagetrawl.operators.grouping import top_k_per_group
from pagetrawl.operators.index import InvertedIndex, join_dictionary
from pagetrawl.operators.search.matching import Matcher, count_matches
from pagetrawl.operators.search.queries import QueryBatch
from pagetrawl.sources.keyed import KeySet
from pagetrawl.sources.scratch import materialize, materialize_with_metrics

FIRST_TIER_POSTINGS = 500


@dataclass(frozen=True)
class Corpus:
    """Inputs for building result pages: an index with offsets and three tables keyed by document.

    The tables provide ``pagerank``, ``title`` and ``content``. Any of them may lack a document.
    """

    index: InvertedIndex
    ranks: DataFrame
    titles: DataFrame
    contents: DataFrame


def dot_product() -> Column:
    """Aggregate a match's postings into the dot product of the query and page weights."""
    return expr("sum((term_count * idf) * (tf * idf))")


def query_squares() -> Column:
    """Aggregate a query's terms into the squared L2 norm of its vector."""
    return expr("sum((term_count * idf) * (term_count * idf))")


def page_squares() -> Column:
    """Aggregate postings into the squared L2 norm of the page vector, restricted to those terms."""
    return expr("sum((tf * idf) * (tf * idf))")


def query_cosine() -> Column:
    """Compute a match's ``cosine`` over the query's terms only, so it is 1 for a single term."""
    return scoring.cosine(dot_product(), query_squares(), page_squares()).alias(
        "cosine"
    )


def with_blended_score(matches: DataFrame, ranks: DataFrame) -> DataFrame:
    """Add ``pagerank`` (0 if missing) and a ``score`` that blends it with ``cosine``."""
    join_keys = [name for name in ranks.columns if name != "pagerank"]
    with_pagerank = matches.join(ranks, join_keys, "left").fillna(0.0, ["pagerank"])
    return with_pagerank.withColumn(
        "score", scoring.blend_scores(col("cosine"), col("pagerank"))
    )


def score_matches(
    matcher: Matcher, ranks: DataFrame, among: DataFrame | None = None
) -> DataFrame:
    """Return matches with ``cosine``, ``pagerank`` and ``score``, limited to ``among`` if given."""
    return with_blended_score(
        matcher.matches(query_cosine(), among=among), matcher.narrowed(ranks)
    )


def best_hits(
    scored: DataFrame,
    k: int = HITS_PER_QUERY,
    decimals: int = 12,
    scope: tuple[str, ...] = (),
) -> DataFrame:
    """Materialize the top ``k`` rows per query by ``score``, with their rank in ``hit_no``."""
    order_by = [scoring.desc_by_rounded_score("score", decimals), *scope, "doc_id"]
    return materialize(top_k_per_group(scored, ["query_key"], order_by, k, "hit_no"))


def get_standard_hits(
    matcher: Matcher, ranks: DataFrame, k: int = HITS_PER_QUERY
) -> DataFrame:
    """Return the top ``k`` matches for each distinct query."""
    return best_hits(score_matches(matcher, ranks), k, scope=matcher.index.scope)


def build_first_tier(
    index: InvertedIndex, ranks: DataFrame, size: int = FIRST_TIER_POSTINGS
) -> DataFrame:
    """Precompute the top documents by PageRank for each term with more than ``size`` postings.

    Rows are ``(term, doc_id, pagerank, in_tier)``. Each term has one extra row with ``in_tier``
    false, whose PageRank is an upper bound for all documents outside the tier.
    """
    frequent_terms = index.terms.filter(col("df") > size).select("term", "df")
    postings = join_dictionary(index.postings, frequent_terms, ["term"]).select(
        "term", "doc_id"
    )
    with_pagerank = postings.join(ranks, "doc_id", "left").fillna(0.0, ["pagerank"])
    top_postings = top_k_per_group(
        with_pagerank, ["term"], [desc("pagerank"), "doc_id"], size + 1, "place"
    )
    return top_postings.selectExpr(
        "term", "doc_id", "pagerank", f"place <= {size} AS in_tier"
    )


def get_tiered_hits(
    matcher: Matcher, ranks: DataFrame, tier: DataFrame, k: int = HITS_PER_QUERY
) -> DataFrame:
    """Return hits of equal quality to :func:`get_standard_hits`, usually without scoring every match.

    Each query first searches its rarest term's materialized tier from :func:`build_first_tier`, if
    any. Cosine is at most 1, so the next document's PageRank bounds every score outside the tier.
    A query falls back to the full posting list only if fewer than ``k`` hits reach that bound.
    """
    rarest_terms = matcher.rarest_terms().select("query_key", "term")
    upper_bound = scoring.blend_scores(lit(1.0), col("pagerank")) - 1e-13
    bounds = tier.filter("NOT in_tier").select("term", upper_bound.alias("bound"))
    untiered_postings = rarest_terms.join(bounds, "term", "left_anti").join(
        matcher.index.postings, "term"
    )
    candidates = rarest_terms.join(tier.filter("in_tier"), "term").select(matcher.pair)
    candidates = candidates.union(untiered_postings.select(matcher.pair))
    initial_hits = best_hits(score_matches(matcher, ranks, candidates), k)

    fallback_queries, metrics = materialize_with_metrics(
        rarest_terms.join(bounds, "term")
        .join(initial_hits, "query_key", "left")
        .groupBy("query_key", "term")
        .agg(expr("count_if(hit_no > 0 AND coalesce(score >= bound, true)) AS n_safe"))
        .filter(col("n_safe") < k),
        n="count(*)",
    )
    if not metrics["n"]:
        return initial_hits
    fallback_candidates = fallback_queries.join(matcher.index.postings, "term")
    fallback_hits = best_hits(score_matches(matcher, ranks, fallback_candidates), k)
    return initial_hits.join(fallback_queries, "query_key", "left_anti").unionByName(
        fallback_hits
    )


def snippet_offsets() -> Column:
    """Aggregate a match's postings into snippet offsets (``shown``), rarest term first."""
    first_offsets = F.slice(sort_array("offsets"), 1, SNIPPETS_PER_HIT).alias("offsets")
    rarest_first = sort_array(collect_list(struct(-col("idf"), "term", first_offsets)))
    return F.slice(flatten(rarest_first["offsets"]), 1, SNIPPETS_PER_HIT).alias("shown")


def with_snippets(hits: DataFrame) -> DataFrame:
    """Replace ``content`` and the ``shown`` offsets with ``snippets`` (null if content is null)."""
    content = col("content")
    snippets = transform("shown", lambda offset: scoring.snippet(content, offset))
    hits = hits.withColumn("snippets", when(content.isNotNull(), snippets))
    return hits.drop("shown", "content")


def build_result_pages(
    batch: QueryBatch, corpus: Corpus, k: int = HITS_PER_QUERY
) -> DataFrame:
    """Return each query's hits with ``title`` and ``snippets``, which show the rarest terms first."""
    matcher = Matcher(batch.terms(), corpus.index)
    hits = get_standard_hits(matcher, corpus.ranks, k)
    offsets = matcher.postings_of(hits).groupBy(matcher.pair).agg(snippet_offsets())
    pages = hits.join(offsets, matcher.pair)
    doc_ids = KeySet(hits, "doc_id")
    for table, column in ((corpus.titles, "title"), (corpus.contents, "content")):
        lookup = doc_ids.rows_of(table).select(*matcher.document, column)
        pages = pages.join(lookup, matcher.document, "left")
    return batch.answer(with_snippets(pages))


def build_result_cache(
    batch: QueryBatch, matcher: Matcher, ranks: DataFrame
) -> DataFrame:
    """Return each query with its ``n_matches`` and the ``doc_ids`` of its hits in rank order."""
    scored = materialize(
        score_matches(matcher, ranks).select("query_key", "doc_id", "score")
    )
    ranked_doc_ids = sort_array(collect_list(struct("hit_no", "doc_id")))["doc_id"]
    hit_lists = (
        best_hits(scored).groupBy("query_key").agg(ranked_doc_ids.alias("doc_ids"))
    )
    results = batch.answer(
        materialize(count_matches(scored).join(hit_lists, "query_key")), "left"
    )
    return results.fillna(0, ["n_matches"]).withColumn(
        "doc_ids", coalesce("doc_ids", array())
    )
