"""Explain a page's score for a query, or why the page does not match."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, expr, when

from pagetrawl.functions import scoring
from pagetrawl.operators.search import ranking
from pagetrawl.operators.search.queries import QueryBatch
from pagetrawl.sources.keyed import KeySet
from pagetrawl.sources.scratch import materialize


def compute_score_breakdown(pairs: DataFrame, corpus: ranking.Corpus) -> DataFrame:
    """Return term statistics and score contributions for materialized ``(normal_query, doc_id)`` pairs.

    Postings and ranks are fetched by key, and only the given pages are scored. Scores are null for
    non-matching pages. For an unknown ``doc_id``, ``tf`` and ``pagerank`` are also null.
    """
    batch = QueryBatch(pairs, "normal_query")
    doc_ids = KeySet(pairs, "doc_id")
    index = batch.index_needed(corpus.index)
    terms = materialize(batch.terms().join(index.terms, "term", "left"))
    term_stats = (
        batch.answer(terms)
        .join(doc_ids.rows_of(corpus.ranks), "doc_id", "left")
        .join(doc_ids.rows_of(index.postings), ["doc_id", "term"], "left")
    )
    pair_window = Window.partitionBy("normal_query", "doc_id")
    squared_norms = ranking.query_squares().over(
        pair_window
    ), ranking.page_squares().over(pair_window)
    term_contribution = scoring.cosine(
        expr("(term_count * idf) * (tf * idf)"), *squared_norms
    )
    cosine = scoring.cosine(ranking.dot_product().over(pair_window), *squared_norms)
    is_match = count("tf").over(pair_window) == col("n_terms")
    return term_stats.select(
        "normal_query",
        "doc_id",
        "term",
        expr("if(pagerank IS NULL, NULL, coalesce(tf, 0D)) AS tf"),
        "idf",
        when(is_match, scoring.COSINE_WEIGHT * term_contribution).alias("term_score"),
        "pagerank",
        when(is_match, scoring.blend_scores(cosine, col("pagerank"))).alias("score"),
    )
