"""Column expressions for relevance scoring, result ordering and snippet extraction."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    log,
    log10,
    rint,
    sqrt,
    try_divide,
)

# Search result defaults: score weights, hits, snippets per hit, characters around a match.
COSINE_WEIGHT = 0.7
RANK_WEIGHT = 0.3
HITS_PER_QUERY = 10
SNIPPETS_PER_HIT = 3
SNIPPET_RADIUS = 20

# BM25 term saturation and length normalisation.
BM25_K1 = 1.2
BM25_B = 0.75


def idf(n_documents: Column | int, doc_freq: Column) -> Column:
    """Compute the unsmoothed inverse document frequency; 0 for a term in every document."""
    return log10(lit(n_documents) / doc_freq)


def cosine(
    dot_product: Column, left_squared_norm: Column, right_squared_norm: Column
) -> Column:
    """Compute cosine similarity from a dot product and squared norms; null for a zero vector."""
    return try_divide(dot_product, sqrt(left_squared_norm) * sqrt(right_squared_norm))


def blend_scores(
    similarity: Column,
    pagerank: Column,
    cosine_weight: Column | float = COSINE_WEIGHT,
    rank_weight: Column | float = RANK_WEIGHT,
) -> Column:
    """Score a page as the weighted sum of its query similarity and its PageRank."""
    return similarity * cosine_weight + pagerank * rank_weight


def bm25_idf(n_documents: int, doc_freq: Column) -> Column:
    """Compute the BM25 IDF, which is always positive."""
    return log(1 + (n_documents - doc_freq + 0.5) / (doc_freq + 0.5))


def bm25_saturation(
    term_freq: Column, doc_length: Column, avg_doc_length: float
) -> Column:
    """Compute the term frequency component of BM25, which saturates at ``BM25_K1 + 1``."""
    length_factor = 1 - BM25_B + BM25_B * doc_length / avg_doc_length
    return (BM25_K1 + 1) * term_freq / (term_freq + BM25_K1 * length_factor)


def desc_by_rounded_score(score_column: str, decimals: int = 12) -> Column:
    """Sort by score descending, nulls first, rounding so floating-point error cannot break ties."""
    return rint(col(score_column) * 10.0**decimals).desc_nulls_first()


def snippet(content: Column, offset: Column) -> Column:
    """Extract the text around an offset. The content's last character is never included."""
    length = F.length(content)
    start = least(greatest(offset - SNIPPET_RADIUS, lit(0)), length)
    end = least(offset + SNIPPET_RADIUS, length - 1)
    return content.substr(
        (start + 1).cast("int"), greatest(end - start, lit(0)).cast("int")
    )
