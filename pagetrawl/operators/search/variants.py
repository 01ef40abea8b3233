"""Alternative matching and scoring strategies. Each returns materialized hits by ``query_key``."""

import math
from functools import reduce

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    least,
    left,
    length,
    lit,
    regexp_replace,
    sequence,
    transform,
    zeroifnull,
)

from pagetrawl.functions import scoring
from pagetrawl.functions.text import extract_terms, token_count
from pagetrawl.operators.graph.links import count_anchor_terms
from pagetrawl.operators.grouping import repartition_by_workload
from pagetrawl.operators.index import (
    MAX_BROADCAST_BYTES,
    InvertedIndex,
    build_index,
    compute_document_frequencies,
    index_postings,
    compute_vector_norms,
    build_postings,
)
from pagetrawl.operators.search import ranking
from pagetrawl.operators.search.matching import Matcher
from pagetrawl.operators.search.queries import QueryBatch
from pagetrawl.session import run_concurrently
from pagetrawl.sources.scratch import materialize, materialize_with_metrics

EXCLUSION_PREFIX = "-"
WILDCARD = "*"
# Weight of one occurrence in a title or in anchor text; an occurrence in the body has weight 1.
TITLE_WEIGHT = 3
ANCHOR_WEIGHT = 2


def _group_by_query_and_page(
    postings: DataFrame, query_terms: DataFrame
) -> list[GroupedData]:
    """Group postings by query and page, without shuffling a row per query-page pair.

    Postings are shuffled once, by page. Query terms are broadcast in as many chunks as their
    measured size requires, so scoring and top-k pruning happen within each partition. Partitions
    are sized for the number of joined rows, computed from the terms' document frequencies (``df``).
    """
    if "df" not in query_terms.columns:
        query_terms = query_terms.join(compute_document_frequencies(postings), "term")
    row_bytes = f"octet_length(term) + {8 * len(query_terms.columns)}"
    terms, metrics = materialize_with_metrics(
        query_terms,
        n_bytes=f"coalesce(sum({row_bytes}), 1)",
        n_pairs="coalesce(sum(df), 0)",
    )
    n_chunks = math.ceil(metrics["n_bytes"] / MAX_BROADCAST_BYTES)
    chunks = [
        terms.filter(f"pmod(xxhash64(query_key), {n_chunks}) = {n}")
        for n in range(n_chunks)
    ]
    postings_by_page = repartition_by_workload(postings, metrics["n_pairs"], "doc_id")
    return [
        postings_by_page.join(broadcast(chunk), "term").groupBy("query_key", "doc_id")
        for chunk in chunks
    ]


def get_any_term_hits(
    batch: QueryBatch, index: InvertedIndex, ranks: DataFrame
) -> DataFrame:
    """Rank pages containing at least one query term, ignoring terms missing from the index."""
    query_window = Window.partitionBy("query_key")
    indexed_terms = batch.terms().join(index.terms, "term")
    indexed_terms = indexed_terms.withColumn(
        "squares", ranking.query_squares().over(query_window)
    )
    cosine = scoring.cosine(
        ranking.dot_product(), F.max("squares"), ranking.page_squares()
    )
    aggregates = count("*").cast("int").alias("n_matched"), zeroifnull(cosine).alias(
        "cosine"
    )
    scored = [
        ranking.with_blended_score(grouped.agg(*aggregates), ranks)
        for grouped in _group_by_query_and_page(index.postings, indexed_terms)
    ]
    return reduce(DataFrame.union, map(ranking.best_hits, scored))


def get_bm25_hits(batch: QueryBatch, pages: DataFrame) -> DataFrame:
    """Rank pages containing at least one query term by BM25."""
    index, (n_documents, avg_doc_length) = run_concurrently(
        pages.sparkSession,
        lambda: build_index(pages, vocabulary=batch.vocabulary()),
        pages.agg(count("*"), avg(token_count("body"))).first,
    )
    indexed_terms = batch.terms().join(index.terms, "term")
    indexed_terms = indexed_terms.withColumn(
        "rarity", scoring.bm25_idf(n_documents, col("df"))
    )
    saturation = scoring.bm25_saturation(
        col("occurrences"), col("n_tokens"), avg_doc_length
    )
    score = F.sum(col("rarity") * saturation).alias("score")
    scored = [
        grouped.agg(score)
        for grouped in _group_by_query_and_page(index.postings, indexed_terms)
    ]
    return reduce(
        DataFrame.union, [ranking.best_hits(matches, decimals=9) for matches in scored]
    )


def get_full_cosine_matches(batch: QueryBatch, index: InvertedIndex) -> DataFrame:
    """Return matches with their ``cosine`` to the page's entire vector. Requires a full index."""
    sums = Matcher(batch.terms(), batch.index_needed(index)).matches(
        ranking.dot_product().alias("dot"),
        ranking.query_squares().alias("query_squares"),
    )
    cosine = scoring.cosine(col("dot"), col("query_squares"), col("length") ** 2)
    return sums.join(compute_vector_norms(index.weights()), "doc_id").select(
        "query_key", "doc_id", coalesce(cosine, lit(0.0)).alias("cosine")
    )


def get_required_and_excluded_terms(batch: QueryBatch) -> DataFrame:
    """Return the batch's required and excluded terms, with the exclusion prefix stripped."""
    return batch.vocabulary().withColumn(
        "term", regexp_replace("term", f"^{EXCLUSION_PREFIX}", "")
    )


def get_hits_with_exclusions(
    batch: QueryBatch, index: InvertedIndex, ranks: DataFrame
) -> DataFrame:
    """Run the standard search, where ``-word`` excludes pages containing that word."""
    is_excluded = col("term").startswith(EXCLUSION_PREFIX)
    n_required = count("*").over(Window.partitionBy("query_key"))
    matcher = Matcher(
        batch.terms().filter(~is_excluded).withColumn("n_terms", n_required), index
    )
    excluded_terms = (
        batch.terms()
        .filter(is_excluded)
        .selectExpr("query_key", "substr(term, 2) AS term")
    )
    candidates = matcher.candidates().select(matcher.pair)
    excluded_pairs = candidates.join(excluded_terms, "query_key").join(
        index.postings, ["doc_id", "term"]
    )
    matches = matcher.matches(ranking.query_cosine()).join(
        excluded_pairs, matcher.pair, "left_anti"
    )
    return ranking.best_hits(ranking.with_blended_score(matches, ranks))


def get_prefix_hits(batch: QueryBatch, index: InvertedIndex) -> DataFrame:
    """Rank by summed TF-IDF, where ``prefix*`` matches every term with that prefix.

    Each query word gets its own posting list, holding each page's maximum weight over the expanded
    terms, so it can be matched like a plain term. Requires a full index.
    """
    is_prefix = col("term").endswith(WILDCARD) & (length("term") > 1)
    words, metrics = materialize_with_metrics(
        batch.vocabulary().select(
            col("term").alias("word"), is_prefix.alias("starred")
        ),
        longest="coalesce(max(if(starred, length(word) - 1, NULL)), 1)",
    )
    prefix_lengths = sequence(lit(1), least(length("term"), lit(metrics["longest"])))
    prefixes = transform(
        prefix_lengths, lambda n: concat(left("term", n), lit(WILDCARD))
    )
    expanded_terms = index.terms.withColumn(
        "word", explode(array_append(prefixes, col("term")))
    )
    expanded_terms = materialize(expanded_terms.join(words, "word", "left_semi"))
    word_postings = (
        index.postings.join(expanded_terms, "term")
        .groupBy(col("word").alias("term"), "doc_id")
        .agg(F.max(col("tf") * col("idf")).alias("weight"))
    )
    posting_counts = expanded_terms.groupBy(col("word").alias("term")).agg(
        F.sum("df").alias("df")
    )
    matcher = Matcher(
        batch.terms(), InvertedIndex(materialize(word_postings), posting_counts)
    )
    return ranking.best_hits(matcher.matches(F.sum("weight").alias("score")))


def build_field_postings(pages: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Sum field-weighted occurrences into a ``weight`` per page and vocabulary term."""
    anchors = materialize(
        count_anchor_terms(pages).join(vocabulary, "term", "left_semi")
    )
    title_terms = pages.withColumn("term", explode(extract_terms("title")))
    title_matches = title_terms.join(materialize(vocabulary), "term", "left_semi")
    anchor_matches = pages.join(anchors, "title")
    return (
        build_postings(pages, vocabulary=vocabulary)
        .selectExpr("doc_id", "term", "occurrences AS weight")
        .union(title_matches.select("doc_id", "term", lit(TITLE_WEIGHT)))
        .union(
            anchor_matches.select("doc_id", "term", ANCHOR_WEIGHT * col("occurrences"))
        )
        .groupBy("doc_id", "term")
        .agg(F.sum("weight").alias("weight"))
    )


def get_field_hits(batch: QueryBatch, pages: DataFrame) -> DataFrame:
    """Search title, incoming anchor text and body together, with log-scaled weighted counts."""
    index = index_postings(
        build_field_postings(pages, batch.vocabulary()), pages.count()
    )
    matches = Matcher(batch.terms(), index).matches(
        expr("sum(log10(1 + weight) * idf) AS score")
    )
    return ranking.best_hits(matches, decimals=9)
