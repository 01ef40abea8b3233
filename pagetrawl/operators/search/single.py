"""Standard search for a single query, implemented as a few key lookups.

The query's term dictionary rows and hits are bounded in size, so they are collected to the driver
and used as literal filters in the next lookup.
"""

from collections import Counter
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast, col, count, lit, map_from_arrays

from pagetrawl.functions import scoring
from pagetrawl.functions.text import query_terms
from pagetrawl.operators.exports import ServingTables
from pagetrawl.operators.search import ranking
from pagetrawl.sources import keyed
from pagetrawl.sources.scratch import materialize
from pagetrawl.sources.tables import create_local_table

_HIT_SCHEMA = (
    "doc_id bigint, cosine double, pagerank double, score double, shown array<bigint>"
)


def search_corpus(corpus: ranking.Corpus, query: str, k: int) -> DataFrame:
    """Return the top ``k`` pages of a corpus by descending score, with titles and snippets."""
    term_counts = _count_query_terms(corpus.ranks.sparkSession, query)
    term_stats = keyed.fetch_by_keys(
        corpus.index.terms, "term", list(term_counts)
    ).select("df", "term", "idf")
    term_stats = sorted(term_stats.collect())
    top_hits = (
        _find_top_matches(corpus, term_counts, term_stats, k)
        if 0 < len(term_stats) == len(term_counts)
        else []
    )
    return _build_result_page(top_hits, corpus.titles, corpus.contents)


def search_exports(tables: ServingTables, query: str, k: int) -> DataFrame:
    """Search all loaded exports like :func:`search_corpus`, each with its stored IDF and ranks."""
    term_counts = _count_query_terms(tables.doc.sparkSession, query)
    top_hits = []
    if term_counts:
        index_rows = keyed.fetch_by_keys(
            tables.invertedindex, "term", list(term_counts)
        )
        postings = replace(tables, invertedindex=index_rows).postings()
        matches = materialize(_match_all_terms(postings, term_counts, "export_id"))
        ranks = keyed.KeySet(matches, "doc_id").rows_of(tables.ranks())
        top_hits = _collect_top_hits(matches, ranks, k, "export_id")
    return _build_result_page(top_hits, tables.map, tables.doc, "export_id")


def _count_query_terms(spark: SparkSession, query: str) -> Counter:
    terms_df = create_local_table(spark, [(query,)], "text string").select(
        query_terms("text")
    )
    return Counter(terms_df.first()[0])


def _find_top_matches(
    corpus: ranking.Corpus, term_counts: Counter, term_stats: list, k: int
) -> list:
    """Return the top ``k`` documents with all terms; ``term_stats`` must list the rarest first."""
    postings = keyed.fetch_by_keys(corpus.index.postings, "term", list(term_counts))
    candidates = postings.filter(col("term") == term_stats[0].term).select("doc_id")
    if term_stats[0].df <= keyed.MAX_LITERAL_KEYS:
        ids = [doc_id for (doc_id,) in candidates.collect()]
        postings, ranks = (
            keyed.fetch_by_keys(table, "doc_id", ids)
            for table in (postings, corpus.ranks)
        )
    else:
        postings, ranks = map(
            keyed.KeySet(candidates, "doc_id").rows_of, (postings, corpus.ranks)
        )
    postings_with_idf = postings.withColumn(
        "idf", _lookup_by_term({row.term: row.idf for row in term_stats})
    )
    return _collect_top_hits(_match_all_terms(postings_with_idf, term_counts), ranks, k)


def _lookup_by_term(values: dict) -> Column:
    return map_from_arrays(lit(list(values)), lit(list(values.values())))[col("term")]


def _match_all_terms(
    postings: DataFrame, term_counts: Counter, *corpus_keys: str
) -> DataFrame:
    """Return documents containing every term; the ``corpus_keys`` columns identify their corpus."""
    return (
        postings.withColumn("term_count", _lookup_by_term(term_counts))
        .groupBy(*corpus_keys, "doc_id")
        .agg(
            count("*").alias("n_held"),
            ranking.query_cosine(),
            ranking.snippet_offsets(),
        )
        .filter(col("n_held") == len(term_counts))
    )


def _collect_top_hits(
    matches: DataFrame, ranks: DataFrame, k: int, *corpus_keys: str
) -> list[Row]:
    ranked = ranking.with_blended_score(matches, ranks).orderBy(
        scoring.desc_by_rounded_score("score"), *corpus_keys, "doc_id"
    )
    return ranked.select(
        *corpus_keys, "doc_id", "cosine", "pagerank", "score", "shown"
    ).take(k)


def _build_result_page(
    top_hits: list[Row], titles: DataFrame, contents: DataFrame, *corpus_keys: str
) -> DataFrame:
    spark = titles.sparkSession
    schema = ", ".join(
        ["hit_no int", *(f"{name} bigint" for name in corpus_keys), _HIT_SCHEMA]
    )
    hits = create_local_table(
        spark, [(n, *hit) for n, hit in enumerate(top_hits, 1)], schema
    )
    join_keys = [*corpus_keys, "doc_id"]
    for table, column in ((titles, "title"), (contents, "content")):
        lookup_df = keyed.fetch_by_keys(
            table, "doc_id", [hit.doc_id for hit in top_hits]
        )
        for name in corpus_keys:
            lookup_df = lookup_df.filter(
                col(name).isin([hit[name] for hit in top_hits])
            )
        hits = hits.join(
            broadcast(lookup_df.select(*join_keys, column)), join_keys, "left"
        )
    return spark.createDataFrame(
        ranking.with_snippets(hits).toArrow().sort_by("hit_no")
    )
