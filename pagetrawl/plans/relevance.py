"""Plans that evaluate and tune the ranking using relevance judgments."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from pagetrawl.functions.text import normal_query
from pagetrawl.jobs import models
from pagetrawl.jobs.search import build_corpus
from pagetrawl.operators.learning.relevance import (
    build_judged_examples,
    with_learned_score,
)
from pagetrawl.operators.search import evaluation
from pagetrawl.operators.search.explanation import compute_score_breakdown
from pagetrawl.operators.search.matching import Matcher
from pagetrawl.operators.search.queries import QueryBatch
from pagetrawl.operators.search.ranking import (
    best_hits,
    score_matches,
    get_standard_hits,
)
from pagetrawl.plans.inputs import (
    build_matcher,
    materialize_pages,
    run_alongside_pagerank,
)
from pagetrawl.session import run_concurrently
from pagetrawl.sources.scratch import materialize, new_scratch_path
from pagetrawl.sources.tables import read_table, table_path


def _load_pages_and_labels(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    pages = materialize_pages(spark, data_dir, "title", "body", "links")
    return pages, read_table(spark, data_dir, "relevance_labels")


class _TestCollection(NamedTuple):
    judged: DataFrame
    ideals: DataFrame
    batch: QueryBatch
    matcher: Matcher


def _build_test_collection(
    spark: SparkSession, data_dir: str
) -> tuple[_TestCollection, DataFrame]:
    """Return a searchable test collection for the judged queries, and the PageRank scores."""
    pages, labels = _load_pages_and_labels(spark, data_dir)

    def prepare_collection() -> _TestCollection:
        judged_pairs = evaluation.get_judged_pairs(labels, pages)
        ideal_dcg = evaluation.compute_ideal_dcg(judged_pairs)
        batch = QueryBatch(ideal_dcg, "normal_query")
        return _TestCollection(
            judged_pairs, ideal_dcg, batch, build_matcher(pages, batch)
        )

    return run_alongside_pagerank(pages, prepare_collection)


def _build_examples(pages: DataFrame, labels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the judged query-page pairs with their features, and the PageRank scores."""

    def build_batch_and_matcher() -> tuple[QueryBatch, Matcher]:
        batch = QueryBatch(evaluation.get_judged_pairs(labels, pages), "normal_query")
        return batch, build_matcher(pages, batch, "offsets")

    (batch, matcher), ranks = run_alongside_pagerank(pages, build_batch_and_matcher)
    return build_judged_examples(batch, matcher, ranks, labels, pages.count()), ranks


def evaluate_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute NDCG, precision and reciprocal rank of the standard top ten for each judged query."""
    (judged_pairs, ideal_dcg, batch, matcher), ranks = _build_test_collection(
        spark, data_dir
    )
    return evaluation.compute_ranking_metrics(
        batch.answer(get_standard_hits(matcher, ranks)), judged_pairs, ideal_dcg
    )


def tune_blend_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean NDCG across nine weightings of cosine similarity and PageRank."""
    (judged_pairs, ideal_dcg, batch, matcher), ranks = _build_test_collection(
        spark, data_dir
    )
    matches = score_matches(matcher, ranks)
    return evaluation.compare_blend_weights(
        batch, matches, judged_pairs, ideal_dcg.count()
    )


def learn_score_blend(
    spark: SparkSession, data_dir: str, keep_path: str | None = None
) -> DataFrame:
    """Fit least-squares weights for cosine and PageRank, and report error on held-out queries."""
    examples, _ = _build_examples(*_load_pages_and_labels(spark, data_dir))
    return models.learn_blend(examples, keep_path or new_scratch_path(spark))


def search_learned_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved query's top ten pages by the relevance the learned weights predict."""
    pages, labels = _load_pages_and_labels(spark, data_dir)
    batch = QueryBatch(read_table(spark, data_dir, "search_queries"))
    (examples, ranks), matcher = run_concurrently(
        spark,
        lambda: _build_examples(pages, labels),
        lambda: build_matcher(pages, batch),
    )
    weights = models.learn_blend(examples, new_scratch_path(spark))
    scored = with_learned_score(score_matches(matcher, ranks), weights, pages.count())
    return batch.answer(best_hits(scored)).select(
        "query_id", "hit_no", "doc_id", "score"
    )


def learn_to_rank(
    spark: SparkSession, data_dir: str, keep_path: str | None = None
) -> DataFrame:
    """Train a ranking model on text, title and link features, and score the held-out queries."""
    pages, labels = _load_pages_and_labels(spark, data_dir)
    examples, _ = _build_examples(pages, labels)
    return models.train_ranker(examples, pages, keep_path or new_scratch_path(spark))


def explain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each judged page's score by term, or report which query terms it is missing."""
    corpus = build_corpus(
        spark, table_path(data_dir, "wiki_dump"), new_scratch_path(spark, "corpus")
    )
    labels = read_table(spark, data_dir, "relevance_labels")
    pairs = labels.select(
        normal_query("query_text").alias("normal_query"), "doc_id"
    ).distinct()
    return compute_score_breakdown(materialize(pairs), corpus)
