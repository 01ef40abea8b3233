"""Evaluate rankings against graded relevance judgements."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, expr, lit, try_divide, when

from pagetrawl.functions.scoring import (
    HITS_PER_QUERY,
    desc_by_rounded_score,
    blend_scores,
)
from pagetrawl.functions.text import normal_query
from pagetrawl.operators.grouping import top_k_per_group
from pagetrawl.operators.search.queries import QueryBatch
from pagetrawl.sources.scratch import materialize

MAX_GRADE = 3
MIN_RELEVANT_GRADE = 2
COSINE_PERMILLES = (0, 1, 10, 100, 300, 500, 700, 900, 1000)


def get_judged_pairs(labels: DataFrame, pages: DataFrame) -> DataFrame:
    """Materialize the highest valid ``grade`` per ``(normal_query, doc_id)`` for existing pages."""
    return materialize(
        labels.filter(col("grade").between(0, MAX_GRADE))
        .join(pages.select("doc_id"), "doc_id", "left_semi")
        .groupBy(normal_query("query_text").alias("normal_query"), "doc_id")
        .agg(F.max("grade").alias("grade"))
        .filter("normal_query != ''")
    )


def _dcg() -> Column:
    return expr("sum((pow(2, grade) - 1) / log2(hit_no + 1))")


def compute_ideal_dcg(judgements: DataFrame) -> DataFrame:
    """Materialize ``ideal_dcg``, the DCG of a perfect ranking, per query with a positive grade."""
    positives = judgements.filter("grade > 0")
    ideal_hits = top_k_per_group(
        positives, ["normal_query"], [desc("grade")], HITS_PER_QUERY, "hit_no"
    )
    return materialize(
        ideal_hits.groupBy("normal_query").agg(_dcg().alias("ideal_dcg"))
    )


def compute_ranking_metrics(
    hits: DataFrame, judgements: DataFrame, ideal_dcg: DataFrame
) -> DataFrame:
    """Compute NDCG, precision and reciprocal rank per query in ``hits(normal_query, hit_no, doc_id)``."""
    relevant_rank = when(col("grade") >= MIN_RELEVANT_GRADE, col("hit_no"))
    query_metrics = (
        hits.join(judgements, ["normal_query", "doc_id"])
        .groupBy("normal_query")
        .agg(
            _dcg().alias("dcg"),
            (count(relevant_rank) / HITS_PER_QUERY).alias("precision_at_10"),
            (1 / F.min(relevant_rank)).alias("reciprocal_rank"),
        )
    )
    return (
        ideal_dcg.join(query_metrics, "normal_query", "left")
        .selectExpr(
            "normal_query",
            "dcg / ideal_dcg AS ndcg",
            "precision_at_10",
            "reciprocal_rank",
        )
        .fillna(0.0)
    )


def compare_blend_weights(
    batch: QueryBatch,
    matches: DataFrame,
    judgements: DataFrame,
    n_queries: int,
    permilles: Sequence[int] = COSINE_PERMILLES,
) -> DataFrame:
    """Compute the mean NDCG of each cosine/PageRank weighting in one pass over the matches.

    ``batch`` contains the ``n_queries`` rows returned by :func:`compute_ideal_dcg`.
    """
    weightings = explode(lit(list(permilles))).alias("cosine_permille")
    cosine_weight = col("cosine_permille") / 1000
    score = blend_scores(
        col("cosine"), col("pagerank"), cosine_weight, 1 - cosine_weight
    )
    group_keys = ["query_key", "cosine_permille"]
    scored = matches.select("*", weightings).select(
        *group_keys, "doc_id", score.alias("score")
    )
    hits = top_k_per_group(
        scored,
        group_keys,
        [desc_by_rounded_score("score"), "doc_id"],
        HITS_PER_QUERY,
        "hit_no",
    )
    query_ndcg = (
        batch.answer(materialize(hits))
        .join(judgements, ["normal_query", "doc_id"])
        .groupBy("cosine_permille", "normal_query")
        .agg((_dcg() / F.max("ideal_dcg")).alias("ndcg"))
    )
    zero_ndcg = matches.sparkSession.range(1).select(weightings, lit(0.0).alias("ndcg"))
    return (
        query_ndcg.unionByName(zero_ndcg, allowMissingColumns=True)
        .groupBy("cosine_permille")
        .agg(
            lit(n_queries).cast("bigint").alias("n_queries"),
            try_divide(F.sum("ndcg"), lit(n_queries)).alias("mean_ndcg"),
        )
    )
