"""Learning to rank from graded relevance judgements."""

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    avg,
    col,
    count,
    covar_pop,
    explode,
    expr,
    lit,
    log10,
    size,
    sqrt,
)

from pagetrawl.functions.text import normal_query, query_terms, extract_terms
from pagetrawl.operators.graph.links import count_anchor_terms
from pagetrawl.operators.search.matching import Matcher
from pagetrawl.operators.search.queries import QueryBatch
from pagetrawl.operators.search.ranking import query_cosine, with_blended_score
from pagetrawl.sources.scratch import materialize

# Features aggregated from the postings of the matched terms.
_BODY_FEATURES = {
    "log_occurrences": "avg(ln(occurrences))",
    "log_fewest": "min(ln(occurrences))",
    "log_density": "avg(ln(tf))",
    "log_first_offset": "ln(1 + min(offsets[0]))",
}
FEATURE_COLUMNS = ("cosine", "log_rank", *_BODY_FEATURES, "title_share", "log_anchors")

# Variance below this is floating-point noise, as in the cosine of one-word queries.
_MIN_VARIANCE = 1e-20


def build_judged_examples(
    batch: QueryBatch,
    matcher: Matcher,
    ranks: DataFrame,
    labels: DataFrame,
    n_pages: int,
) -> DataFrame:
    """Materialize judged matches that have a non-null cosine, with body and PageRank features.

    Only the judged query-document pairs in ``batch`` are scored. ``held_out`` marks queries with
    any label in the test fold, so that no query leaks between the training and test sets.
    """
    features = [expr(f"{sql} AS {name}") for name, sql in _BODY_FEATURES.items()]
    judgements = batch.requests()
    pairs = judgements.select(matcher.pair).distinct()
    matches = with_blended_score(
        matcher.matches(query_cosine(), *features, among=pairs), ranks
    )
    test_queries = labels.filter("fold = 'test'").select(
        normal_query("query_text").alias("normal_query"), lit(True).alias("held_out")
    )
    return materialize(
        judgements.join(matches.filter("cosine IS NOT NULL"), matcher.pair)
        .join(materialize(test_queries.distinct()), "normal_query", "left")
        .fillna(False, ["held_out"])
        .withColumn("log_rank", _log_rank(n_pages))
    )


def _log_rank(n_pages: int) -> Column:
    """Return log10 of a page's PageRank relative to the average."""
    return log10(n_pages * col("pagerank"))


def _blend_score(
    intercept: Column, cosine_weight: Column, rank_weight: Column
) -> Column:
    return intercept + cosine_weight * col("cosine") + rank_weight * col("log_rank")


def fit_blend(examples: DataFrame) -> DataFrame:
    """Fit least-squares weights for cosine and ``log_rank``; return one row with the test RMSE."""
    columns = ("cosine", "log_rank", "grade")
    covariances = array(*[covar_pop(x, y) for x in columns[:2] for y in columns])
    training = examples.filter("NOT held_out")
    averages = array(*map(avg, columns))
    n_train, means, moments = training.agg(count("*"), averages, covariances).first()
    coefficients = [None] * 3
    if n_train:
        moments = np.reshape(moments, (2, 3))
        has_variance = moments.diagonal() > _MIN_VARIANCE
        feature_covariance = moments[:, :2] * np.outer(has_variance, has_variance)
        weights = np.linalg.lstsq(feature_covariance, moments[:, 2], rcond=1e-13)[0]
        coefficients = [float(means[2] - weights @ means[:2]), *weights.tolist()]

    intercept, cosine_weight, rank_weight = (
        lit(value).cast("double") for value in coefficients
    )
    predicted = _blend_score(intercept, cosine_weight, rank_weight)
    return examples.filter("held_out").agg(
        lit(n_train).cast("bigint").alias("n_train"),
        count("*").alias("n_test"),
        intercept.alias("intercept"),
        cosine_weight.alias("cosine_weight"),
        rank_weight.alias("rank_weight"),
        sqrt(avg((predicted - col("grade")) ** 2)).alias("test_rmse"),
    )


def with_learned_score(
    matches: DataFrame, weights: DataFrame, n_pages: int
) -> DataFrame:
    """Replace each match's ``score`` with the grade predicted by the :func:`fit_blend` weights.

    If there was no training data, the default score is kept.
    """
    coefficients = weights.select("intercept", "cosine_weight", "rank_weight").first()
    if None in coefficients:
        return matches
    with_rank = matches.withColumn("log_rank", _log_rank(n_pages))
    return with_rank.withColumn("score", _blend_score(*map(lit, coefficients)))


def with_title_features(examples: DataFrame, pages: DataFrame) -> DataFrame:
    """Add the fraction of query terms in the title and their mean log count in inbound anchors."""
    with_titles = examples.join(pages.select("doc_id", "title"), "doc_id").withColumn(
        "terms", array_distinct(query_terms("normal_query"))
    )
    anchor_features = (
        with_titles.withColumn("term", explode("terms"))
        .join(count_anchor_terms(pages), ["title", "term"])
        .groupBy("normal_query", "doc_id")
        .agg(expr("sum(ln(1 + occurrences) / size(terms)) AS log_anchors"))
    )
    n_title_matches = size(array_intersect("terms", extract_terms("title")))
    return (
        with_titles.join(anchor_features, ["normal_query", "doc_id"], "left")
        .fillna(0.0, ["log_anchors"])
        .withColumn("title_share", n_title_matches / size("terms"))
    )


def fit_ranker(training: DataFrame) -> PipelineModel:
    """Fit a ridge regression of grade on :data:`FEATURE_COLUMNS`; the model adds ``predicted``.

    If the training set is empty, the model passes the default score through.
    """
    if training.isEmpty():
        passthrough = SQLTransformer(
            statement="SELECT *, score AS predicted FROM __THIS__"
        )
        return PipelineModel([passthrough])
    assembler = VectorAssembler(inputCols=list(FEATURE_COLUMNS), outputCol="features")
    regression = LinearRegression(
        labelCol="grade", predictionCol="predicted", regParam=0.01, solver="normal"
    )
    return Pipeline(stages=[assembler, regression]).fit(training)
