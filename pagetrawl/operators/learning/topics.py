"""Topic classification from editors' labels, and unsupervised clustering of pages.

Both models use feature hashing, so their size does not depend on the vocabulary.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, IndexToString, Normalizer, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr

from pagetrawl.functions.text import extract_terms
from pagetrawl.operators.index import join_dictionary
from pagetrawl.operators.learning.latent import with_rough_coordinates
from pagetrawl.operators.learning.vectors import entries
from pagetrawl.sources.scratch import materialize

CLASSIFIER_FEATURES = 2**16
# k-means on the unit vectors has converged once no centroid moves further than this.
CENTROID_TOLERANCE = 0.005


def with_terms(pages: DataFrame) -> DataFrame:
    """Add ``terms``, the classifier's input."""
    return pages.withColumn("terms", extract_terms("body"))


def get_page_labels(labels: DataFrame, pages: DataFrame, fold: str) -> DataFrame:
    """Return a fold's distinct ``(doc_id, topic)`` labels, excluding null topics and unknown pages."""
    fold_labels = labels.filter((col("fold") == fold) & col("topic").isNotNull())
    return (
        fold_labels.select("doc_id", "topic")
        .distinct()
        .join(pages, "doc_id", "left_semi")
    )


def fit_classifier(pages: DataFrame, labels: DataFrame) -> PipelineModel:
    """Fit Naive Bayes on binary term features; the model adds ``predicted_topic``."""
    indexer = StringIndexer(inputCol="topic", outputCol="label").fit(labels)
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=CLASSIFIER_FEATURES
    )
    stages = [
        indexer,
        hashing_tf.setBinary(True),
        NaiveBayes(modelType="complement", smoothing=0.5),
        IndexToString(
            inputCol="prediction", outputCol="predicted_topic", labels=indexer.labels
        ),
    ]
    return Pipeline(stages=stages).fit(with_terms(labels.join(pages, "doc_id")))


def compute_accuracy(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row with the label count and the fraction that match their page's prediction."""
    return labels.join(predictions, "doc_id").selectExpr(
        "count(*) AS n_labels", "avg(int(topic <=> predicted_topic)) AS accuracy"
    )


def assign_clusters(vectors: DataFrame, k: int = 8, seed: int = 0) -> DataFrame:
    """Cluster materialized page vectors in latent space and return ``(doc_id, cluster_no)``.

    On the raw sparse vectors, k-means barely moves from its initial centroids.
    """
    embeddings = materialize(
        with_rough_coordinates(vectors, k + 2).select("doc_id", "coordinates")
    )
    if embeddings.isEmpty():
        return embeddings.selectExpr("doc_id", "0 AS cluster_no")
    return run_k_means(embeddings, k, seed)


def run_k_means(embeddings: DataFrame, k: int, seed: int) -> DataFrame:
    """Run k-means to convergence on ``(doc_id, coordinates)`` rows after L2 normalisation."""
    points = embeddings.withColumn("point", array_to_vector("coordinates"))
    stages = [
        Normalizer(inputCol="point", outputCol="features"),
        KMeans(
            k=k,
            maxIter=2**31 - 1,
            tol=CENTROID_TOLERANCE,
            seed=seed,
            predictionCol="cluster_no",
        ),
    ]
    clustered = Pipeline(stages=stages).fit(points).transform(points)
    return materialize(clustered.select("doc_id", "cluster_no"))


def compute_cluster_similarities(
    vectors: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Compute each page's exact cosine similarity to the sum of its cluster's vectors."""
    member_entries = entries(
        vectors.join(assignments, "doc_id"), "doc_id", "cluster_no"
    )
    join_keys = ["cluster_no", "feature"]
    cluster_sums = materialize(
        member_entries.groupBy(join_keys).agg(
            F.sum("weight").alias("total"), count("*").alias("df")
        )
    )
    norms = cluster_sums.groupBy("cluster_no").agg(
        expr("sqrt(sum(total * total)) AS length")
    )
    return (
        join_dictionary(member_entries, cluster_sums, join_keys)
        .groupBy("doc_id", "cluster_no")
        .agg(expr("sum(weight * total) AS dot"))
        # Safe to broadcast: one row per cluster.
        .join(broadcast(norms), "cluster_no")
        .selectExpr("doc_id", "cluster_no", "dot / length AS similarity")
    )
