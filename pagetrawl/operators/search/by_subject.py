"""Latent semantic search, where a page can match a query without sharing any terms with it."""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, pmod, sqrt, xxhash64

from pagetrawl.functions.scoring import HITS_PER_QUERY
from pagetrawl.operators.learning.latent import DIMENSIONS, LatentSpace, project
from pagetrawl.operators.learning.vectors import as_matrix
from pagetrawl.operators.search import ranking
from pagetrawl.operators.search.queries import QueryBatch
from pagetrawl.sources.scratch import materialize_with_metrics

# Number of queries sent to the executors per pass, and of similarity scores held in memory at once.
QUERIES_PER_PASS = 100_000
_MAX_MATRIX_CELLS = 2**22
_DECIMALS = 9
_IS_NONZERO_VECTOR = (
    "aggregate(coordinates, 0D, (squares, x) -> squares + x * x) >= 1e-18"
)


def get_latent_hits(
    batch: QueryBatch, terms: DataFrame, space: LatentSpace, k: int = HITS_PER_QUERY
) -> DataFrame:
    """Return the top ``k`` pages per query by cosine ``score``, with query and page coordinates.

    ``terms`` is the term dictionary. Every page is scored, but tasks emit only the top hits from
    each Arrow batch.
    """
    query_norm = sqrt(ranking.query_squares().over(Window.partitionBy("query_key")))
    known_terms = batch.terms().join(terms.filter("idf > 0"), "term")
    weights = known_terms.withColumn("weight", expr("term_count * idf") / query_norm)
    queries, metrics = materialize_with_metrics(
        project(weights, space.directions, "query_key").filter(_IS_NONZERO_VECTOR),
        n="count(*)",
    )
    n_passes = math.ceil(metrics["n"] / QUERIES_PER_PASS) or 1
    pass_no = pmod(xxhash64("query_key"), n_passes)
    query_chunks = [queries.filter(pass_no == n) for n in range(n_passes)]
    pages = space.pages.filter(_IS_NONZERO_VECTOR)
    hits = [
        ranking.best_hits(_find_nearest_pages(chunk.toArrow(), pages, k), k, _DECIMALS)
        for chunk in query_chunks
    ]
    return (
        reduce(DataFrame.union, hits)
        .join(
            queries.withColumnRenamed("coordinates", "query_coordinates"), "query_key"
        )
        .join(pages.withColumnRenamed("coordinates", "page_coordinates"), "doc_id")
    )


def _normalize_rows(coordinates: pa.Array) -> np.ndarray:
    matrix = as_matrix(coordinates, DIMENSIONS)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _find_nearest_pages(queries: pa.Table, pages: DataFrame, k: int) -> DataFrame:
    keys = queries["query_key"].to_numpy()
    query_vectors = _normalize_rows(queries["coordinates"].combine_chunks())

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (batch.sort_by("doc_id") for batch in batches):
            page_vectors = _normalize_rows(batch["coordinates"])
            n_pages = len(page_vectors)
            n_hits = min(k, len(page_vectors))
            for rows in np.array_split(
                np.arange(len(keys)), len(keys) * n_pages // _MAX_MATRIX_CELLS + 1
            ):
                similarities = query_vectors[rows] @ page_vectors.T
                sort_keys = (
                    np.arange(n_pages)
                    - np.rint(similarities * 10**_DECIMALS).astype(int) * n_pages
                )
                top_indices = np.partition(sort_keys, n_hits - 1)[:, :n_hits] % n_pages
                yield pa.record_batch(
                    {
                        "query_key": np.repeat(keys[rows], n_hits),
                        "doc_id": batch["doc_id"].take(top_indices.ravel()),
                        "score": np.take_along_axis(
                            similarities, top_indices, 1
                        ).ravel(),
                    }
                )

    return pages.mapInArrow(
        score_batches, "query_key bigint, doc_id bigint, score double"
    )
