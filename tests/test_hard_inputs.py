"""Tests for approximate and iterative algorithms on inputs that break prefixes, caps or quadratic steps."""

import random
from collections import Counter
from itertools import product
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql.functions import struct
from pytest import approx

from pagetrawl.operators import sketches
from pagetrawl.operators.graph import cocitation, communities
from pagetrawl.operators.graph.categories import category_tree
from pagetrawl.operators.graph.connectivity import strongly_connected_components
from pagetrawl.operators.graph.frontier import spread_minimum
from pagetrawl.operators.graph.links import store_graph
from pagetrawl.operators.graph.neighbourhoods import estimate_personalized_pagerank
from pagetrawl.operators.index import build_index
from pagetrawl.operators.learning import topics
from pagetrawl.operators.search.matching import SAMPLE_SIZE, estimate_match_counts
from pagetrawl.operators.search.queries import QueryBatch
from pagetrawl.sources.tables import create_local_table
from tests.comparison import rows_of

WORDS = list(map("".join, product("abcdefghijklmnopqrst", repeat=4)))
CASES = []


def case(function):
    CASES.append(function)
    return function


@pytest.fixture(scope="module")
def outcomes(run_ahead, spark):
    return run_ahead(test_hard_input, lambda check: check(spark))


def create_graph(spark, edges, prefix=""):
    nodes_df = spark.range(np.max(edges) + 1)
    nodes_df = nodes_df.selectExpr(
        "id AS node", f"concat('{prefix}', id) AS title", "1L AS n_pages"
    )
    return store_graph(
        nodes_df, create_local_table(spark, edges, "src bigint, dst bigint")
    )


def create_pages_df(spark, token_lists):
    return create_local_table(
        spark, enumerate(map(" ".join, token_lists)), "doc_id bigint, body string"
    )


def to_dense_matrix(vectors_df):
    rows = sorted(rows_of(vectors_df.select("doc_id", "features", "weights")))
    unique_features = np.unique(np.concatenate([features for _, features, _ in rows]))
    matrix = np.zeros((len(rows), len(unique_features)))
    for doc_id, features, weights in rows:
        matrix[doc_id, np.searchsorted(unique_features, features)] = weights
    return matrix


def compute_recall(matrix, neighbor_scores, n_queries=1000):
    """Return recall@5 for the first ``n_queries`` items, counting ties with the fifth neighbor as hits."""
    thresholds = np.sort(matrix[:n_queries] @ matrix.T)[:, -6]
    n_hits = sum(
        cosine >= thresholds[item] - 1e-9
        for item, cosine in neighbor_scores
        if item < n_queries
    )
    return n_hits / (5 * n_queries)


@case
def personal_ranks_reach_any_error_on_a_ring(spark):
    ring = create_graph(spark, [(0, 1), (1, 2), (2, 0)])
    ranks = dict(
        rows_of(
            estimate_personalized_pagerank(ring, max_error=0.002)
            .filter("title = '0'")
            .drop("title")
        )
    )
    assert ranks == approx(
        {str(n): 0.15 * 0.85**n / (1 - 0.85**3) for n in (1, 2)}, abs=0.002
    )


@case
def a_ring_of_cliques_falls_into_its_cliques(spark):
    edges = [(a, b) for a in range(72) for b in range(a) if a // 6 == b // 6]
    edges += [(n, (n + 7) % 72) for n in range(0, 72, 6)]
    communities_df = communities.detect_communities(create_graph(spark, edges))
    overlap_counts = Counter(
        (int(row[0]) // 6, row[1]) for row in rows_of(communities_df)
    )
    assert (
        set(overlap_counts.values()) == {6}
        and len({community for _, community in overlap_counts}) == 12
    )


@case
def centres_come_to_rest_on_points_without_clusters(spark):
    points = np.random.default_rng(2).normal(size=(2000, 6))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    schema = "doc_id bigint, coordinates array<double>"
    points_df = create_local_table(spark, enumerate(points.tolist()), schema).coalesce(
        1
    )
    actual_labels = np.array(sorted(rows_of(topics.run_k_means(points_df, 8, seed=0))))[
        :, 1
    ]

    def compute_centroids(labels):
        return np.stack([points[labels == n].mean(0) for n in range(8)])

    def predict(centroids):
        return np.linalg.norm(points[:, None] - centroids, axis=2).argmin(1)

    def max_centroid_shift(labels):
        return np.linalg.norm(
            compute_centroids(predict(compute_centroids(labels)))
            - compute_centroids(labels),
            axis=1,
        ).max()

    unconverged_labels = predict(points[:8])
    for _ in range(8):
        unconverged_labels = predict(compute_centroids(unconverged_labels))
    assert (
        max_centroid_shift(actual_labels)
        < 3 * topics.CENTROID_TOLERANCE
        < max_centroid_shift(unconverged_labels)
    )


@case
def distances_along_paths_of_a_thousand_nodes(spark):
    path_edges = [(n, n + 1) for n in range(1999)]
    graph = create_graph(
        spark, path_edges + [(dst, src) for src, dst in path_edges[1000:]]
    )
    initial_df = graph.nodes.selectExpr("node", "if(node = 0, 0, NULL) AS value")
    distances_df = spread_minimum(initial_df, graph.edges, graph.size, cost=1)
    assert sorted(rows_of(distances_df)) == [(n, n) for n in range(2000)]


@case
def a_ring_of_a_thousand_nodes_is_one_trap(spark):
    components_df = strongly_connected_components(
        create_graph(spark, [(n, (n + 1) % 1000) for n in range(1000)])
    )
    assert rows_of(components_df.drop("title").distinct()) == [("0", 1000, True)]


@case
def cycles_of_categories_are_condensed(spark):
    edges = np.random.default_rng(3).integers(500, size=(1500, 2)).tolist()
    assert category_tree(create_graph(spark, edges, "Category:")).within.count() < 2500


@case
def overlapping_lists_give_few_pairs(spark):
    rng = random.Random(4)
    edges = [(src, dst) for src in range(16) for dst in rng.sample(range(1200), 600)]
    in_degrees = Counter(dst for _, dst in edges)
    list_links_df = create_local_table(
        spark,
        [(src, dst, str(dst), in_degrees[dst], 600) for src, dst in edges],
        "src bigint, dst bigint, title string, in_degree bigint, n_links bigint",
    ).withColumn("end", struct("in_degree", "dst"))
    assert cocitation._list_page_candidates(list_links_df, 5).count() <= 5 * len(edges)


@case
def match_counts_come_from_a_sample(spark):
    n_pages = 12 * SAMPLE_SIZE
    pages_df = create_pages_df(
        spark, [["il"] * (n % 2) + ["oth"] * (n % 3) for n in range(n_pages)]
    )
    batch = QueryBatch(create_local_table(spark, [("il oth",)], "query_text string"))
    estimate = estimate_match_counts(batch, build_index(pages_df)).first()
    assert estimate.rarest_df == n_pages / 2
    assert 0 < abs(estimate.approx_matches - n_pages / 3) <= 0.05 * estimate.rarest_df


@case
def frequent_terms_survive_a_full_sketch(spark):
    tokens = (
        WORDS[: 5 * sketches.MAX_TRACKED_TERMS]
        + ["il"] * 5000
        + ["oth"] * 130
        + ["wim"] * 95
    )
    random.Random(5).shuffle(tokens)
    term_counts = {
        row[0]: row[1]
        for row in rows_of(
            sketches.find_frequent_terms(create_pages_df(spark, [tokens]))
        )
    }
    assert term_counts == approx({"il": 5000, "oth": 130}, abs=0.0002 * len(tokens))


@pytest.mark.parametrize("check", CASES)
def test_hard_input(check, outcomes):
    outcomes[(check,)].result()


def test_local_moving_runs_enough_sweeps_for_sparse_communities(spark, monkeypatch):
    rng = random.Random(6)
    pairs = [(a, b) for a in range(240) for b in range(a)]
    edges = [
        (a, b) for a, b in pairs if rng.random() < (0.3 if a % 3 == b % 3 else 0.01)
    ]
    symmetric_edges = [(*edge, 1) for a, b in edges for edge in ((a, b), (b, a))]
    sweep_spy = Mock(wraps=communities._choices)
    monkeypatch.setattr(communities, "_choices", sweep_spy)
    edges_df = create_local_table(
        spark, symmetric_edges, "src bigint, dst bigint, weight bigint"
    )
    assignments_df, _ = communities._move_nodes(
        edges_df, len(symmetric_edges), len(symmetric_edges), level=0
    )
    largest_overlaps = Counter(
        (node % 3, community) for node, community in rows_of(assignments_df)
    ).most_common(3)
    assert sweep_spy.call_count > 6
    assert sum(n_nodes for _, n_nodes in largest_overlaps) >= 220
