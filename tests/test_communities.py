"""Tests for community detection on dense graphs, where the modularity gain per move is near zero."""

from collections import Counter
from itertools import permutations

from pagetrawl.operators.graph.communities import detect_communities
from tests.comparison import rows_of
from tests.test_hard_inputs import create_graph


def count_titles_by_size_and_share(spark, edges):
    communities_df = detect_communities(create_graph(spark, edges))
    return Counter(rows_of(communities_df.select("community_size", "internal_share")))


def test_dense_link_farms_are_not_split(spark):
    edges = [
        pair
        for n in range(3)
        for pair in permutations(range(300 * n, 300 * n + 300), 2)
    ]
    assert count_titles_by_size_and_share(spark, edges) == {(300, 1): 900}


def test_detects_sparse_communities_alongside_dense_link_farm(spark):
    ring_edges = [
        (n, n // 10 * 10 + (n + step) % 10) for n in range(400) for step in (1, 2)
    ]
    link_farm_edges = list(permutations(range(400, 900), 2))
    assert count_titles_by_size_and_share(spark, ring_edges + link_farm_edges) == {
        (10, 1): 400,
        (500, 1): 500,
    }
