"""Tests for the shuffle cost of personalized PageRank."""

from pytest import approx

from pagetrawl.operators.graph.neighbourhoods import estimate_personalized_pagerank
from tests.comparison import rows_of
from tests.costs import recorded_stages, sum_shuffle_records
from tests.test_hard_inputs import create_graph


def test_converged_residuals_are_not_reshuffled_while_cycle_iterates(spark):
    list_page_edges = [(src, dst) for src in range(2, 102) for dst in range(102, 202)]
    graph = create_graph(spark, [(0, 1), (1, 0), *list_page_edges])
    with recorded_stages(spark) as stages:
        ranks = sorted(rows_of(estimate_personalized_pagerank(graph, max_error=0.25)))
    assert ranks == [("0", "1", approx(0.85 / 1.85)), ("1", "0", approx(0.85 / 1.85))]
    assert len(list_page_edges) < sum_shuffle_records(stages) < 6 * len(list_page_edges)
