"""Tests for task sizing when scoring pages that match any query term."""

from pagetrawl.operators import grouping
from pagetrawl.operators.index import build_index
from pagetrawl.operators.search.queries import QueryBatch
from pagetrawl.operators.search.variants import get_any_term_hits
from tests.costs import recorded_stages
from tests.test_hard_inputs import create_pages_df


def test_task_count_scales_with_query_page_pairs(spark, monkeypatch):
    monkeypatch.setattr(grouping, "MAX_PORTION_ROWS", 100)
    pages_df = create_pages_df(spark, [["il"]] * 100)
    batch = QueryBatch(spark.range(37).selectExpr("concat('il ', id) AS query_text"))
    index = build_index(pages_df)
    ranks_df = pages_df.selectExpr("doc_id", "0.01D AS pagerank")
    with recorded_stages(spark) as stages:
        assert get_any_term_hits(batch, index, ranks_df).count() == 370
    assert 37 in [stage.numTasks() for stage in stages]
