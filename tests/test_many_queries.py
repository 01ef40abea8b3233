"""Tests for matching query batches that are too large to broadcast."""

from pagetrawl.operators.index import build_index
from pagetrawl.operators.search import matching
from pagetrawl.operators.search.queries import QueryBatch
from pagetrawl.sources.tables import create_local_table
from tests.comparison import rows_of
from tests.costs import recorded_stages, sum_shuffle_records
from tests.test_hard_inputs import WORDS, create_pages_df


def test_candidates_of_broad_queries_are_not_shuffled(spark, monkeypatch):
    monkeypatch.setattr(matching, "MAX_BROADCAST_LOOKUPS", 100)
    monkeypatch.setattr(matching, "MAX_BROADCAST_QUERY_TERMS", 10)
    index = build_index(create_pages_df(spark, [["il", word] for word in WORDS[:500]]))
    query_texts = ["il " * n for n in range(1, 41)] + [
        f"il {word}" for word in WORDS[:30]
    ]
    batch = QueryBatch(create_local_table(spark, zip(query_texts), "query_text string"))
    with recorded_stages(spark) as stages:
        matches = rows_of(matching.Matcher(batch.terms(), index).matches())
    assert len(set(matches)) == len(matches) == 40 * 500 + 30
    assert 0 < sum_shuffle_records(stages) < 5000
