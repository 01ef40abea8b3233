"""Tests for block compression of long posting lists."""

from pagetrawl.operators import blocks
from tests.comparison import rows_of
from tests.costs import recorded_stages, sum_shuffle_records


def test_postings_are_shuffled_once_and_blocks_can_span_runs(spark, monkeypatch):
    postings_df = spark.range(5000).selectExpr(
        "if(id % 100 = 0, 'oth', 'il') AS term",
        "id * id AS doc_id",
        "1 / (id + 1) AS tf",
        "array(id, id + 200) AS offsets",
    )
    with recorded_stages(spark) as stages:
        baseline_blocks = sorted(rows_of(blocks.compress_postings(postings_df)))
    assert len(baseline_blocks) == 40 and 5000 <= sum_shuffle_records(stages) < 6000
    monkeypatch.setattr(blocks, "RUN_POSTINGS", 90)
    assert sorted(rows_of(blocks.compress_postings(postings_df))) == baseline_blocks
