"""Tests for partition sizes when building the versioned index."""

from pyspark.sql.functions import spark_partition_id

from pagetrawl.operators import grouping
from pagetrawl.operators.history import build_term_history
from pagetrawl.sources.tables import create_local_table
from tests.test_hard_inputs import WORDS, create_pages_df


def test_postings_from_large_input_split_are_repartitioned(spark, monkeypatch):
    monkeypatch.setattr(grouping, "MAX_PORTION_ROWS", 2000)
    pages_df = create_pages_df(spark, [WORDS[:50]] * 400).coalesce(1)
    schema = "edit_id bigint, doc_id bigint, edited_at timestamp, body string"
    edits_df = create_local_table(spark, [], schema)
    counts_df = (
        build_term_history(pages_df, edits_df)
        .groupBy(spark_partition_id().alias("task"))
        .count()
    )
    partition_sizes = [size for _, size in counts_df.collect()]
    assert sum(partition_sizes) == 20_000 and max(partition_sizes) < 5000
