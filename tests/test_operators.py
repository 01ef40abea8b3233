"""Tests for the physical plans and edge-case handling of individual operators."""

import random
import re
from itertools import chain
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id
from pytest import approx
from pagetrawl.operators.graph import cocitation, loop
from pagetrawl.operators.graph.connectivity import weakly_connected_components
from pagetrawl.operators.graph.links import store_graph
from pagetrawl.operators.graph.pagerank import pagerank
from pagetrawl.operators.graph.redirects import follow_redirects
from pagetrawl.operators.grouping import top_k_per_group
from pagetrawl.operators.history import get_postings_as_of
from pagetrawl.operators.index import build_index, build_unit_vectors
from pagetrawl.operators.search import variants
from pagetrawl.plans.index import index_page_history
from pagetrawl.sources import keyed, scratch
from tests.brute_force import links
from tests.brute_force.wiki import Graph
from tests.comparison import assert_same_rows, rows_of
from tests.tables import at


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def create_graph(spark, edges):
    nodes_df = spark.range(max(chain(*edges)) + 1)
    nodes_df = nodes_df.selectExpr("id AS node", "string(id) AS title", "1L AS n_pages")
    return store_graph(
        nodes_df, spark.createDataFrame(sorted(edges), "src bigint, dst bigint")
    )


def test_pagerank_iteration_shuffles_only_messages(spark, monkeypatch, capsys):
    plans, original_settle = [], loop.GraphLoop.settle

    def record_plan(self, values_df, **aggregates):
        plans.append(get_query_plan(values_df, capsys))
        return original_settle(self, values_df, **aggregates)

    monkeypatch.setattr(loop.GraphLoop, "settle", record_plan)
    pagerank(create_graph(spark, [(0, 1), (1, 2), (2, 3)]), tolerance=0.05)
    shuffle_keys = re.findall(
        r"hashpartitioning\((\w+)#.*ENSURE_REQUIREMENTS", plans[-1]
    )
    assert len(plans) > 3 and shuffle_keys == ["dst"]


def test_skewed_hub_edges_are_spread_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(loop, "MIN_SLICE_ROWS", 10)
    monkeypatch.setattr(loop, "MAX_PARTITION_ROWS", 400)
    edges_df = spark.range(6000).selectExpr("if(id % 3 = 0, 0, id) AS src", "id AS dst")
    with loop.GraphLoop(spark, 6000) as graph_loop:
        messages_df = graph_loop.route(edges_df)(
            graph_loop.start(spark.range(6000).toDF("node"))
        )
        partition_sizes = [
            size
            for _, size in messages_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 6000 and max(partition_sizes) < 1000


def test_top_k_applies_group_limit_before_shuffle(spark, capsys):
    df = spark.range(100).withColumn("key", col("id") % 2)
    assert "row_number(), 3, Partial" in get_query_plan(
        top_k_per_group(df, ["key"], ["id"], 3, "place"), capsys
    )


def test_lookup_uses_partition_pruning_and_predicate_pushdown(spark, tmp_path, capsys):
    keyed_df = keyed.write_keyed(
        spark.range(500), str(tmp_path), "id", 20 * keyed.MIN_SHARD_BYTES
    )
    result_df = keyed.KeySet(spark.range(7, 8), "id").rows_of(keyed_df)
    plan = get_query_plan(result_df, capsys)
    assert len(list(tmp_path.glob("shard=*"))) == 16
    assert "PartitionFilters: [shard" in plan and "EqualTo(id,7)" in plan
    assert rows_of(result_df) == [(7,)]


@pytest.mark.parametrize("n_keys", [65, 500, keyed.MAX_LITERAL_KEYS + 1])
def test_lookup_prunes_shards_for_any_key_count(spark, tmp_path, n_keys):
    keyed_df = keyed.write_keyed(
        spark.range(20_000), str(tmp_path), "id", 20 * keyed.MIN_SHARD_BYTES
    )
    key_set = keyed.KeySet(keyed_df.filter("shard = 'x7'").limit(n_keys), "id")
    for other_shard_file in tmp_path.glob("shard=x[!7]/*.parquet"):
        other_shard_file.write_text("made unreadable by the test")
    assert sorted(rows_of(key_set.rows_of(keyed_df))) == sorted(rows_of(key_set.keys))


@pytest.mark.parametrize("list_page_links", [1, 8])
def test_cocitation_is_exact_with_list_pages(spark, monkeypatch, list_page_links):
    monkeypatch.setattr(cocitation, "TILE_ROWS", 20)
    monkeypatch.setattr(cocitation, "MAX_CARRIED_LISTS", 7)
    rng = random.Random(3)
    edges = {
        (src, dst)
        for src in range(20)
        for dst in rng.sample(range(60), 2 + src * src // 7)
    }
    graph = Graph(map(str, range(60)), [(str(src), str(dst)) for src, dst in edges])
    result_df = cocitation.top_cocited_titles(
        create_graph(spark, edges), list_page_links=list_page_links
    )
    assert_same_rows(
        rows_of(result_df), links.cocited_pages(SimpleNamespace(graph=graph))
    )


def test_long_path_is_one_component(spark):
    components_df = weakly_connected_components(
        create_graph(spark, [(node, node + 1) for node in range(999)])
    )
    assert rows_of(components_df.drop("title").distinct()) == [("0", 1000)]


def test_long_redirect_chain_is_fully_resolved(spark):
    pages_df = spark.range(301).selectExpr(
        "id AS doc_id",
        "string(id) AS title",
        "if(id < 300, string(id + 1), NULL) AS next_title",
    )
    resolved_df = follow_redirects(pages_df).select("status", "final_title", "hops")
    assert sorted(rows_of(resolved_df)) == [
        ("resolved", "300", hops) for hops in range(1, 301)
    ]


def test_versioned_index_returns_snapshots_before_and_after_edits(spark, awkward):
    history_df = index_page_history(spark, awkward.data_dir)
    for minute, wiki in ((0, awkward), (9, awkward.edited)):
        expected = [
            (term, doc_id, len(offsets))
            for term, doc_id, _, _, offsets in wiki.postings()
        ]
        assert_same_rows(
            rows_of(get_postings_as_of(history_df, lit(at(minute)))), expected
        )


def test_query_page_pairs_are_not_shuffled(spark, capsys):
    postings_df = spark.range(100).selectExpr("'il' AS term", "id AS doc_id")
    terms_df = spark.range(5).selectExpr("'il' AS term", "id AS query_key")
    (grouped_pairs,) = variants._group_by_query_and_page(postings_df, terms_df)
    assert re.findall(
        r"hashpartitioning\((\w+)", get_query_plan(grouped_pairs.count(), capsys)
    ) == ["doc_id"]


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = scratch.materialize(spark.range(1))
    with scratch.scratch_scope(spark):
        scoped_df = scratch.materialize(spark.range(1))
    outer_path, scoped_path = (
        Path(urlparse(df.inputFiles()[0]).path) for df in (outer_df, scoped_df)
    )
    assert outer_path.exists() and not scoped_path.exists()


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(
            SimpleNamespace(sparkContext=spark_context, conf={})
        )
