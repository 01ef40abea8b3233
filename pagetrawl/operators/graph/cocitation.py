"""Find related titles by co-citation, i.e. by the source pages that link to both.

The result is exact. Pairs are generated directly for short pages. For list pages, links are
compared within tasks, in bounded-size tiles that each emit only the top candidates per title.
Titles on the same lists are interchangeable, so most lists need few tiles. In the worst case, with
arbitrarily overlapping lists, a list of ``n`` links takes ``(n / TILE_ROWS) ** 2`` tiles.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from pagetrawl.functions.arrays import inner_products
from pagetrawl.operators.graph.links import LinkGraph, with_degree
from pagetrawl.operators.grouping import top_k_per_group
from pagetrawl.sources.scratch import materialize, materialize_with_metrics

# A source with more links than this is a list page.
LIST_PAGE_LINKS = 256
TILE_ROWS = 1024
# Maximum number of list IDs per title passed to a tile. Titles with more are paired directly.
MAX_CARRIED_LISTS = 256


def top_cocited_titles(
    graph: LinkGraph, k: int = 5, list_page_links: int = LIST_PAGE_LINKS
) -> DataFrame:
    """Return each title's ``k`` most similar titles among those sharing at least two sources.

    ``similarity`` is the Jaccard index of the two sets of sources, excluding self-links.
    """
    edges = graph.edges.filter("src != dst")
    targets = with_degree(graph.titles(), edges, "dst", "in_degree").filter(
        "in_degree >= 2"
    )
    targets = materialize(targets.selectExpr("node AS dst", "title", "in_degree"))
    citations = edges.join(targets.drop("title"), "dst")
    sources = citations.groupBy("src").agg(count("*").alias("n_links"))
    sources, metrics = materialize_with_metrics(
        sources, longest="coalesce(max(n_links), 0)"
    )
    citations = citations.join(sources, "src").withColumn(
        "end", struct("in_degree", "dst")
    )

    pair_counts = _count_short_page_cocitations(
        citations.filter(col("n_links") <= list_page_links)
    )
    if metrics["longest"] > list_page_links:
        list_citations = materialize(citations.filter(col("n_links") > list_page_links))
        candidates = _list_page_candidates(
            list_citations.join(targets.drop("in_degree"), "dst"), k
        )
        pair_counts = _add_list_page_cocitations(
            _sum_shared_counts(pair_counts.unionByName(candidates)), list_citations
        )

    symmetric_pairs = pair_counts.filter("n_shared >= 2").selectExpr(
        "stack(2, rarer, commoner, commoner, rarer) AS (node, related)", "n_shared"
    )
    scored = (
        symmetric_pairs.join(targets.toDF("node", "title", "own_degree"), "node")
        .join(targets.toDF("related", "related_title", "other_degree"), "related")
        .withColumn(
            "similarity", expr("n_shared / (own_degree + other_degree - n_shared)")
        )
    )
    top_k = top_k_per_group(
        scored, ["title"], [desc("similarity"), "related_title"], k, "related_no"
    )
    return top_k.select(
        "title", "related_no", "related_title", "n_shared", "similarity"
    )


def _sum_shared_counts(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("rarer", "commoner").agg(F.sum("n_shared").alias("n_shared"))


def _count_short_page_cocitations(citations: DataFrame) -> DataFrame:
    """Count co-cited pairs from sources of bounded out-degree, in time linear in the edge count.

    Sources with identical links are grouped so their pairs are generated only once.
    """
    return _sum_shared_counts(
        citations.groupBy("src")
        .agg(sort_array(collect_list("end"))["dst"].alias("ends"))
        .groupBy("ends")
        .agg(count("*").alias("n_shared"))
        .selectExpr("*", "posexplode(ends) AS (position, rarer)")
        .selectExpr("*", "explode(slice(ends, position + 2, size(ends))) AS commoner")
    )


def _list_page_candidates(list_citations: DataFrame, k: int) -> DataFrame:
    """Return candidate pairs that could rank in a top ``k`` through shared list pages alone.

    Each pair is generated from the shortest list it shares. Both titles must also be on a longer
    list, so each title's longest list is skipped. Titles on the same longer lists have the same
    overlap with any other title, so only the ``k + 1`` with the lowest in-degree (the leaders)
    can qualify.
    """
    by_length = Window.partitionBy("dst").orderBy(desc("n_links"), "src")
    longer_lists_window = by_length.rowsBetween(Window.unboundedPreceding, -1)
    hash_parts = [
        bit_xor(xxhash64(lit(seed), "src")).over(longer_lists_window)
        for seed in range(2)
    ]
    fits_in_tile = col("n_longer") <= MAX_CARRIED_LISTS
    longer_lists = when(
        fits_in_tile,
        collect_list(when(fits_in_tile, col("src"))).over(longer_lists_window),
    )
    members = materialize(
        list_citations.withColumn("n_longer", row_number().over(by_length) - 1)
        .withColumns({"longer_hash": array(*hash_parts), "longer": longer_lists})
        .filter("n_longer > 0")
    )
    leaders = top_k_per_group(
        members, ["src", "longer_hash"], ["in_degree", "title"], k + 1, "place"
    )
    leaders = materialize(leaders.drop("place"))
    leader_cols = ["src", col("end").alias("leader")]
    pairs = (
        _top_k_per_tile(members.filter(fits_in_tile), leaders.filter(fits_in_tile), k)
        .union(
            members.filter(~fits_in_tile)
            .join(leaders.select(leader_cols), "src")
            .select("end", "leader")
        )
        .union(
            members.join(
                leaders.filter(~fits_in_tile).select(leader_cols), "src"
            ).select("end", "leader")
        )
    )
    return pairs.filter("end != leader").selectExpr(
        "least(end, leader).dst AS rarer",
        "greatest(end, leader).dst AS commoner",
        "0L AS n_shared",
    )


def _top_k_per_tile(members: DataFrame, leaders: DataFrame, k: int) -> DataFrame:
    """Return each list member's ``k`` most similar leaders per tile, based on shared lists."""

    def score_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("is_leader", "ascending"), ("title", "ascending")])
        n_members = len(tile) - pc.sum(tile["is_leader"]).as_py()
        node_ids = tile["dst"].to_numpy()
        degrees = tile["in_degree"].to_numpy()
        list_ids = pc.list_flatten(tile["longer"]).to_numpy()
        n_shared = (
            1
            + inner_products(
                tile["n_longer"].to_numpy(), list_ids, np.ones(len(list_ids))
            )[:n_members, n_members:]
        )
        similarity = n_shared / (
            degrees[:n_members, None] + degrees[n_members:] - n_shared
        )
        similarity[
            (n_shared < 2) | (node_ids[:n_members, None] == node_ids[n_members:])
        ] = 0
        top_indices = np.argsort(-similarity, kind="stable")[:, :k]
        row_indices, ranks = np.nonzero(np.take_along_axis(similarity, top_indices, 1))
        endpoints = pa.StructArray.from_arrays(
            [degrees, node_ids], ["in_degree", "dst"]
        )
        return pa.table(
            {
                "end": endpoints.take(row_indices),
                "leader": endpoints.take(n_members + top_indices[row_indices, ranks]),
            }
        )

    rows = members.withColumn("is_leader", lit(False))
    rows = rows.unionByName(leaders.withColumn("is_leader", lit(True)))
    is_leader = col("is_leader")
    dst_hash = xxhash64("dst")
    axes = {"row": ~is_leader, "column": is_leader}
    block_counts = [ceil(count_if(on_axis) / TILE_ROWS) for on_axis in axes.values()]
    grid_sizes = (
        rows.groupBy("src").agg(*block_counts).toDF("src", "n_rows", "n_columns")
    )
    rows = rows.join(materialize(grid_sizes), "src")
    for axis, on_axis in axes.items():
        all_blocks = sequence(lit(0), col(f"n_{axis}s") - 1)
        blocks = when(on_axis, array(pmod(dst_hash, f"n_{axis}s"))).otherwise(
            all_blocks
        )
        rows = rows.withColumn(axis, explode(blocks))
    endpoint_type = "struct<in_degree: bigint, dst: bigint>"
    return rows.groupBy("src", *axes).applyInArrow(
        score_tile, f"end {endpoint_type}, leader {endpoint_type}"
    )


def _add_list_page_cocitations(
    pairs: DataFrame, list_citations: DataFrame
) -> DataFrame:
    """Add shared list pages to each pair's count, joining on the lower in-degree title first."""
    pairs = materialize(pairs)
    shared_lists = pairs.join(
        list_citations.selectExpr("dst AS rarer", "src"), "rarer"
    ).join(
        list_citations.selectExpr("dst AS commoner", "src"),
        ["commoner", "src"],
        "left_semi",
    )
    return _sum_shared_counts(
        pairs.unionByName(
            shared_lists.selectExpr("rarer", "commoner", "1L AS n_shared")
        )
    )
