"""Standard, warm-started and topic-sensitive PageRank."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    expr,
    format_string,
    inline,
    lit,
    struct,
    when,
)

from pagetrawl.operators.graph.links import LinkGraph, link_graph, with_degree
from pagetrawl.operators.graph.loop import GraphLoop, step_constant_sql
from pagetrawl.operators.grouping import top_k_per_group
from pagetrawl.sources.scratch import materialize

# The probability of following a link, and the convergence threshold on the L1 change in ranks.
DAMPING = 0.85
TOLERANCE = 0.001

TOPICS_PER_PASS = 16


class IterationStats(NamedTuple):
    """Metrics for one iteration of a rank vector; ``dangling_mass`` is measured before it."""

    delta: float
    dangling_mass: float
    total_mass: float
    max_rank: float


class RankVector(NamedTuple):
    """A rank vector's initial (``start``) and teleport (``jump``) distributions."""

    start: Column
    jump: Column


@dataclass(frozen=True)
class PageRankResult:
    """The final ``ranks(node, title, out_degree, rank)`` and per-iteration metrics."""

    ranks: DataFrame
    iterations: list[IterationStats]


def _run_power_iteration(
    graph: LinkGraph,
    nodes: DataFrame,
    vectors: Sequence[RankVector],
    damping: float,
    tolerance: float,
) -> tuple[DataFrame, list[list[IterationStats]]]:
    """Run power iteration on several vectors at once, in columns ``rank_0``, ``rank_1``...

    The vectors share each pass over the edges, and each is frozen once it has converged.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError(
            "PageRank needs a damping in [0, 1) and a positive tolerance to converge"
        )
    indices = range(len(vectors))
    history: list[list[IterationStats]] = [[] for _ in indices]
    dangling_aggs = {
        f"dangling_{i}": f"sum(if(out_degree = 0, rank_{i}, 0D))" for i in indices
    }
    initial_state = nodes.select(
        "node",
        *[vectors[i].jump.alias(f"jump_{i}") for i in indices],
        *[vectors[i].start.alias(f"rank_{i}") for i in indices],
    )
    with GraphLoop(nodes.sparkSession, graph.size) as loop:
        propagate = loop.route(graph.edges)
        state = loop.start(initial_state)
        state = with_degree(state, propagate(state), "node", "out_degree")
        state, prev_metrics = loop.settle(state, **dangling_aggs)
        active = list(indices) if graph.n_nodes else []
        while active:
            teleport_mass = {
                i: 1 - damping + damping * prev_metrics[f"dangling_{i}"] for i in active
            }
            progress_aggs = {
                f"progress_{i}": f"struct(sum(change_{i}), sum(rank_{i}), max(rank_{i}))"
                for i in active
            }
            updated = _update_ranks(state, propagate(state), teleport_mass, damping)
            state, metrics = loop.settle(updated, **dangling_aggs, **progress_aggs)
            for i in active:
                delta, total_mass, max_rank = metrics[f"progress_{i}"]
                history[i].append(
                    IterationStats(
                        delta, prev_metrics[f"dangling_{i}"], total_mass, max_rank
                    )
                )
            active = [i for i in active if history[i][-1].delta >= tolerance]
            prev_metrics = metrics
        ranks = loop.finish(
            state.select("node", "out_degree", *[f"rank_{i}" for i in indices])
        )
    return graph.titles().join(ranks, "node"), history


def _update_ranks(
    state: DataFrame,
    messages: DataFrame,
    teleport_mass: Mapping[int, float],
    damping: float,
) -> DataFrame:
    """Compute the next ``rank`` and its absolute ``change`` per vector in ``teleport_mass``."""
    inflow_aggs = [
        expr(f"sum(rank_{i} / out_degree) AS inflow_{i}") for i in teleport_mass
    ]
    inflow = messages.groupBy(col("dst").alias("node")).agg(*inflow_aggs)
    updates = {}
    for i, mass in teleport_mass.items():
        rank_sql = f"{damping!r}D * coalesce(inflow_{i}, 0D) + {step_constant_sql(mass)} * jump_{i}"
        updates |= {f"change_{i}": f"abs({rank_sql} - rank_{i})", f"rank_{i}": rank_sql}
    return state.join(inflow.hint("shuffle_hash"), "node", "left").selectExpr(
        *[name for name in state.columns if name not in updates],
        *[f"{sql} AS {name}" for name, sql in updates.items()],
    )


def pagerank(
    graph: LinkGraph,
    *,
    population: int | None = None,
    earlier: DataFrame | None = None,
    damping: float = DAMPING,
    tolerance: float = TOLERANCE,
) -> PageRankResult:
    """Compute PageRank, iterating until the L1 change in ranks is below ``tolerance``.

    Each node's initial rank and teleport probability are ``1 / population``. ``population``
    defaults to the page count, so ranks sum to less than 1 when pages share titles. Titles in
    ``earlier(title, rank)`` are warm-started from that rank instead.
    """
    uniform = lit(1 / (population or graph.n_pages or 1))
    nodes, start = graph.titles(), uniform
    if earlier is not None:
        nodes = nodes.join(earlier.select("title", "rank"), "title", "left")
        start = coalesce("rank", uniform)
    ranks, history = _run_power_iteration(
        graph, nodes, [RankVector(start, uniform)], damping, tolerance
    )
    return PageRankResult(ranks.withColumnRenamed("rank_0", "rank"), history[0])


def compute_title_ranks(pages: DataFrame) -> DataFrame:
    """Materialize ``(title, pagerank)`` for pages with ``doc_id``, ``title`` and ``links``."""
    return materialize(
        pagerank(link_graph(pages)).ranks.selectExpr("title", "rank AS pagerank")
    )


def page_ranks(pages: DataFrame) -> DataFrame:
    """Materialize ``(doc_id, pagerank)``; pages that share a title each get its full rank."""
    ranked = pages.select("doc_id", "title").join(
        pagerank(link_graph(pages)).ranks, "title"
    )
    return materialize(ranked.selectExpr("doc_id", "rank AS pagerank"))


def get_top_contributions(graph: LinkGraph, ranks: DataFrame, k: int = 10) -> DataFrame:
    """Return each title's top ``k`` in-edges by rank contribution, with its incoming total."""
    contribution = col("rank") / col("out_degree")
    sources = ranks.filter("out_degree > 0").select(
        col("node").alias("src"),
        col("title").alias("source"),
        contribution.alias("contribution"),
        format_string("%.8e", contribution).cast("double").alias("nine_digits"),
    )
    contributions = graph.edges.join(materialize(sources), "src")
    totals = contributions.groupBy("dst").agg(
        F.sum("contribution").alias("incoming_total")
    )
    return (
        top_k_per_group(
            contributions, ["dst"], [desc("nine_digits"), "source"], k, "source_no"
        )
        .join(totals, "dst")
        .join(graph.titles("dst", "target"), "dst")
        .select("target", "source_no", "source", "contribution", "incoming_total")
    )


def compute_topic_ranks(graph: LinkGraph, labels: DataFrame) -> DataFrame:
    """Compute one PageRank per topic in ``labels(topic, title)``, teleporting only to its titles."""
    seeds = labels.filter("topic IS NOT NULL").join(graph.titles(), "title")
    seeds = materialize(seeds.select("topic", "node").distinct())
    batch_ranks = [
        _rank_topics(graph, seeds, batch) for batch in _iter_topic_batches(seeds)
    ]
    empty_ranks = labels.limit(0).selectExpr("topic", "title", "0D AS topic_rank")
    return reduce(DataFrame.unionByName, batch_ranks, empty_ranks)


def _iter_topic_batches(seeds: DataFrame) -> Iterator[dict[str, int]]:
    """Yield seed node counts by topic, in batches of up to :data:`TOPICS_PER_PASS` topics."""
    seed_counts = remaining = seeds.groupBy("topic").count()
    while batch := dict(remaining.orderBy("topic").take(TOPICS_PER_PASS)):
        yield batch
        remaining = seed_counts.filter(col("topic") > max(batch))


def _rank_topics(
    graph: LinkGraph, seeds: DataFrame, seed_counts: dict[str, int]
) -> DataFrame:
    seed_weights = [
        F.sum(when(col("topic") == topic, 1 / n_seeds)).alias(f"share_{i}")
        for i, (topic, n_seeds) in enumerate(seed_counts.items())
    ]
    nodes = graph.nodes.join(seeds.groupBy("node").agg(*seed_weights), "node", "left")
    teleport_probs = [coalesce(f"share_{i}", lit(0.0)) for i in range(len(seed_counts))]
    vectors = [RankVector(prob, prob) for prob in teleport_probs]
    ranks, _ = _run_power_iteration(graph, nodes, vectors, DAMPING, TOLERANCE)
    topic_structs = [
        struct(lit(topic).alias("topic"), "title", col(f"rank_{i}").alias("topic_rank"))
        for i, topic in enumerate(seed_counts)
    ]
    return ranks.select(inline(array(*topic_structs)))
