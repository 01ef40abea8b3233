"""Link extraction, link graph construction and related reports.

All functions take stored pages with ``doc_id``, ``title`` and ``links``.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    nullif,
    posexplode,
    sort_array,
)

from pagetrawl.functions.links import (
    link_label,
    link_target,
    normalize_title,
    names_target,
)
from pagetrawl.functions.text import extract_terms
from pagetrawl.sources.scratch import materialize, materialize_with_metrics


@dataclass(frozen=True)
class LinkGraph:
    """Materialized ``nodes(node, title, n_pages)`` and distinct ``edges(src, dst)`` between them.

    Each node is a title. Its ID is the smallest ``doc_id`` with that title, which gives a compact,
    collision-free key.
    """

    nodes: DataFrame
    edges: DataFrame
    n_nodes: int
    n_edges: int
    n_pages: int

    @property
    def size(self) -> int:
        """The number of rows processed in one pass over the graph."""
        return self.n_nodes + self.n_edges

    def titles(self, node_col: str = "node", title_col: str = "title") -> DataFrame:
        """Return node IDs and their titles under the given column names."""
        return self.nodes.select(
            col("node").alias(node_col), col("title").alias(title_col)
        )


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Swap ``src`` and ``dst``, keeping all other columns."""
    other_cols = [name for name in edges.columns if name not in ("src", "dst")]
    return edges.select(col("dst").alias("src"), col("src").alias("dst"), *other_cols)


def with_degree(
    nodes: DataFrame, edges: DataFrame, endpoint_col: str, output_col: str
) -> DataFrame:
    """Add each ``node``'s degree, counting edges by ``endpoint_col`` (``src`` or ``dst``)."""
    degrees = edges.groupBy(col(endpoint_col).alias("node")).agg(
        count("*").alias(output_col)
    )
    return nodes.join(degrees, "node", "left").fillna(0, [output_col])


def link_occurrences(pages: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per link with a non-empty ``target``, along with its page's ``keep_cols``."""
    links = pages.select(*keep_cols, explode("links").alias("link"))
    # The target is never null. Marking it non-nullable stops joins recomputing it for a null check.
    target = coalesce(link_target("link"), lit(""))
    return links.filter(names_target("link")).withColumn("target", target)


def title_links(pages: DataFrame, *keep_cols: str) -> DataFrame:
    """Return :func:`link_occurrences` with the linking page's title as ``source``."""
    return link_occurrences(
        pages.withColumnRenamed("title", "source"), "source", *keep_cols
    )


def distinct_titles(pages: DataFrame, output_col: str = "title") -> DataFrame:
    """Materialize the distinct titles as column ``output_col``."""
    return materialize(pages.select(col("title").alias(output_col)).distinct())


def store_graph(nodes: DataFrame, edges: DataFrame) -> LinkGraph:
    """Materialize nodes and edges as a graph, deduplicating the edges."""
    nodes, metrics = _materialize_nodes(nodes)
    return _assemble_graph(nodes, metrics, edges)


def link_graph(pages: DataFrame) -> LinkGraph:
    """Build the graph of links whose target is an existing title, including self-links."""
    titles = pages.groupBy("title").agg(
        F.min("doc_id").alias("node"), count("*").alias("n_pages")
    )
    nodes, metrics = _materialize_nodes(titles)
    sources = pages.join(nodes.selectExpr("title", "node AS src"), "title")
    targets = nodes.selectExpr("title AS target", "node AS dst")
    return _assemble_graph(
        nodes, metrics, link_occurrences(sources, "src").join(targets, "target")
    )


def _materialize_nodes(nodes: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    return materialize_with_metrics(
        nodes, n_nodes="count(*)", n_pages="coalesce(sum(n_pages), 0)"
    )


def _assemble_graph(
    nodes: DataFrame, node_metrics: dict[str, int], edges: DataFrame
) -> LinkGraph:
    distinct_edges = edges.select("src", "dst").distinct()
    edges, edge_metrics = materialize_with_metrics(distinct_edges, n_edges="count(*)")
    return LinkGraph(nodes, edges, **node_metrics, **edge_metrics)


def adjacency_lists(pages: DataFrame) -> DataFrame:
    """Return each title with its page count and the sorted, existing titles it links to."""
    nodes = materialize(pages.groupBy("title").agg(count("*").alias("n_pages")))
    links = link_occurrences(pages, "title").select("title", "target").distinct()
    target_lists = (
        links.join(nodes.selectExpr("title AS target"), "target", "left_semi")
        .groupBy("title")
        .agg(sort_array(collect_list("target")).alias("targets"))
    )
    targets = coalesce("targets", array())
    return nodes.join(target_lists, "title", "left").select(
        "title",
        "n_pages",
        F.size(targets).cast("bigint").alias("out_degree"),
        targets.alias("targets"),
    )


def _with_resolved(links: DataFrame, titles: DataFrame) -> DataFrame:
    existing_targets = titles.selectExpr("title AS target", "true AS resolved")
    return links.join(existing_targets, "target", "left").fillna(False, ["resolved"])


def numbered_links(pages: DataFrame) -> DataFrame:
    """Number each page's links in text order, with their label and whether the target exists."""
    links = pages.select("doc_id", posexplode(F.filter("links", names_target))).select(
        "doc_id",
        (col("pos") + 1).alias("link_no"),
        link_target("col").alias("target"),
        link_label("col").alias("label"),
    )
    return _with_resolved(links, distinct_titles(pages)).select(
        *links.columns, "resolved"
    )


def title_records(pages: DataFrame) -> DataFrame:
    """Return one record per page and per link, keyed by page title or link target."""
    page_records = pages.selectExpr(
        "title AS target", "title AS source", "'page' AS kind"
    )
    return page_records.unionByName(
        title_links(pages).selectExpr("target", "source", "'link' AS kind")
    )


def link_profile(pages: DataFrame) -> DataFrame:
    """Return each title's degrees, broken link count, and dangling and orphan flags."""
    titles = distinct_titles(pages)
    links = _with_resolved(
        title_links(pages).select("source", "target").distinct(), titles
    )
    endpoints = links.selectExpr(
        "stack(2, source, 'out', target, 'in') AS (title, side)",
        "resolved",
        "source != target AS crossing",
    ).filter("side = 'out' OR resolved")
    out_degree = expr("count_if(side = 'out' AND resolved)")
    return (
        endpoints.unionByName(titles, allowMissingColumns=True)
        .groupBy("title")
        .agg(
            out_degree.alias("out_degree"),
            expr("count_if(side = 'in') AS in_degree"),
            expr("count_if(NOT resolved) AS n_broken"),
            (out_degree == 0).alias("dangling"),
            expr("count_if(side = 'in' AND crossing) = 0 AS orphan"),
        )
    )


def missing_targets(pages: DataFrame) -> DataFrame:
    """Return targets with no page, their link and source counts, and the likely intended title."""
    titles = distinct_titles(pages)
    unmatched_targets = (
        title_links(pages)
        .groupBy("target")
        .agg(count("*").alias("n_links"), count_distinct("source").alias("n_sources"))
        .join(titles.selectExpr("title AS target"), "target", "left_anti")
    )
    title_lookup = (
        titles.filter("title != ''")
        .groupBy(normalize_title("title").alias("loose"))
        .agg(F.min("title").alias("likely_title"))
    )
    normalized_targets = unmatched_targets.withColumn(
        "loose", normalize_title("target")
    )
    return normalized_targets.join(title_lookup, "loose", "left").drop("loose")


def count_anchor_terms(pages: DataFrame) -> DataFrame:
    """Count occurrences and distinct sources per title and anchor term, excluding self-links."""
    anchor_text = coalesce(nullif(link_label("link"), lit("")), "target")
    return (
        title_links(pages)
        .filter("source != target")
        .select(
            col("target").alias("title"), "source", explode(extract_terms(anchor_text))
        )
        .groupBy("title", col("col").alias("term"))
        .agg(
            count("*").alias("occurrences"), count_distinct("source").alias("n_sources")
        )
        .join(distinct_titles(pages), "title", "left_semi")
    )


def build_anchor_index(pages: DataFrame) -> DataFrame:
    """Return :func:`count_anchor_terms` with ``anchor_tf``, the relative term frequency per title."""
    anchors = materialize(count_anchor_terms(pages))
    token_totals = materialize(
        anchors.groupBy("title").agg(F.sum("occurrences").alias("n_tokens"))
    )
    return anchors.join(token_totals, "title").selectExpr(
        *anchors.columns, "occurrences / n_tokens AS anchor_tf"
    )


def count_backlinks(pages: DataFrame, sign: int = 1) -> DataFrame:
    """Count linking pages and links per target (existing or not), multiplied by ``sign``."""
    return (
        link_occurrences(pages, "doc_id")
        .groupBy("target")
        .agg(
            (count_distinct("doc_id") * sign).alias("n_pages"),
            (count("*") * sign).alias("n_links"),
        )
    )


def compute_edge_changes(pages: DataFrame, latest_edits: DataFrame) -> DataFrame:
    """Return the edges added or removed by each page's latest edit, with the cause of the change.

    The old and new graphs are computed in one pass over the links: every record is flagged with
    the graphs it belongs to, and an unedited page belongs to both.
    """
    replaced = latest_edits.selectExpr("doc_id", "false AS in_new")
    old_records = pages.join(replaced, "doc_id", "left").selectExpr(
        "title", "links", "true AS in_old", "coalesce(in_new, true) AS in_new"
    )
    new_records = latest_edits.filter("NOT deleted").selectExpr(
        "title", "links", "false AS in_old", "true AS in_new"
    )
    records = old_records.unionByName(new_records)
    membership = [F.max("in_old").alias("in_old"), F.max("in_new").alias("in_new")]
    nodes = materialize(records.groupBy("title").agg(*membership))
    return (
        title_links(records, "in_old", "in_new")
        .groupBy("source", "target")
        .agg(*membership)
        .join(nodes.toDF("target", "target_in_old", "target_in_new"), "target")
        .withColumn("added", expr("in_new AND target_in_new"))
        .filter("added != (in_old AND target_in_old)")
        .join(nodes.toDF("source", "source_in_old", "source_in_new"), "source")
        .selectExpr(
            "source",
            "target",
            "if(added, 'added', 'removed') AS change",
            """CASE WHEN source_in_old != source_in_new THEN 'source'
                    WHEN target_in_old != target_in_new THEN 'target'
                    ELSE 'link' END AS cause""",
        )
    )
