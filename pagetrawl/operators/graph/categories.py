"""Category hierarchy, transitive membership and per-category aggregates."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    explode,
    isnull,
    sort_array,
)

from pagetrawl.functions.links import CATEGORY_PREFIX
from pagetrawl.operators.graph.connectivity import (
    with_endpoint_labels,
    compute_scc_labels,
)
from pagetrawl.operators.graph.links import LinkGraph, link_occurrences
from pagetrawl.sources.scratch import materialize, materialize_with_metrics


@dataclass(frozen=True)
class CategoryTree:
    """A graph's category hierarchy. Despite the name, it allows multiple parents and cycles.

    Categories in a strongly connected component have the same members and form one *group*.
    ``categories(category, title, group)`` and ``filed(article, category)`` hold node ids.
    ``within(group, ancestor)`` is the reflexive transitive closure over groups, so its size is
    quadratic only for deep acyclic hierarchies.
    """

    categories: DataFrame
    filed: DataFrame
    within: DataFrame


def page_categories(pages: DataFrame) -> DataFrame:
    """Return distinct direct ``(doc_id, category)`` links, whether or not the category exists."""
    links = link_occurrences(pages, "doc_id").filter(
        col("target").startswith(CATEGORY_PREFIX)
    )
    return links.selectExpr("doc_id", "target AS category").distinct()


def category_tree(graph: LinkGraph) -> CategoryTree:
    """Compute the transitive closure of category edges, excluding articles from the iteration."""
    categories = graph.titles("category").filter(
        col("title").startswith(CATEGORY_PREFIX)
    )
    category_links = graph.edges.join(
        categories.selectExpr("category AS dst"), "dst", "left_semi"
    )
    subcategory_flags = categories.selectExpr("category AS src", "true AS nested")
    memberships = materialize(category_links.join(subcategory_flags, "src", "left"))
    subcategory_edges = memberships.filter("nested").select("src", "dst")
    labels = compute_scc_labels(
        categories.selectExpr("category AS node"), subcategory_edges
    )
    group_ids = labels.groupBy("label").agg(F.min("node").alias("group"))
    groups = materialize(
        labels.join(materialize(group_ids), "label").select("node", "group")
    )
    group_edges = with_endpoint_labels(subcategory_edges, groups).filter(
        "src_label != dst_label"
    )
    parents = materialize(
        group_edges.selectExpr("src_label AS ancestor", "dst_label").distinct()
    )

    closure = frontier = groups.filter("node = group").selectExpr(
        "group", "group AS ancestor"
    )
    while True:
        ancestors = frontier.join(parents, "ancestor").selectExpr(
            "group", "dst_label AS ancestor"
        )
        new_pairs = ancestors.distinct().join(
            closure, ["group", "ancestor"], "left_anti"
        )
        frontier, metrics = materialize_with_metrics(new_pairs, n="count(*)")
        if not metrics["n"]:
            break
        closure = closure.unionByName(frontier)
    article_links = memberships.filter("nested IS NULL").selectExpr(
        "src AS article", "dst AS category"
    )
    grouped = categories.join(groups.toDF("category", "group"), "category")
    return CategoryTree(materialize(grouped), article_links, materialize(closure))


def category_totals(tree: CategoryTree, ranks: DataFrame) -> DataFrame:
    """Count each category's direct articles, and roll up its articles, subcategories and rank.

    Members that belong to the same set of groups are pre-aggregated into one row before the join
    with their ancestors.
    """
    articles = (
        tree.filed.join(tree.categories, "category")
        .groupBy(col("article").alias("node"))
        .agg(sort_array(collect_set("group")).alias("groups"))
        .join(ranks.select("node", "rank"), "node")
    )
    categories = tree.categories.selectExpr(
        "category AS node", "array(group) AS groups"
    )
    metric_cols = ["n_articles", "n_categories", "rank_sum"]
    partial_totals = (
        articles.unionByName(categories, allowMissingColumns=True)
        .groupBy("groups")
        .agg(F.min("node"), count("rank"), count_if(isnull("rank")), F.sum("rank"))
        .toDF("groups", "filing", *metric_cols)
    )
    totals = (
        materialize(partial_totals)
        .withColumn("group", explode("groups"))
        .join(tree.within, "group")
        .select("ancestor", "filing", *metric_cols)
        .distinct()
        .groupBy("ancestor")
        .sum(*metric_cols)
        .toDF("group", *metric_cols)
    )
    return (
        tree.categories.join(materialize(totals), "group")
        .join(tree.filed.groupBy("category").count(), "category", "left")
        .selectExpr(
            "title AS category",
            "coalesce(count, 0) AS n_direct",
            "n_articles",
            "n_categories - 1 AS n_subcategories",
            "coalesce(rank_sum, 0D) AS rank_sum",
        )
    )
