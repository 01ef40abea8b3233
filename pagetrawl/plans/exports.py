"""Plans that load, decode, merge, audit and search the exports of earlier runs."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from pagetrawl.jobs import serving
from pagetrawl.jobs.search import search_tables
from pagetrawl.operators.audit import audit_exports
from pagetrawl.operators.exports import LAYOUTS, ServingTables, serving_rows
from pagetrawl.sources.scratch import materialize, new_scratch_path
from pagetrawl.sources.tables import read_table


def _load_exports(spark: SparkSession, data_dir: str) -> ServingTables:
    lines = read_table(spark, data_dir, "export_lines")
    return serving.load_lines(lines, new_scratch_path(spark, "tables"))


def load_serving_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the exported lines, load the four keyed tables and return all their rows.

    Valid lines are deduplicated by key, keeping the last. Invalid lines are quarantined with a
    reason.
    """
    tables = _load_exports(spark, data_dir)
    table_dfs = [
        getattr(tables, name).selectExpr(
            f"'{name}' AS table_name",
            "export_id",
            "row_key",
            f"string({layout.text or 'NULL'}) AS text_value",
            f"double({layout.number or 'NULL'}) AS number_value",
        )
        for name, layout in LAYOUTS.items()
    ]
    return reduce(DataFrame.unionByName, table_dfs)


def decode_postings(
    spark: SparkSession, data_dir: str, keep_path: str | None = None
) -> DataFrame:
    """Decode the exports' packed posting lists into typed rows."""
    lines = read_table(spark, data_dir, "export_lines")
    index_rows = materialize(serving_rows(lines, LAYOUTS["invertedindex"]))
    return serving.decode_index(index_rows, keep_path or new_scratch_path(spark))


def merge_index_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all exports into one index, with new IDs and IDF over the combined corpus."""
    return serving.merge_exports(
        _load_exports(spark, data_dir), new_scratch_path(spark, "merged")
    )


def audit_index_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report inconsistencies between each export's index, documents, titles and ranks.

    Run it before serving an export. It finds documents without a title or rank, postings without a
    document or with incorrect offsets, and terms without postings or with an incorrect IDF.
    """
    return audit_exports(_load_exports(spark, data_dir))


def search_serving_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the saved queries across all exports, using only the serving tables."""
    hits = search_tables(
        _load_exports(spark, data_dir), read_table(spark, data_dir, "search_queries")
    )
    return hits.select(
        "query_id",
        "hit_no",
        "export_id",
        "doc_id",
        "title",
        "score",
        "cosine",
        "snippets",
    )
