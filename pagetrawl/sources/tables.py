"""Schemas and readers for the input tables and for dumps in Parquet or text format."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pagetrawl.session import limit_arrow_batch_size, enable_skew_join_optimization
from pagetrawl.sources.files import read_lines, repartition_small_input

SCHEMAS = {
    "wiki_dump": "doc_id bigint, dump_file string, page_xml string",
    "page_edits": (
        "edit_id bigint, doc_id bigint, edit_kind string, edited_at timestamp, "
        "logged_at timestamp, page_xml string"
    ),
    "documents": "doc_id bigint, text string",
    "doc_lines": "line_no bigint, line string",
    "export_lines": "line_no bigint, export_id bigint, folder string, line string",
    "search_queries": "query_id bigint, query_text string",
    "search_log": (
        "search_id bigint, searcher_id bigint, searched_at timestamp, logged_at timestamp, "
        "query_text string"
    ),
    "result_visits": (
        "visit_id bigint, search_id bigint, doc_id bigint, hit_no int, visited_at timestamp, "
        "logged_at timestamp, dwell_seconds int"
    ),
    "relevance_labels": "label_id bigint, query_text string, doc_id bigint, grade int, fold string",
    "page_topics": "doc_id bigint, topic string, fold string",
}

# Evenly distributed repartition keys for tables whose rows are expensive to process.
_REPARTITION_KEYS = {
    "wiki_dump": "doc_id",
    "page_edits": "edit_id",
    "documents": "doc_id",
    "doc_lines": "line_no",
    "export_lines": "line_no",
}


def create_local_table(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small local relation via Arrow. A list-based DataFrame would need Python tasks."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named input table under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a Parquet file or directory with the schema of the named input table."""
    enable_skew_join_optimization(spark)
    limit_arrow_batch_size(spark)
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    return (
        repartition_small_input(df, _REPARTITION_KEYS[name])
        if name in _REPARTITION_KEYS
        else df
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named input table from ``data_dir``."""
    return read_parquet(spark, table_path(data_dir, name), name)


def read_dump(spark: SparkSession, path: str) -> DataFrame:
    """Read page records from a ``*.parquet`` table with IDs or line-delimited text without IDs."""
    if path.rstrip("/").endswith(".parquet"):
        return read_parquet(spark, path, "wiki_dump")
    limit_arrow_batch_size(spark)
    return read_lines(spark, path).withColumnRenamed("line", "page_xml")
