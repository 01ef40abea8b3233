"""Plans that turn dump records into clean documents."""

from pyspark.sql import DataFrame, SparkSession

from pagetrawl.functions import formats
from pagetrawl.functions.text import clean_text
from pagetrawl.jobs import indexing
from pagetrawl.operators.pages import fetch_documents, validate_records
from pagetrawl.operators.tokens import explode_tokens
from pagetrawl.plans.inputs import scan_pages
from pagetrawl.sources.files import estimate_size_in_bytes, write_lines
from pagetrawl.sources.keyed import write_keyed
from pagetrawl.sources.scratch import new_scratch_path
from pagetrawl.sources.tables import read_table, table_path


def _preprocess(spark: SparkSession, dump_path: str) -> list[str]:
    export_path = new_scratch_path(spark, "export")
    folders = (formats.RAW_FOLDER, formats.TITLE_MAP_FOLDER, formats.ID_MAP_FOLDER)
    output_paths = [f"{export_path}/{folder}" for folder in folders]
    indexing.preprocess(spark, dump_path, *output_paths)
    return output_paths


def preprocess_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ID, title and cleaned body of every well-formed record, and read them back.

    Markup is stripped, entities are decoded, body whitespace is collapsed and the title is
    capitalized. Invalid records are quarantined.
    """
    raw_path, _, id_map_path = _preprocess(spark, table_path(data_dir, "wiki_dump"))
    return indexing.read_id_map(spark, id_map_path).join(
        indexing.read_documents(spark, raw_path), "doc_id"
    )


def assign_document_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess the dump as plain text, assigning new IDs consistent across all three outputs."""
    dump_path = new_scratch_path(spark, "dump")
    records = read_table(spark, data_dir, "wiki_dump")
    write_lines(records.filter("page_xml IS NOT NULL"), "page_xml", dump_path)
    raw_path, title_map_path, id_map_path = _preprocess(spark, dump_path)
    return (
        indexing.read_id_map(spark, id_map_path)
        .join(indexing.read_title_map(spark, title_map_path), ["doc_id", "title"])
        .join(indexing.read_documents(spark, raw_path), "doc_id")
    )


def validate_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each record as missing, malformed, untitled, duplicate, without terms or ok.

    Run it before indexing to see what will be dropped. ``first_doc_id`` is the first page with the
    record's title.
    """
    return validate_records(read_table(spark, data_dir, "wiki_dump"))


def lookup_documents(
    spark: SparkSession, data_dir: str, keep_path: str | None = None
) -> DataFrame:
    """Look up the title and body of every visited search result in a table keyed by ID.

    Unmatched IDs are still returned, with ``found`` set to false.
    """
    pages = scan_pages(spark, data_dir, "title", "body").drop("dump_file")
    n_bytes = estimate_size_in_bytes(read_table(spark, data_dir, "wiki_dump"))
    documents = write_keyed(
        pages, keep_path or new_scratch_path(spark), "doc_id", n_bytes
    )
    return fetch_documents(documents, read_table(spark, data_dir, "result_visits"))


def token_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize plain-text documents, with each token's position and offset in the cleaned text."""
    documents = read_table(spark, data_dir, "documents")
    return explode_tokens(documents.withColumn("body", clean_text("text")))
