"""Parse XML records into cleaned pages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    sha2,
    unhex,
    when,
)

from pagetrawl.functions.links import extract_links
from pagetrawl.functions.text import TOKEN_PATTERN, capitalize, is_blank, trim_blanks
from pagetrawl.functions.xml import WHOLE_RECORD, Field, element_texts
from pagetrawl.sources.keyed import KeySet
from pagetrawl.sources.scratch import materialize, materialize_texts

# Maps each page column to its source XML field.
_FIELDS = {
    "title": Field("title"),
    "body": Field("text", normalize_space=True),
    "links": Field(WHOLE_RECORD),
}
PAGE_COLUMNS = tuple(_FIELDS)
TEXT_COLUMNS = ("title", "body")
LINK_COLUMNS = ("title", "links")


def parse_records(
    records: DataFrame, columns: Sequence[str] = PAGE_COLUMNS
) -> DataFrame:
    """Parse ``page_xml`` into the requested columns (any of ``title``, ``body`` and ``links``).

    Invalid records get a ``reason`` (``missing`` or ``malformed``) and the parser's ``error``
    instead. ``page_xml`` is retained only for invalid records.
    """
    column_exprs = {
        "title": capitalize(trim_blanks("texts.title")),
        "body": col("texts.body"),
        "links": extract_links("texts.links"),
    }
    has_error = col("texts.error").isNotNull()
    error_columns = {
        "reason": when(
            has_error, when(is_blank("page_xml"), "missing").otherwise("malformed")
        ),
        "error": col("texts.error"),
        "page_xml": when(has_error, col("page_xml")),
    }
    texts = element_texts("page_xml", {name: _FIELDS[name] for name in columns})
    return (
        records.withColumn("texts", texts)
        .withColumns({name: column_exprs[name] for name in columns} | error_columns)
        .drop("texts")
    )


def filter_valid_records(parsed: DataFrame) -> DataFrame:
    """Return the records that parsed successfully."""
    return parsed.filter("reason IS NULL").drop("reason", "error", "page_xml")


def filter_rejected_records(parsed: DataFrame) -> DataFrame:
    """Return the records that failed to parse and should be quarantined."""
    return parsed.filter("reason IS NOT NULL").drop(*PAGE_COLUMNS)


def parse_with_ids(
    records: DataFrame, columns: Sequence[str] = PAGE_COLUMNS
) -> DataFrame:
    """Parse records into a scratch table, generating ``doc_id`` if the column is missing.

    Generated IDs are unique but not contiguous. They are materialized before use, so all outputs
    see the same IDs even if tasks are retried.
    """
    parsed = parse_records(records, columns)
    if "doc_id" not in records.columns:
        parsed = parsed.withColumn("doc_id", monotonically_increasing_id())
    return materialize_texts(parsed)


def validate_records(records: DataFrame) -> DataFrame:
    """Return each dump record's ``status`` and the ``first_doc_id`` with the same title."""
    hashed = records.withColumn("digest", unhex(sha2("page_xml", 256)))
    metadata = materialize(
        parse_records(hashed, TEXT_COLUMNS)
        .withColumn("has_terms", col("body").rlike(TOKEN_PATTERN))
        .select("doc_id", "dump_file", "reason", "title", "digest", "has_terms")
    )
    has_title = col("title") != ""

    def get_first_id_per_duplicate_key(key: str, alias: str) -> DataFrame:
        groups = metadata.filter(has_title).groupBy(key)
        first_ids = groups.agg(
            F.min("doc_id").alias(alias), count("*").alias("n_pages")
        )
        return materialize(first_ids.filter("n_pages > 1").drop("n_pages"))

    status = (
        when(col("reason").isNotNull(), col("reason"))
        .when(~has_title, "untitled")
        .when(col("first_copy") < col("doc_id"), "repeated_record")
        .when(col("first_namesake") < col("doc_id"), "repeated_title")
        .when(~col("has_terms"), "no_terms")
        .otherwise("ok")
    )
    first_doc_id = when(has_title, coalesce("first_namesake", "doc_id"))
    return (
        metadata.join(
            get_first_id_per_duplicate_key("digest", "first_copy"), "digest", "left"
        )
        .join(
            get_first_id_per_duplicate_key("title", "first_namesake"), "title", "left"
        )
        .select(
            "doc_id",
            "dump_file",
            status.alias("status"),
            first_doc_id.alias("first_doc_id"),
        )
    )


def fetch_documents(documents: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the title, body and ``found`` flag for each distinct ``doc_id`` in ``requests``.

    Unrequested documents are filtered out before the outer join to avoid shuffling their text.
    """
    doc_ids = KeySet(requests, "doc_id")
    matched = doc_ids.rows_of(documents).withColumn("found", lit(True))
    return doc_ids.keys.join(matched, "doc_id", "left").select(
        "doc_id", col("found").isNotNull().alias("found"), "title", "body"
    )
