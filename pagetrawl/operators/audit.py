"""Consistency checks across the index, documents, titles and ranks of each export."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    lit,
    octet_length,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    when,
)

from pagetrawl.functions.scoring import idf
from pagetrawl.functions.text import ascii_lower
from pagetrawl.operators.exports import ServingTables
from pagetrawl.sources.scratch import materialize

IDF_TOLERANCE = 0.05
# Spark scans a string from the start to reach an offset, so split texts into chunks of this length.
CHUNK_LENGTH = 256
_DOCUMENT_KEY = ["export_id", "doc_id"]


def audit_exports(tables: ServingTables) -> DataFrame:
    """Report each inconsistency between an export's tables as a ``problem`` for a term or page."""
    postings = materialize(tables.postings().drop("idf", "tf"))
    orphaned_postings = postings.join(
        tables.doc.select(_DOCUMENT_KEY), _DOCUMENT_KEY, "left_anti"
    )
    findings = [
        _unmatched_document_findings(tables.doc, tables.map, "no_title"),
        _unmatched_document_findings(tables.doc, tables.pagerank, "no_rank"),
        _posting_findings(orphaned_postings, "no_document"),
        _posting_findings(
            _find_invalid_offsets(postings, tables.doc), "wrong_offset"
        ).distinct(),
        _term_findings(postings, tables),
    ]
    return reduce(DataFrame.union, findings).toDF(
        "export_id", "problem", "term", "doc_key"
    )


def _unmatched_document_findings(
    documents: DataFrame, other: DataFrame, problem: str
) -> DataFrame:
    unmatched = documents.join(other, ["export_id", "row_key"], "left_anti")
    return unmatched.select("export_id", lit(problem), lit(""), "row_key")


def _posting_findings(postings: DataFrame, problem: str) -> DataFrame:
    return postings.select(
        "export_id", lit(problem), "term", col("doc_id").cast("string")
    )


def _split_into_chunks(text_col: str) -> Column:
    chunks = regexp_extract_all(text_col, lit(f"(?s).{{1,{CHUNK_LENGTH}}}+"), 0)
    return when(octet_length(text_col) > CHUNK_LENGTH, chunks).otherwise(
        array(text_col)
    )


def _find_invalid_offsets(postings: DataFrame, documents: DataFrame) -> DataFrame:
    """Return a row for each offset where the document content does not match the posting's term.

    Each chunk of a term is checked against the two adjacent content chunks it can span.
    """
    occurrences = (
        postings.join(documents.select(_DOCUMENT_KEY), _DOCUMENT_KEY, "left_semi")
        .select("*", posexplode(_split_into_chunks("term")).alias("part_no", "wanted"))
        .withColumn("offset", explode("offsets"))
        .withColumn("chunk_no", expr(f"offset DIV {CHUNK_LENGTH} + part_no"))
    )
    passages = (
        documents.select(*_DOCUMENT_KEY, _split_into_chunks("content").alias("chunks"))
        .select("*", posexplode_outer("chunks").alias("chunk_no", "chunk"))
        .withColumn("passage", expr("concat_ws('', chunk, get(chunks, chunk_no + 1))"))
    )
    actual = expr(
        f"substr(coalesce(passage, ''), offset % {CHUNK_LENGTH} + 1, length(wanted))"
    )
    is_mismatch = (actual != col("wanted")) & (
        ascii_lower(actual) != ascii_lower("wanted")
    )
    return occurrences.join(passages, [*_DOCUMENT_KEY, "chunk_no"], "left").filter(
        is_mismatch
    )


def _term_findings(postings: DataFrame, tables: ServingTables) -> DataFrame:
    doc_frequencies = postings.groupBy("export_id", "term").agg(count("*").alias("df"))
    doc_counts = materialize(
        tables.doc.groupBy("export_id").agg(count("*").alias("n_documents"))
    )
    error = F.abs(col("idf") - idf(col("n_documents"), col("df")))
    problem = when(col("df").isNull(), "no_postings").when(
        error > IDF_TOLERANCE, "wrong_idf"
    )
    return (
        tables.invertedindex.join(doc_counts, "export_id", "left")
        .join(doc_frequencies, ["export_id", "term"], "left")
        .select("export_id", problem.alias("problem"), "term", lit("").alias("doc_key"))
        .filter("problem IS NOT NULL")
        .distinct()
    )
