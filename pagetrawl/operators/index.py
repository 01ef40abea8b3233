"""The inverted index and the tables derived from it."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    expr,
    lit,
    log10,
    octet_length,
    posexplode,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from pagetrawl.functions.scoring import desc_by_rounded_score, idf
from pagetrawl.operators import tokens
from pagetrawl.operators.grouping import top_k_per_group, with_prefix_sum
from pagetrawl.session import run_concurrently
from pagetrawl.sources.scratch import materialize, materialize_with_metrics

# Size limit for the broadcast part of a dictionary.
MAX_BROADCAST_BYTES = 32 * 2**20
# A vocabulary within these limits is shipped to the tokeniser tasks; otherwise it is joined.
MAX_BROADCAST_TERMS = 250_000
MAX_BROADCAST_TERM_BYTES = 256


@dataclass(frozen=True)
class InvertedIndex:
    """Postings, one row per term and document, and the dictionary ``(term, df, idf)``.

    Posting lists are never collected into one row, so stop words are distributed like other terms.
    ``scope`` names the columns that distinguish collections stored in the same tables.
    """

    postings: DataFrame
    terms: DataFrame
    scope: tuple[str, ...] = ()

    def weights(self) -> DataFrame:
        """Return the postings with their term's ``df`` and ``idf`` and their TF-IDF ``weight``."""
        joined = join_dictionary(self.postings, self.terms, [*self.scope, "term"])
        return joined.withColumn("weight", col("tf") * col("idf"))


def join_dictionary(postings: DataFrame, terms: DataFrame, on: list[str]) -> DataFrame:
    """Join materialized postings to a materialized table with one row per term and its ``df``.

    A table that is too large to broadcast is split. A term is broadcast if its fraction of the
    postings is at least its fraction of :data:`MAX_BROADCAST_BYTES`, which keeps the total within
    that limit. These terms cover most postings and all hot keys; only the rest are shuffled.
    """
    n_values = [
        size(name) if "array" in dtype else lit(1) for name, dtype in terms.dtypes
    ]
    row_bytes = octet_length(concat_ws("", *on)) + 8 * sum(n_values)
    n_postings, n_bytes = terms.agg(F.sum("df"), F.sum(row_bytes)).first()
    if (n_bytes or 0) <= MAX_BROADCAST_BYTES:
        return postings.join(broadcast(terms), on)
    is_common = col("df") / n_postings >= row_bytes / MAX_BROADCAST_BYTES
    common_terms = terms.filter(is_common)
    rare_postings = postings.join(broadcast(common_terms.select(on)), on, "left_anti")
    return postings.join(broadcast(common_terms), on).unionByName(
        rare_postings.join(terms, on)
    )


def compute_document_frequencies(postings: DataFrame) -> DataFrame:
    """Compute ``df``, the number of documents that contain each term."""
    return postings.groupBy("term").agg(count("*").alias("df"))


def dictionary(postings: DataFrame, n_documents: int) -> DataFrame:
    """Build the ``(term, df, idf)`` table; ``n_documents`` includes documents without tokens."""
    return compute_document_frequencies(postings).withColumn(
        "idf", idf(n_documents, col("df"))
    )


def compute_term_counts(documents: DataFrame) -> DataFrame:
    """Compute each term's ``df``, ``occurrences`` and ``max_tf`` in one pass, without postings."""
    per_term = tokens.compute_partial_term_counts(documents).groupBy("term")
    return per_term.agg(
        F.sum("df").alias("df"),
        F.sum("occurrences").alias("occurrences"),
        F.max("max_tf").alias("max_tf"),
    )


def compute_dictionary_statistics(documents: DataFrame) -> DataFrame:
    """Run :func:`compute_term_counts` on materialized documents and add ``n_pages`` and ``idf``."""
    n_pages = lit(documents.count()).cast("bigint")
    return (
        compute_term_counts(documents)
        .withColumns({"n_pages": n_pages, "idf": idf(n_pages, col("df"))})
        .select("term", "df", "occurrences", "n_pages", "idf", "max_tf")
    )


def index_postings(postings: DataFrame, n_documents: int) -> InvertedIndex:
    """Materialize postings and their dictionary as an inverted index."""
    postings = materialize(postings)
    return InvertedIndex(postings, materialize(dictionary(postings, n_documents)))


def build_postings(
    documents: DataFrame,
    position_cols: Sequence[str] = (),
    vocabulary: DataFrame | None = None,
) -> DataFrame:
    """Build postings, optionally restricted to the ``term`` values in ``vocabulary``."""
    if vocabulary is None:
        return tokens.extract_postings(documents, position_cols)
    short_term = when(
        octet_length("term") <= MAX_BROADCAST_TERM_BYTES, col("term")
    ).alias("term")
    terms = (
        vocabulary.select(short_term).limit(MAX_BROADCAST_TERMS + 1).toArrow()["term"]
    )
    if len(terms) <= MAX_BROADCAST_TERMS and not terms.null_count:
        return tokens.extract_postings(
            documents, position_cols, only=terms.combine_chunks()
        )
    return tokens.extract_postings(documents, position_cols).join(
        materialize(vocabulary), "term", "left_semi"
    )


def build_index(
    documents: DataFrame,
    position_cols: Sequence[str] = (),
    vocabulary: DataFrame | None = None,
) -> InvertedIndex:
    """Index materialized ``(doc_id, body)`` rows, optionally restricted to a ``vocabulary``."""
    postings, n_documents = run_concurrently(
        documents.sparkSession,
        lambda: materialize(
            build_postings(documents, position_cols, vocabulary).drop("tf")
        ),
        documents.count,
    )
    return InvertedIndex(
        tokens.with_tf(postings), materialize(dictionary(postings, n_documents))
    )


def compute_vector_norms(weights: DataFrame) -> DataFrame:
    """Materialize the L2 norm (``length``) of each document's ``weight`` vector."""
    norm = expr("sqrt(sum(weight * weight)) AS length")
    return materialize(weights.groupBy("doc_id").agg(norm))


def build_unit_vectors(index: InvertedIndex) -> DataFrame:
    """Return weighted postings with an L2-normalised ``unit_weight``, null for zero vectors."""
    weights = index.weights()
    with_norms = weights.join(compute_vector_norms(weights), "doc_id", "left")
    return with_norms.withColumn("unit_weight", try_divide("weight", "length"))


def extract_keywords(index: InvertedIndex, k: int = 10) -> DataFrame:
    """Return each page's top ``k`` terms by TF-IDF weight, excluding zero weights."""
    weights = index.weights().select("doc_id", "term", "weight").filter("weight != 0")
    top_terms = top_k_per_group(
        weights, ["doc_id"], [desc_by_rounded_score("weight"), "term"], k, "keyword_no"
    )
    return top_terms.select("doc_id", "keyword_no", "term", "weight")


def build_champion_lists(index: InvertedIndex, k: int = 50) -> DataFrame:
    """Return each term's top ``k`` postings by tf, with the maximum tf of its other postings."""
    top_postings = top_k_per_group(
        index.postings, ["term"], [desc("tf"), "doc_id"], k + 1, "posting_no"
    )
    excluded_tf = when(col("posting_no") > k, col("tf"))
    return (
        top_postings.withColumn(
            "rest_max_tf", F.max(excluded_tf).over(Window.partitionBy("term"))
        )
        .filter(col("posting_no") <= k)
        .join(index.terms, "term")
        .select("term", "posting_no", "doc_id", "tf", "df", "rest_max_tf")
    )


def find_collocations(documents: DataFrame, min_occurrences: int = 5) -> DataFrame:
    """Return frequent bigrams with their counts and pointwise mutual information."""
    pair_cols = ["first_term", "second_term"]
    pair_counts = (
        tokens.compute_partial_pair_counts(documents)
        .groupBy(*pair_cols)
        .agg(
            F.sum("occurrences").alias("occurrences"), F.sum("n_pages").alias("n_pages")
        )
    )
    pairs, metrics = materialize_with_metrics(
        pair_counts, n_pairs="coalesce(sum(occurrences), 0)"
    )

    frequent = pairs.filter(col("occurrences") >= min_occurrences)
    for key in pair_cols:
        marginals = pairs.groupBy(key).agg(
            F.sum("occurrences").cast("double").alias(f"n_{key}")
        )
        frequent = frequent.join(materialize(marginals), key)
    expected = col("n_first_term") * col("n_second_term") / metrics["n_pairs"]
    pmi = log10(col("occurrences") / expected)
    return frequent.select(*pair_cols, "occurrences", "n_pages", pmi.alias("pmi"))


def compute_shard_ranges(terms: DataFrame, n_shards: int = 16) -> DataFrame:
    """Split ``(term, df)`` rows into at most ``n_shards`` ranges with similar posting counts."""
    terms, metrics = materialize_with_metrics(terms, n_postings="coalesce(sum(df), 1)")
    with_offsets = with_prefix_sum(terms, ["term"], col("df"), "postings_before")
    bucket = expr(f"postings_before * {n_shards} DIV {metrics['n_postings']}")
    ranges = with_offsets.groupBy(bucket.alias("slot")).agg(
        F.min("term").alias("first_term"),
        F.max("term").alias("last_term"),
        count("*").alias("n_terms"),
        F.sum("df").alias("n_postings"),
    )
    # A very frequent term can span several buckets, so renumber the ranges (at most n_shards).
    ordered = ranges.agg(
        sort_array(collect_list(struct(*ranges.columns[1:]))).alias("all")
    )
    return ordered.select(posexplode("all")).selectExpr("pos + 1 AS shard_no", "col.*")
