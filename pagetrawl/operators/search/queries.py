"""Normalize and deduplicate a table of queries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    count,
    monotonically_increasing_id,
    size,
    sort_array,
    split,
)

from pagetrawl.functions.text import query_terms
from pagetrawl.operators.index import InvertedIndex
from pagetrawl.sources.keyed import KeySet
from pagetrawl.sources.scratch import materialize


def question(text: str, ordered: bool = False) -> Column:
    """Return a query's canonical form: its space-separated terms, sorted unless ``ordered``."""
    terms = query_terms(text)
    return array_join(terms if ordered else sort_array(terms), " ")


class QueryBatch:
    """Deduplicates queries by :func:`question`, so duplicates share a ``query_key`` and run once.

    ``questions`` contains each ``query_key``, ``question`` and its ``n_requests``. It excludes null
    and blank queries.
    """

    def __init__(
        self, queries: DataFrame, text: str = "query_text", ordered: bool = False
    ):
        self._requests = queries.withColumn("question", question(text, ordered))
        request_counts = self._requests.groupBy("question").agg(
            count("*").alias("n_requests")
        )
        keyed_queries = materialize(
            request_counts.withColumn("query_key", monotonically_increasing_id())
        )
        self.questions = keyed_queries.filter("question != ''")
        self._terms = self.questions.select(
            "query_key", split("question", " ").alias("terms")
        )

    def requests(self) -> DataFrame:
        """Return the input queries with their ``query_key``, which is null if they have no terms."""
        keys = self.questions.select("question", "query_key")
        return self._requests.join(keys, "question", "left").drop("question")

    def terms(self) -> DataFrame:
        """Return ``(query_key, term, term_count)`` with the distinct term count ``n_terms``."""
        return (
            self._terms.withColumn("n_terms", size(array_distinct("terms")))
            .selectExpr("query_key", "n_terms", "explode(terms) AS term")
            .groupBy("query_key", "n_terms", "term")
            .agg(count("*").cast("int").alias("term_count"))
        )

    def slots(self) -> DataFrame:
        """Return ``(query_key, slot, term)`` per token, with the query's token count ``n_terms``."""
        return self._terms.selectExpr(
            "query_key", "size(terms) AS n_terms", "posexplode(terms) AS (slot, term)"
        )

    def vocabulary(self) -> DataFrame:
        """Return the distinct ``term`` values across all queries."""
        return self.slots().select("term").distinct()

    def term_keys(self) -> KeySet:
        """Return the vocabulary as a key set for lookups in tables keyed by term."""
        return KeySet(self.slots(), "term")

    def index_needed(self, index: InvertedIndex) -> InvertedIndex:
        """Filter a full index to the terms used by these queries."""
        keys = self.term_keys()
        return InvertedIndex(keys.rows_of(index.postings), keys.rows_of(index.terms))

    def answer(self, results: DataFrame, how: str = "inner") -> DataFrame:
        """Join materialized results back to the input queries on ``query_key``."""
        return self.requests().join(results, "query_key", how).drop("query_key")
