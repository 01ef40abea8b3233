"""Finding the documents that hold every term of a query."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from pagetrawl.operators.grouping import repartition_by_workload
from pagetrawl.operators.index import InvertedIndex
from pagetrawl.operators.search.queries import QueryBatch
from pagetrawl.sources.keyed import SHARD_COLUMN, KeySet
from pagetrawl.sources.scratch import materialize, materialize_with_metrics

# For both bounds, a term counts once more for every 64 bytes of its length.
MAX_BROADCAST_LOOKUPS = 100_000
MAX_BROADCAST_QUERY_TERMS = 5_000
# Checking this many of the rarest term's documents gives a standard error under 1.6% of its df.
SAMPLE_SIZE = 1024
# Whether a query finds anything is first asked of about this many of those documents.
INITIAL_CANDIDATES = 32


class Matcher:
    """Intersects posting lists, starting from each query's rarest term.

    That term's documents are the candidates, and the query's terms are then looked up in each. So
    a query costs its rarest list, however common its other words are, and no step groups postings
    by query or by term alone. The dictionary tells beforehand how the lookups are best done:

    * few lookups are broadcast to the postings, which are not shuffled at all;
    * few queries are broadcast to the documents, whose postings are gathered in one shuffle;
    * of many queries, those with the most candidates are broadcast likewise, and only the lookups
      of the others are joined to the postings on document and term.

    ``query_terms`` has ``(query_key, term, n_terms, ...)`` rows. A query with an unknown term
    drops out at once. The other terms gain their dictionary columns and a ``term_no`` that counts
    from the rarest.
    """

    def __init__(self, query_terms: DataFrame, index: InvertedIndex):
        self.index = index
        self.query = ["query_key", *index.scope]
        self.document = [*index.scope, "doc_id"]
        self.pair = [*self.query, "doc_id"]
        known = query_terms.join(index.terms, "term")
        details = known.drop(*self.query, "n_terms", "df", "term").columns
        rarest_first = sort_array(collect_list(struct("df", "term", *details)))
        answerable = (
            known.groupBy(*self.query, "n_terms")
            .agg(rarest_first.alias("terms"))
            .filter("size(terms) = n_terms")
        )
        size = "(n_terms + octet_length(concat_ws('', terms.term)) DIV 64)"
        self._queries, totals = materialize_with_metrics(
            answerable,
            n_lookups=f"coalesce(sum(terms[0].df * {size}), 0)",
            n_query_terms=f"coalesce(sum({size}), 0)",
        )
        self._n_lookups = totals["n_lookups"]
        self._few_lookups = totals["n_lookups"] <= MAX_BROADCAST_LOOKUPS
        self._few_queries = totals["n_query_terms"] <= MAX_BROADCAST_QUERY_TERMS

    def rarest_terms(self) -> DataFrame:
        """Each query with its rarest ``term`` and that term's ``df``."""
        return _with_rarest_term(self._queries)

    def candidates(self) -> DataFrame:
        """Each query's rarest term with all of its postings."""
        return self.rarest_terms().join(
            self.index.postings, [*self.index.scope, "term"]
        )

    def some_candidates(self, n: int) -> DataFrame:
        """About ``n`` of each query's :meth:`candidates` at random, or all if it has no more."""
        term = [*self.index.scope, "term"]
        lists = self.index.postings.join(
            self.rarest_terms().select(*term, "df").distinct(), term
        )
        draw = (xxhash64("term", "doc_id") / 2.0**64) + 0.5
        return self.rarest_terms().join(
            lists.filter(draw * col("df") <= n).drop("df"), term
        )

    def narrowed(self, table: DataFrame) -> DataFrame:
        """A table by document, cut down to the candidates by its shards or without a shuffle."""
        if SHARD_COLUMN in table.columns:
            return KeySet(self.candidates(), "doc_id").rows_of(table)
        if not self._few_lookups:
            return table
        documents = broadcast(self.candidates().select(self.document))
        return table.join(documents, self.document, "left_semi")

    def postings_of(self, pairs: DataFrame) -> DataFrame:
        """For pairs of a query and a document, the document's postings of the query's terms."""
        with_terms = pairs.select(self.pair).join(self._queries, self.query)
        return self._fetch(materialize(self._lookups(with_terms)))

    def matches(self, *aggregates: Column, among: DataFrame | None = None) -> DataFrame:
        """One row per query and matching document, with aggregates over its terms' postings.

        ``among`` narrows the search to the given pairs of a query and a document.
        """
        parts = (
            self._candidate_postings() if among is None else [self.postings_of(among)]
        )
        complete = expr("count(*) = max(n_terms) AS complete")
        matched = [
            postings.groupBy(self.pair).agg(complete, *aggregates) for postings in parts
        ]
        return reduce(DataFrame.union, matched).filter("complete").drop("complete")

    def _candidate_postings(self) -> list[DataFrame]:
        """The candidates' postings, in parts that have no query in common."""
        if self._few_lookups:
            return [self._fetch(broadcast(self._lookups(self.candidates())))]
        if self._few_queries:
            return [self._postings_by_document(self._queries)]
        # A query's share of the lookups pays for its share of the broadcast, which bounds that.
        is_broad = expr("terms[0].df") * MAX_BROADCAST_LOOKUPS >= self._n_lookups
        broad = self._queries.filter(is_broad)
        lists = broad.selectExpr("inline(terms)").select("term", "df").distinct()
        (n_postings,) = lists.agg(F.sum("df")).first()
        parts = [self._fetch(self._lookups(self.candidates().filter(~is_broad)))]
        if n_postings:
            parts.append(
                self._postings_by_document(broad, n_postings + self._n_lookups)
            )
        return parts

    def _postings_by_document(
        self, queries: DataFrame, n_rows: int | None = None
    ) -> DataFrame:
        """Some queries' candidate postings, partitioned by document for all that follows."""
        asked = broadcast(queries.select(explode("terms.term").alias("term")))
        columns = self.index.postings.drop(*self.document).columns
        postings = self.index.postings.join(asked, "term", "left_semi")
        if n_rows:
            postings = repartition_by_workload(postings, n_rows, *self.document)
        # The lists of one grouping are in the same order, and those that nobody reads are pruned.
        documents = postings.groupBy(self.document).agg(
            *[collect_list(name).alias(f"held_{name}") for name in columns]
        )
        candidates = documents.withColumn("term", explode("held_term")).join(
            broadcast(_with_rarest_term(queries)), [*self.index.scope, "term"]
        )
        held = [f"held_{name}" for name in columns]
        return (
            self._lookups(candidates, *held)
            .withColumn("place", expr("int(array_position(held_term, term))"))
            .filter("place > 0")
            .withColumns(
                {name: expr(f"get(held_{name}, place - 1)") for name in columns}
            )
            .drop("place", *held)
        )

    def _lookups(self, pairs: DataFrame, *keep: str) -> DataFrame:
        kept = [*self.pair, "n_terms", *keep]
        per_term = pairs.select(*kept, posexplode("terms"))
        return per_term.selectExpr(*kept, "pos + 1 AS term_no", "col.*")

    def _fetch(self, lookups: DataFrame) -> DataFrame:
        return lookups.join(self.index.postings, ["doc_id", "term", *self.index.scope])


def _with_rarest_term(queries: DataFrame) -> DataFrame:
    return queries.selectExpr("*", "terms[0].term AS term", "terms[0].df AS df")


def build_query_vectors(batch: QueryBatch, index: InvertedIndex) -> DataFrame:
    """Each query's terms with their count, ``df``, ``idf`` and ``weight``."""
    known = batch.terms().join(index.terms, "term", "left").fillna(0, ["df"])
    return batch.answer(
        materialize(known.withColumn("weight", col("term_count") * col("idf")))
    )


def find_queries_with_matches(batch: QueryBatch, index: InvertedIndex) -> DataFrame:
    """The stored ``query_key`` of each query that some page matches.

    A few candidates settle most queries; only the others go through their rarest term's list.
    """
    single = batch.terms().filter("n_terms = 1").join(index.terms, "term", "left_semi")
    matcher = Matcher(batch.terms().filter("n_terms > 1"), index)
    tried = matcher.matches(among=matcher.some_candidates(INITIAL_CANDIDATES))
    found = materialize(
        single.select("query_key").union(tried.select("query_key").distinct())
    )
    undecided = (
        matcher.rarest_terms()
        .filter(col("df") > INITIAL_CANDIDATES)
        .select("query_key")
    )
    rest = Matcher(batch.terms().join(undecided.subtract(found), "query_key"), index)
    return found.union(materialize(rest.matches().select("query_key").distinct()))


def count_matches(matches: DataFrame) -> DataFrame:
    """``(query_key, n_matches)`` for the queries that match something."""
    return matches.groupBy("query_key").agg(count("*").alias("n_matches"))


def get_query_outcomes(batch: QueryBatch, index: InvertedIndex) -> DataFrame:
    """Each query's numbers of terms, unknown terms and matches, and why it finds nothing."""
    per_query = (
        batch.terms()
        .join(index.terms, "term", "left")
        .groupBy("query_key", "n_terms")
        .agg(expr("int(count_if(df IS NULL)) AS n_unknown"))
        .join(
            count_matches(Matcher(batch.terms(), index).matches()), "query_key", "left"
        )
    )
    outcome = (
        when(col("n_terms") == 0, "blank")
        .when(col("n_unknown") > 0, "unknown_term")
        .when(col("n_matches") == 0, "no_common_page")
        .otherwise("found")
    )
    answered = batch.answer(materialize(per_query), "left")
    return answered.fillna(0, ["n_terms", "n_unknown", "n_matches"]).withColumn(
        "outcome", outcome
    )


def get_matched_offsets(batch: QueryBatch, index: InvertedIndex) -> DataFrame:
    """The ``offsets`` of each query term in every matching document."""
    per_term = collect_list(struct("term", "term_no", "offsets")).alias("per_term")
    matches = Matcher(batch.terms(), index).matches(per_term)
    return batch.answer(matches).select("*", inline("per_term")).drop("per_term")


def estimate_match_counts(
    batch: QueryBatch, index: InvertedIndex, sample_size: int = SAMPLE_SIZE
) -> DataFrame:
    """Each query's ``rarest_df``, and ``approx_matches`` from a sample of that term's documents.

    The estimate is exact when the rarest term has at most ``sample_size`` documents.
    """
    matcher = Matcher(batch.terms(), index)
    sample = matcher.some_candidates(sample_size)
    drawn = sample.groupBy("query_key").agg(count("*").alias("n_drawn"))
    estimates = (
        matcher.rarest_terms()
        .join(drawn, "query_key", "left")
        .join(count_matches(matcher.matches(among=sample)), "query_key", "left")
        .selectExpr(
            "query_key",
            "df AS rarest_df",
            "bigint(rint(n_matches / n_drawn * df)) AS approx_matches",
        )
    )
    return batch.answer(materialize(estimates), "left").fillna(
        0, ["rarest_df", "approx_matches"]
    )
