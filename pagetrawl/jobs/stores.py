"""Document, index and rank stores that are updated incrementally from page edits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, explode

from pagetrawl.functions.scoring import idf
from pagetrawl.functions.text import extract_terms
from pagetrawl.operators import edits
from pagetrawl.operators.graph.links import link_graph
from pagetrawl.operators.graph.pagerank import pagerank
from pagetrawl.operators.index import (
    InvertedIndex,
    compute_document_frequencies,
    compute_term_counts,
)
from pagetrawl.operators.pages import (
    LINK_COLUMNS,
    filter_valid_records,
    filter_rejected_records,
)
from pagetrawl.operators.tokens import extract_postings
from pagetrawl.sources.batch_store import BatchStore, TableSpec, make_sum_fold
from pagetrawl.sources.files import estimate_size_in_bytes
from pagetrawl.sources.keyed import KeySet
from pagetrawl.sources.scratch import materialize

# Snapshot interval for tables as large as the collection, which should rarely be rewritten.
LARGE_SNAPSHOT_EVERY = 500

QUARANTINE = TableSpec(
    "doc_id bigint, edit_id bigint, reason string, error string, page_xml string",
    lambda rows: rows.dropDuplicates(["doc_id", "edit_id"]),
    LARGE_SNAPSHOT_EVERY,
)


def versions_table(*page_columns: str) -> TableSpec:
    """Build the spec for a table of current page versions with the given column definitions."""
    schema = ", ".join([edits.VERSION_SCHEMA, *page_columns])
    return TableSpec(schema, edits.current_versions, LARGE_SNAPSHOT_EVERY, key="doc_id")


def effective_edits(
    store: BatchStore, parsed: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the edits that change a store's ``versions``, and the live versions they replace.

    Only the shards that contain the edited pages are read.
    """
    valid_edits = filter_valid_records(parsed)
    return edits.newer_edits(
        valid_edits, materialize(store.read("versions", KeySet(valid_edits, "doc_id")))
    )


class DocumentStore(BatchStore):
    """Stores page titles and bodies by ``doc_id``. Applying edits is idempotent."""

    def __init__(self, spark: SparkSession, root: str):
        versions = versions_table("title string", "body string")
        super().__init__(spark, root, {"versions": versions, "quarantine": QUARANTINE})

    def add_pages(self, parsed: DataFrame) -> None:
        """Insert parsed, materialised dump records whose ids are new to the store."""
        versions = edits.dump_versions(filter_valid_records(parsed))
        self.append(
            {"versions": versions, "quarantine": filter_rejected_records(parsed)},
            estimate_size_in_bytes(parsed),
        )

    def apply_edits(self, parsed: DataFrame) -> None:
        """Upsert and delete pages according to parsed, materialised edits."""
        versions = edits.latest_edits(filter_valid_records(parsed))
        self.append(
            {"versions": versions, "quarantine": filter_rejected_records(parsed)},
            estimate_size_in_bytes(parsed),
        )

    def documents(self) -> DataFrame:
        """Return keyed ``(doc_id, title, body)`` rows with their latest ``edit_id``, if any."""
        return self.read("versions").filter("NOT deleted").drop("edited_at", "deleted")


def _live_postings(rows: DataFrame) -> DataFrame:
    """Apply tombstones: a row with a null term deletes its page's postings from earlier batches."""
    tombstones = (
        rows.filter("term IS NULL").groupBy("doc_id").agg(F.max("batch").alias("since"))
    )
    postings = rows.filter("term IS NOT NULL").join(
        materialize(tombstones), "doc_id", "left"
    )
    return postings.filter("since IS NULL OR batch >= since").drop("since")


class IndexStore(BatchStore):
    """Stores postings, document frequencies and the page count. Applying edits is idempotent.

    IDF is computed on read rather than stored, because adding a page changes it for every term.
    """

    def __init__(self, spark: SparkSession, root: str):
        postings_schema = "term string, doc_id bigint, tf double, offsets array<bigint>"
        tables = {
            "versions": versions_table("terms array<string>"),
            "postings": TableSpec(
                postings_schema, _live_postings, LARGE_SNAPSHOT_EVERY, key="term"
            ),
            "terms": TableSpec("term string, df bigint", make_sum_fold("term")),
            "totals": TableSpec("n_pages bigint", make_sum_fold()),
            "quarantine": QUARANTINE,
        }
        super().__init__(spark, root, tables)

    def add_pages(self, parsed: DataFrame) -> None:
        """Index parsed, materialised dump records whose ids are new to the store."""
        changes = self._additions(
            edits.dump_versions(filter_valid_records(parsed)), parsed
        )
        self.append(changes, estimate_size_in_bytes(parsed))

    def apply_edits(self, parsed: DataFrame) -> None:
        """Replace the postings of the edited pages without reading those of other pages."""
        new_versions, old_versions = effective_edits(self, parsed)
        old_pages = materialize(old_versions.select("doc_id", "terms"))
        removed_doc_freqs = compute_document_frequencies(
            old_pages.select(explode("terms").alias("term"))
        )
        removals = {
            "postings": old_pages.select("doc_id"),
            "terms": removed_doc_freqs.withColumn("df", -col("df")),
            "totals": old_pages.selectExpr("-count(*) AS n_pages"),
        }
        changes = self._additions(new_versions, parsed)
        for name, rows in removals.items():
            changes[name] = changes[name].unionByName(rows, allowMissingColumns=True)
        self.append(changes, estimate_size_in_bytes(parsed))

    def postings(self) -> DataFrame:
        """Return ``(term, doc_id, tf, idf, offsets)`` for the current pages."""
        return self.index().weights().select("term", "doc_id", "tf", "idf", "offsets")

    def index(self) -> InvertedIndex:
        """Return the inverted index of the current pages."""
        (n_pages,) = self.read("totals").first() or (0,)
        terms = self.read("terms").withColumn("idf", idf(n_pages, col("df")))
        return InvertedIndex(self.read("postings"), materialize(terms))

    @staticmethod
    def _additions(versions: DataFrame, parsed: DataFrame) -> dict[str, DataFrame]:
        pages = versions.filter("NOT deleted")
        return {
            "versions": versions.withColumn(
                "terms", array_distinct(extract_terms("body"))
            ),
            "postings": extract_postings(pages, ["offsets"]),
            "terms": compute_term_counts(pages),
            "totals": pages.selectExpr("count(*) AS n_pages"),
            "quarantine": filter_rejected_records(parsed),
        }


class RankStore(BatchStore):
    """Stores PageRank by title, plus page titles and links. Each batch overwrites all ranks."""

    def __init__(self, spark: SparkSession, root: str):
        tables = {
            "versions": versions_table("title string", "links array<string>"),
            "ranks": TableSpec(
                "title string, old_rank double, new_rank double", replaced=True
            ),
        }
        super().__init__(spark, root, tables)

    def add_pages(self, parsed: DataFrame) -> None:
        """Insert parsed, materialised dump records with new ids, then rank all pages."""
        self._rank_with(
            edits.dump_versions(filter_valid_records(parsed)),
            estimate_size_in_bytes(parsed),
        )

    def apply_edits(self, parsed: DataFrame) -> None:
        """Apply parsed, materialised edits and warm-start PageRank from the stored ranks."""
        self._rank_with(
            materialize(edits.latest_edits(filter_valid_records(parsed))),
            estimate_size_in_bytes(parsed),
        )

    def ranks(self) -> DataFrame:
        """Return the current ``(title, rank)`` rows."""
        current = self.read("ranks").filter("new_rank IS NOT NULL")
        return current.selectExpr("title", "new_rank AS rank")

    def _rank_with(self, versions: DataFrame, n_bytes: int) -> None:
        all_versions = self.read("versions").unionByName(
            versions, allowMissingColumns=True
        )
        live_pages = edits.current_versions(all_versions).filter("NOT deleted")
        graph = link_graph(materialize(live_pages.select("doc_id", *LINK_COLUMNS)))
        new_ranks = pagerank(graph, earlier=self.ranks()).ranks.selectExpr(
            "title", "rank AS new_rank"
        )
        rank_changes = (
            self.ranks().toDF("title", "old_rank").join(new_ranks, "title", "full")
        )
        self.append({"versions": versions, "ranks": rank_changes}, n_bytes)
