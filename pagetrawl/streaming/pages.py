"""Streaming jobs that process dump files and page edits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from pagetrawl.jobs.stores import (
    QUARANTINE,
    IndexStore,
    effective_edits,
    versions_table,
)
from pagetrawl.operators import edits
from pagetrawl.operators.graph.links import count_backlinks
from pagetrawl.operators.index import build_index
from pagetrawl.operators.pages import (
    TEXT_COLUMNS,
    filter_valid_records,
    parse_records,
    filter_rejected_records,
)
from pagetrawl.operators.search.matching import Matcher
from pagetrawl.operators.search.queries import QueryBatch
from pagetrawl.sources.batch_store import TableSpec, make_sum_fold
from pagetrawl.sources.files import estimate_size_in_bytes
from pagetrawl.sources.scratch import materialize
from pagetrawl.streaming.job import DeduplicatingEventJob, StreamingJob


class PageIndexer(StreamingJob):
    """Indexes a stream of dump records, updating document frequencies and the page count."""

    store: IndexStore

    def result(self) -> DataFrame:
        return self.store.postings()

    def _open_store(self, root: str) -> IndexStore:
        return IndexStore(self.spark, root)

    def _prepare(self, records: DataFrame) -> DataFrame:
        return parse_records(records, ["body"])

    def _apply(self, batch_df: DataFrame) -> None:
        self.store.add_pages(batch_df)


def _get_latest_edits_with_count(versions: DataFrame) -> DataFrame:
    edit_counts = versions.groupBy("doc_id").agg(F.sum("n_edits").alias("n_edits"))
    return edits.latest_edits(versions.drop("n_edits")).join(edit_counts, "doc_id")


class LatestEdits(DeduplicatingEventJob):
    """Tracks the latest version and valid edit count of each edited page, even if deleted."""

    ids = ("edit_id",)
    tables = {
        "pages": TableSpec(
            f"{edits.VERSION_SCHEMA}, title string, body string, n_edits bigint",
            _get_latest_edits_with_count,
        ),
        "quarantine": QUARANTINE,
    }

    def result(self) -> DataFrame:
        return self.store.read("pages")

    def _changes(self, events: DataFrame) -> dict[str, DataFrame]:
        parsed = materialize(edits.parse_edits(events, TEXT_COLUMNS))
        versions = filter_valid_records(parsed).withColumn("n_edits", lit(1))
        return {
            "pages": _get_latest_edits_with_count(versions),
            "quarantine": filter_rejected_records(parsed),
        }


class BacklinkCounter(StreamingJob):
    """Maintains counts of linking pages and backlinks per target, seeded from a dump.

    Duplicate and stale edits are dropped by comparison with the stored versions, so there is no
    need to track seen IDs.
    """

    tables = {
        "versions": versions_table("links array<string>"),
        "counts": TableSpec(
            "target string, n_pages bigint, n_links bigint", make_sum_fold("target")
        ),
        "quarantine": QUARANTINE,
    }
    seed_batches = 1

    def __init__(self, spark: SparkSession, root: str, dump: DataFrame):
        super().__init__(spark, root)
        self._dump = dump

    def result(self) -> DataFrame:
        return self.store.read("counts")

    def _seed(self) -> None:
        parsed = materialize(parse_records(self._dump, ["links"]))
        self._change(
            edits.dump_versions(filter_valid_records(parsed)),
            self.store.no_rows("versions"),
            parsed,
        )

    def _prepare(self, edit_stream: DataFrame) -> DataFrame:
        return edits.parse_edits(edit_stream, ["links"])

    def _apply(self, batch_df: DataFrame) -> None:
        self._change(*effective_edits(self.store, batch_df), batch_df)

    def _change(
        self, new_versions: DataFrame, old_versions: DataFrame, parsed: DataFrame
    ) -> None:
        deltas = count_backlinks(new_versions).unionByName(
            count_backlinks(old_versions, sign=-1)
        )
        changes = {
            "versions": new_versions,
            "counts": deltas,
            "quarantine": filter_rejected_records(parsed),
        }
        self.store.append(changes, estimate_size_in_bytes(parsed))


class QueryAlerts(DeduplicatingEventJob):
    """Emits an alert whenever a page version matches a saved ``(query_id, query_text)`` query.

    Each micro-batch is indexed on the saved query terms only, then searched like any other corpus.
    """

    ids = ("edit_id",)
    tables = {
        "alerts": TableSpec(
            "query_id bigint, edit_id bigint, doc_id bigint, title string, edited_at timestamp"
        )
    }

    def __init__(self, spark: SparkSession, root: str, saved_queries: DataFrame):
        super().__init__(spark, root)
        self._saved = QueryBatch(saved_queries)

    def result(self) -> DataFrame:
        return self.store.read("alerts")

    def _prepare(self, edit_stream: DataFrame) -> DataFrame:
        return edit_stream.filter("edit_kind = 'put'")

    def _changes(self, events: DataFrame) -> dict[str, DataFrame]:
        valid_df = materialize(
            filter_valid_records(parse_records(events, TEXT_COLUMNS))
        )
        versions = valid_df.selectExpr("edit_id AS doc_id", "body")
        index = build_index(versions, vocabulary=self._saved.vocabulary())
        matches = self._saved.answer(Matcher(self._saved.terms(), index).matches())
        return {
            "alerts": matches.withColumnRenamed("doc_id", "edit_id").join(
                valid_df, "edit_id"
            )
        }
