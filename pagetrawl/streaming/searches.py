"""Streaming jobs that process search events and visits to search results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    hll_sketch_estimate,
    when,
)

from pagetrawl.operators import usage
from pagetrawl.operators.search.matching import Matcher
from pagetrawl.operators.search.queries import QueryBatch, question
from pagetrawl.operators.search.ranking import Corpus, get_standard_hits
from pagetrawl.sources import files
from pagetrawl.sources.batch_store import (
    TableSpec,
    epoch_day,
    epoch_hour,
    read_day_partitions,
    make_sum_fold,
)
from pagetrawl.sources.scratch import materialize
from pagetrawl.sources.tables import create_local_table
from pagetrawl.streaming.job import (
    DeduplicatingEventJob,
    hours_around,
    get_affected_hours,
)

# Cache a query's hits for later batches if it occurs at least this many times in one batch.
MIN_REQUESTS_TO_CACHE = 3


class _SearchLogJob(DeduplicatingEventJob):
    """Base class for jobs that process the deduplicated search log."""

    ids = ("search_id",)


class LiveSearch(_SearchLogJob):
    """Runs each incoming search once against a stored corpus, caching hits for frequent queries.

    The cache is part of the store, so a new corpus needs a new store.
    """

    _HIT = "hit_no int, doc_id bigint, score double"
    tables = {
        "hits": TableSpec(f"search_id bigint, {_HIT}"),
        "cache": TableSpec(f"question string, {_HIT}"),
    }

    def __init__(self, spark: SparkSession, root: str, corpus: Corpus):
        super().__init__(spark, root)
        self._corpus = corpus

    def result(self) -> DataFrame:
        return self.store.read("hits")

    def _changes(self, events: DataFrame) -> dict[str, DataFrame]:
        cache = self.store.read("cache")
        requests = events.withColumn("question", question("query_text"))
        batch = QueryBatch(
            requests.join(cache.filter("hit_no = 1"), "question", "left_anti")
        )
        matcher = Matcher(batch.terms(), batch.index_needed(self._corpus.index))
        hits = get_standard_hits(matcher, self._corpus.ranks)
        cached_hits = requests.join(cache, "question")
        results = batch.answer(hits).unionByName(cached_hits, allowMissingColumns=True)
        frequent_queries = batch.questions.filter(
            col("n_requests") >= MIN_REQUESTS_TO_CACHE
        )
        return {"hits": results, "cache": frequent_queries.join(hits, "query_key")}


class TrendingTerms(_SearchLogJob):
    """Maintains hourly term counts and reports the fastest-growing terms for each hour."""

    tables = {
        "counts": TableSpec(
            "hour_start timestamp, term string, n_searches bigint",
            make_sum_fold("hour_start", "term"),
        )
    }

    def result(self) -> DataFrame:
        return usage.trending_terms(self.store.read("counts"))

    def _changes(self, events: DataFrame) -> dict[str, DataFrame]:
        return {"counts": usage.hourly_term_counts(events)}


class TrafficMonitor(_SearchLogJob):
    """Maintains hourly search counts and approximate distinct searcher counts."""

    tables = {
        "hours": TableSpec(
            "hour_start timestamp, n_searches bigint, n_late bigint, n_blank bigint, "
            "searchers binary",
            usage.merged_traffic,
        )
    }

    def result(self) -> DataFrame:
        estimate = hll_sketch_estimate("searchers")
        return (
            self.store.read("hours")
            .withColumn("approx_searchers", estimate)
            .drop("searchers")
        )

    def _changes(self, events: DataFrame) -> dict[str, DataFrame]:
        return {"hours": usage.hourly_traffic(events)}


class Sessionizer(_SearchLogJob):
    """Maintains each searcher's sessions, which a late-arriving search can extend or merge.

    The ``sessions`` directory is a plain Parquet table of the current sessions, partitioned by
    start day. Sessions spanning more than two days share one dedicated partition. A search can
    therefore affect only a few known partitions, and a batch overwrites only those.
    """

    _LONG_SESSIONS = -(2**31)
    _SESSION = (
        "searcher_id bigint, started_at timestamp, ended_at timestamp, n_searches bigint, "
        "n_rewordings bigint"
    )
    tables = {
        "searches": TableSpec(
            "searcher_id bigint, searched_at timestamp, search_id bigint, wording string",
            time="searched_at",
        ),
        # Stages the last batch's partitions until they are published. Marker rows with a null
        # searcher_id identify the partitions to overwrite, including any that are now empty.
        "unpublished": TableSpec(f"{_SESSION}, day bigint", replaced=True),
    }

    def result(self) -> DataFrame:
        file_system, location = files.resolve_path(self.spark, self._path())
        if not file_system.exists(location):
            return create_local_table(self.spark, [], self._SESSION)
        return self.spark.read.schema(self._SESSION).parquet(self._path()).drop("day")

    def _path(self) -> str:
        return f"{self.store.root}/sessions"

    def _changes(self, events: DataFrame) -> dict[str, DataFrame]:
        searches = usage.personal_searches(events)
        time_col = col("searched_at")
        hours = get_affected_hours(searches, time_col, usage.SESSION_GAP_MINUTES)
        hour_col = explode(hours_around(time_col, usage.SESSION_GAP_MINUTES)).alias(
            "hour"
        )
        history = self.store.read_hours("searches", hours).withColumn(
            "hour", epoch_hour(time_col)
        )
        nearby_searches = history.join(
            searches.select("searcher_id", hour_col), ["searcher_id", "hour"], "semi"
        )

        days = {hour // 24 - offset for hour in hours for offset in (0, 1)} | {
            self._LONG_SESSIONS
        }
        old_sessions = read_day_partitions(
            self.spark, self._path(), self._SESSION, days
        )
        updated_sessions = usage.add_searches(
            old_sessions.drop("day"),
            materialize(nearby_searches.drop("hour")),
            searches,
        )
        start_day = epoch_day("started_at")
        end_day = epoch_day("ended_at")
        partition_day = when(end_day - start_day <= 1, start_day).otherwise(
            self._LONG_SESSIONS
        )
        unpublished = updated_sessions.withColumn("day", partition_day).unionByName(
            old_sessions.select("day").distinct(), allowMissingColumns=True
        )
        return {"searches": searches, "unpublished": unpublished}

    def _publish(self) -> None:
        unpublished = self.store.read("unpublished")
        sessions = unpublished.filter("searcher_id IS NOT NULL").hint(
            "rebalance", "day"
        )
        files.overwrite_partitions(sessions, self._path(), "day")
        session_counts = unpublished.groupBy("day").agg(
            count("searcher_id").alias("n_sessions")
        )
        for day, _ in session_counts.filter("n_sessions = 0").collect():
            files.overwrite_table(
                unpublished.drop("day").limit(0), f"{self._path()}/day={day}"
            )


class VisitAttribution(DeduplicatingEventJob):
    """Attributes each visit to its originating search, regardless of arrival order.

    Both sides are stored in tables instead of stream-stream join state. As a result, late data is
    never dropped, a batch reads only the affected hours, and skewed join keys (searches with very
    many visits) are split across tasks.
    """

    ids = ("search_id", "visit_id")
    tables = {
        "searches": TableSpec(
            "search_id bigint, searched_at timestamp, query_text string",
            time="searched_at",
        ),
        "visits": TableSpec(
            "visit_id bigint, search_id bigint, doc_id bigint, visited_at timestamp",
            time="visited_at",
        ),
        "attributed": TableSpec(
            "visit_id bigint, search_id bigint, doc_id bigint, query_text string, delay_ms bigint"
        ),
    }

    def result(self) -> DataFrame:
        return self.store.read("attributed")

    def _changes(self, events: DataFrame) -> dict[str, DataFrame]:
        time_col = coalesce("searched_at", "visited_at")
        hours = get_affected_hours(events, time_col, usage.VISIT_WINDOW_MINUTES)
        old_searches = self.store.read_hours("searches", hours)
        old_visits = self.store.read_hours("visits", hours)
        searches = events.filter("visit_id IS NULL").select(old_searches.columns)
        visits = events.filter("visit_id IS NOT NULL").select(old_visits.columns)
        attributed = usage.attributed_visits(
            old_searches.union(searches), visits
        ).union(usage.attributed_visits(searches, old_visits))
        return {"searches": searches, "visits": visits, "attributed": attributed}
