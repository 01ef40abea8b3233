"""Plans that run the streaming jobs by replaying historical data from the input tables."""

from pyspark.sql import DataFrame, SparkSession

from pagetrawl.jobs.search import build_corpus
from pagetrawl.sources.scratch import new_scratch_path
from pagetrawl.sources.tables import read_table, table_path
from pagetrawl.streaming import pages, searches
from pagetrawl.streaming.feeds import replay_as_stream


def stream_index_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the inverted index incrementally as dump files arrive."""
    job = pages.PageIndexer(spark, new_scratch_path(spark, "index"))
    return job.run(replay_as_stream(spark, data_dir, "wiki_dump", n_batches=3))


def stream_page_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each edited page, handling late and duplicate edits."""
    job = pages.LatestEdits(spark, new_scratch_path(spark, "edits"))
    return job.run(replay_as_stream(spark, data_dir, "page_edits"))


def stream_backlink_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain linking page and backlink counts per target as edits add and remove links."""
    dump = read_table(spark, data_dir, "wiki_dump")
    job = pages.BacklinkCounter(spark, new_scratch_path(spark, "backlinks"), dump)
    return job.run(replay_as_stream(spark, data_dir, "page_edits"))


def stream_query_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever an incoming page version contains all terms of a saved query."""
    saved_queries = read_table(spark, data_dir, "search_queries")
    job = pages.QueryAlerts(spark, new_scratch_path(spark, "alerts"), saved_queries)
    return job.run(replay_as_stream(spark, data_dir, "page_edits"))


def stream_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 pages for each incoming search."""
    corpus = build_corpus(
        spark, table_path(data_dir, "wiki_dump"), new_scratch_path(spark, "corpus")
    )
    job = searches.LiveSearch(spark, new_scratch_path(spark, "hits"), corpus)
    return job.run(replay_as_stream(spark, data_dir, "search_log"))


def stream_trending_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 fastest-growing query terms in each hour."""
    job = searches.TrendingTerms(spark, new_scratch_path(spark, "trends"))
    return job.run(replay_as_stream(spark, data_dir, "search_log"))


def stream_search_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's searches and count query reformulations per session."""
    job = searches.Sessionizer(spark, new_scratch_path(spark, "sessions"))
    return job.run(replay_as_stream(spark, data_dir, "search_log"))


def stream_search_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of total, late and blank searches, and approximate distinct users."""
    job = searches.TrafficMonitor(spark, new_scratch_path(spark, "traffic"))
    return job.run(replay_as_stream(spark, data_dir, "search_log"))


def stream_visit_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each result visit to its originating query within a 10-minute lookback window."""
    job = searches.VisitAttribution(spark, new_scratch_path(spark, "visits"))
    return job.run(
        replay_as_stream(spark, data_dir, "search_log"),
        replay_as_stream(spark, data_dir, "result_visits"),
    )
