"""Index, rank and search a collection of linked wiki pages with Spark."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from pagetrawl.functions.scoring import HITS_PER_QUERY
from pagetrawl.jobs import indexing, search, serving, updates
from pagetrawl.plans import all_plans
from pagetrawl.session import build_session
from pagetrawl.sources import files
from pagetrawl.sources.tables import SCHEMAS, read_parquet, table_path
from pagetrawl.streaming import pages, searches
from pagetrawl.streaming.feeds import read_file_stream

# Maps each streaming job name to its class and source tables.
STREAMS = {
    "index": (pages.PageIndexer, ["wiki_dump"]),
    "edits": (pages.LatestEdits, ["page_edits"]),
    "backlinks": (pages.BacklinkCounter, ["page_edits"]),
    "alerts": (pages.QueryAlerts, ["page_edits"]),
    "search": (searches.LiveSearch, ["search_log"]),
    "trends": (searches.TrendingTerms, ["search_log"]),
    "traffic": (searches.TrafficMonitor, ["search_log"]),
    "sessions": (searches.Sessionizer, ["search_log"]),
    "visits": (searches.VisitAttribution, ["search_log", "result_visits"]),
}
# Readers for the static input (--base) that some streaming jobs also require.
_STREAM_BASE_READERS = {
    "backlinks": lambda spark, path: read_parquet(spark, path, "wiki_dump"),
    "alerts": lambda spark, path: read_parquet(spark, path, "search_queries"),
    "search": search.open_corpus,
}


def _load_exports(
    spark: SparkSession, tables_path: str, export_paths: list[str]
) -> None:
    """Overwrite the serving tables from export directories, assigning sequential ids from 0."""
    serving.load_folders(spark, dict(enumerate(export_paths)), tables_path)


def _load_export_lines(spark: SparkSession, tables_path: str, lines_path: str) -> None:
    """Overwrite the serving tables with the exports in an export_lines table."""
    files.validate_output_paths(spark, [lines_path], [tables_path])
    serving.load_lines(read_parquet(spark, lines_path, "export_lines"), tables_path)


def _merge_exports(spark: SparkSession, tables_path: str, merged_path: str) -> None:
    """Merge all loaded exports into one index and write the mapping from old to new ids."""
    files.validate_output_paths(spark, [tables_path], [merged_path])
    serving.merge_exports(serving.open_tables(spark, tables_path), merged_path)


def _search(spark: SparkSession, tables_path: str, query: str, hits: int) -> None:
    """Print the top hits for a query; exit with status 1 if there are none."""
    results = search.search(spark, tables_path, query, hits).collect()
    for hit in results:
        print(f"{hit.hit_no}. {hit.title} (score {hit.score})")
        for snippet in hit.snippets or []:
            print(f"     {snippet}")
    if not results:
        raise SystemExit(1)


def _answer_search_queries(
    spark: SparkSession, tables_path: str, queries_path: str, hits_path: str, hits: int
) -> None:
    """Write the top hits for each row of a search_queries table."""
    files.validate_output_paths(spark, [tables_path, queries_path], [hits_path])
    queries = read_parquet(spark, queries_path, "search_queries")
    files.overwrite_table(search.search_folder(tables_path, queries, hits), hits_path)


def _run_end_to_end(
    spark: SparkSession, dump_path: str, queries_path: str, output_path: str
) -> None:
    """Export a dump, load it and answer a search_queries table, writing to one directory."""
    files.validate_output_paths(spark, [queries_path], [output_path])
    queries = read_parquet(spark, queries_path, "search_queries")
    search.search_dump(spark, dump_path, queries, output_path)


def _run_stream(
    spark: SparkSession,
    job: str,
    store_path: str,
    folders: list[str],
    base_path: str | None,
    every: str | None,
    files_per_batch: int | None,
) -> None:
    """Update a store from a stream of Parquet files, resuming where the previous run stopped."""
    job_class, tables = STREAMS[job]
    if len(folders) != len(tables):
        raise SystemExit(f"{job} follows one folder for each of: {', '.join(tables)}")
    if job in _STREAM_BASE_READERS and not base_path:
        raise SystemExit(f"{job} needs --base")
    static_inputs = (
        [_STREAM_BASE_READERS[job](spark, base_path)]
        if job in _STREAM_BASE_READERS
        else []
    )
    streaming_job = job_class(spark, store_path, *static_inputs)
    streams = [
        read_file_stream(spark, *source, files_per_batch)
        for source in zip(folders, tables)
    ]
    streaming_job.start(*streams, every=every).awaitTermination()


def _run_report(
    spark: SparkSession,
    plan: str,
    data_dir: str,
    output_path: str,
    keep_path: str | None,
) -> None:
    """Run a predefined query on a directory of input tables and write the result."""
    plan_func = all_plans()[plan]
    plan_kwargs = {"keep_path": keep_path} if keep_path else {}
    if not plan_kwargs.keys() <= inspect.signature(plan_func).parameters.keys():
        raise SystemExit(f"{plan} has nothing to --keep")
    input_paths = [table_path(data_dir, name) for name in SCHEMAS]
    files.validate_output_paths(
        spark, input_paths, [output_path, *plan_kwargs.values()]
    )
    files.overwrite_table(plan_func(spark, data_dir, **plan_kwargs), output_path)


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pagetrawl", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action: Callable, *arguments: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=_docstring_summary(action),
            description=inspect.getdoc(action),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(action=action)
        for argument in arguments:
            subparser.add_argument(argument)
        return subparser

    preprocess = add_command(
        "preprocess",
        indexing.preprocess,
        "dump_path",
        "raw_path",
        "title_map_path",
        "id_map_path",
    )
    preprocess.add_argument("--quarantine", dest="quarantine_path")
    add_command("index", indexing.index_documents, "documents_path", "index_path")
    add_command("rank", indexing.rank, "dump_path", "title_map_path", "rank_path")
    export = add_command("export", indexing.export_dump, "dump_path", "export_path")
    for subparser in (preprocess, export):
        subparser.add_argument(
            "--strict", action="store_true", help="fail on a malformed record"
        )

    add_command("load", _load_exports, "tables_path").add_argument(
        "export_paths", nargs="+"
    )
    add_command("load-lines", _load_export_lines, "tables_path", "lines_path")
    add_command("merge", _merge_exports, "tables_path", "merged_path")
    add_command("corpus", search.build_corpus, "dump_path", "corpus_path")
    for subparser in (
        add_command("search", _search, "tables_path", "query"),
        add_command(
            "answer", _answer_search_queries, "tables_path", "queries_path", "hits_path"
        ),
    ):
        subparser.add_argument(
            "--hits", type=int, default=HITS_PER_QUERY, help="pages per query"
        )
    add_command("run", _run_end_to_end, "dump_path", "queries_path", "output_path")

    add_command(
        "update", updates.update_stores, "dump_path", "edits_path", "stores_path"
    )
    add_command(
        "update-documents",
        updates.update_documents,
        "dump_path",
        "edits_path",
        "store_path",
    )
    add_command(
        "update-index", updates.update_index, "dump_path", "edits_path", "store_path"
    )
    add_command(
        "update-ranks", updates.update_ranks, "dump_path", "edits_path", "store_path"
    )

    stream = add_command("stream", _run_stream)
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument("store_path")
    stream.add_argument("folders", nargs="+")
    stream.add_argument(
        "--base",
        dest="base_path",
        help="dump (backlinks), saved queries (alerts), corpus (search)",
    )
    stream.add_argument(
        "--every", help="such as '1 minute'; without it, stop when caught up"
    )
    stream.add_argument("--files-per-batch", type=int)

    plans = all_plans()
    report = add_command("report", _run_report)
    report.epilog = "\n".join(
        f"{name}: {_docstring_summary(plan)}" for name, plan in plans.items()
    )
    report.add_argument("plan", choices=plans, metavar="plan")
    report.add_argument("data_dir")
    report.add_argument("output_path")
    report.add_argument(
        "--keep", dest="keep_path", help="where its model or keyed table goes"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    arguments = vars(_parser().parse_args(argv))
    logging.basicConfig(format="%(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    action = arguments.pop("action")
    action(SparkSession.getActiveSession() or build_session(), **arguments)
