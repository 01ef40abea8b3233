"""Run a corpus query on a directory of input tables and write the result as Parquet."""

import argparse

from pyspark.sql import SparkSession

from pagetrawl.llm import queries
from pagetrawl.session import build_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.toxicity_scores,
        queries.encoded_documents,
        queries.near_duplicate_groups,
        queries.word_piece_counts,
        queries.archived_pages,
        queries.main_texts,
        queries.repeated_passages,
        queries.balanced_shards,
        queries.quality_verdicts,
        queries.benchmark_overlap,
    )
}


def main(argv: list[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    parser = argparse.ArgumentParser(prog="pagetrawl.llm", description=__doc__)
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument("data_dir")
    parser.add_argument("output_path", help="a folder that does not exist yet")
    arguments = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    QUERIES[arguments.query](spark, arguments.data_dir).write.parquet(
        arguments.output_path
    )


if __name__ == "__main__":
    main()
