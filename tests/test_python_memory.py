"""Tests for Python worker memory usage when running full plans with large Arrow batches."""

import functools
import json
import os
import tracemalloc
import uuid
from contextlib import contextmanager
from itertools import product

import psutil
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from pagetrawl.functions.xml import Field, _parse_record
from pagetrawl.operators.index import build_postings
from pagetrawl.plans import all_plans
from pagetrawl.plans.search import EXAMPLE_QUERY
from pagetrawl.sources.tables import SCHEMAS, create_local_table, table_path

N_PAGES = 400
MAX_WORKING_BYTES = 20 * 2**20
MAX_UNUSED_BYTES = 2 * 2**20


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """Create a dataset of synthetic pages linked in pairs; a single task reads about 12 MB."""
    input_dir = str(tmp_path_factory.mktemp("long_pages"))
    words = ["word" + "".join(letters) for letters in product("abcdefgh", repeat=3)]

    def make_record(doc_id):
        body = " ".join(words[doc_id : doc_id + 40] * 100)
        text = f"{body} [[Page {doc_id ^ 1}]] {EXAMPLE_QUERY if doc_id % 2 else ''}"
        xml = f"<page><title>Page {doc_id}</title><text>{text}</text></page>"
        return {"doc_id": doc_id, "dump_file": "pages.xml", "page_xml": xml}

    # Provide a file for every core and micro-batch so the large file is not repartitioned.
    n_files = max(3, spark.sparkContext.defaultParallelism)
    dump_path = table_path(input_dir, "wiki_dump")
    os.mkdir(dump_path)
    for doc_ids in [range(N_PAGES), *([N_PAGES + i] for i in range(n_files))]:
        records = pa.Table.from_pylist(list(map(make_record, doc_ids)))
        pq.write_table(records, f"{dump_path}/{doc_ids[0]}.parquet")
    row_by_table = {
        "search_queries": (1, EXAMPLE_QUERY),
        "relevance_labels": (1, EXAMPLE_QUERY, 1, 2, "train"),
    }
    for table_name, row in row_by_table.items():
        create_local_table(spark, [row], SCHEMAS[table_name]).write.parquet(
            table_path(input_dir, table_name)
        )
    return input_dir


@pytest.fixture(scope="module")
def calls_by_plan():
    """Cache Python call metrics by plan name so each plan runs only once across tests."""
    return {}


@pytest.fixture
def python_calls(spark, data_dir, calls_by_plan, tmp_path, monkeypatch):
    """Return a plan runner that reports task, worker and peak object and array bytes per Python call.

    ``unused`` is the memory from freed Arrow arrays that the worker still held after the call.
    """
    dataframe_cls = type(spark.range(0))
    map_in_arrow = dataframe_cls.mapInArrow
    arrow_udf = F.arrow_udf

    @contextmanager
    def trace_memory():
        # Creating the first array makes pyarrow import pandas; exclude that from the measurement.
        pa.array([0])
        tracemalloc.start()
        try:
            yield
            task_id = TaskContext.get().taskAttemptId()
            peak_bytes = tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()
        rss_before_release = psutil.Process().memory_info().rss
        pa.default_memory_pool().release_unused()
        unused_bytes = rss_before_release - psutil.Process().memory_info().rss
        metrics = {
            "task": task_id,
            "worker": os.getpid(),
            "peak": peak_bytes,
            "unused": unused_bytes,
        }
        (tmp_path / uuid.uuid4().hex).write_text(json.dumps(metrics))

    def traced_map(df, function, schema):
        def wrapper(batches):
            with trace_memory():
                yield from function(batches)

        return map_in_arrow(df, wrapper, schema)

    def traced_udf(function, schema):
        @functools.wraps(function)
        def wrapper(*columns):
            with trace_memory():
                return function(*columns)

        return arrow_udf(wrapper, schema)

    def run_plan(plan_name):
        if plan_name in calls_by_plan:
            return calls_by_plan[plan_name]
        session = spark.newSession()
        session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "64m")
        assert all_plans()[plan_name](session, data_dir).collect()
        calls_by_plan[plan_name] = [
            json.loads(path.read_text()) for path in tmp_path.iterdir()
        ]
        return calls_by_plan[plan_name]

    monkeypatch.setattr(dataframe_cls, "mapInArrow", traced_map)
    monkeypatch.setattr(F, "arrow_udf", traced_udf)
    return run_plan


def test_peak_memory_does_not_scale_with_vocabulary_size(spark, tmp_path, monkeypatch):
    dataframe_cls = type(spark.range(0))
    map_in_arrow = dataframe_cls.mapInArrow

    def traced_map(df, function, schema):
        def wrapper(batches):
            pa.array([0])
            tracemalloc.start()
            try:
                yield from function(batches)
                (tmp_path / "peak").write_text(str(tracemalloc.get_traced_memory()[1]))
            finally:
                tracemalloc.stop()

        return map_in_arrow(df, wrapper, schema)

    def make_word_expr(id_col):
        return (
            f"concat('word', translate(string({id_col}), '0123456789', 'abcdefghij'))"
        )

    monkeypatch.setattr(dataframe_cls, "mapInArrow", traced_map)
    body_expr = f"repeat(concat({make_word_expr('id')}, ' so it is '), 1000) AS body"
    pages_df = spark.range(N_PAGES, numPartitions=1).selectExpr(
        "id AS doc_id", body_expr
    )
    vocabulary_df = spark.range(0, 400_000, 2).selectExpr(
        f"{make_word_expr('id')} AS term"
    )
    expected_df = spark.range(0, N_PAGES, 2).selectExpr(
        "id", make_word_expr("id"), "1000", "4000", "0.25D"
    )
    assert (
        sorted(build_postings(pages_df, vocabulary=vocabulary_df).collect())
        == expected_df.collect()
    )
    assert int((tmp_path / "peak").read_text()) < MAX_WORKING_BYTES


def test_parser_peak_memory_is_small_multiple_of_record_size():
    line = " ".join(["so it is\xa0said"] * 20)
    record = ("<page><text> " + f"{line}\t&#13;\n " * 4000 + "</text></page>").encode()
    tracemalloc.start()
    try:
        parsed = _parse_record(record, [Field("text", normalize_space=True)])
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert parsed == (" ".join([line] * 4000).encode(), None)
    assert peak_bytes / len(record) < 10
