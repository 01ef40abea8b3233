"""Small test tables for the corpus operators. All texts are synthetic."""

import os
import random

import pyarrow.parquet as pq

from pagetrawl.sources.tables import create_local_table

# Column names the operators also use, included to test for name collisions.
CONFLICTING_COLUMNS = (
    "record spans score kept count start label band words chunk_no site shard".split()
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "\x00 \x7f",
    "Ünï\u00a0日本語 😀 \U00013000",
    "a\nb\n\na",
]


def add_conflicting_columns(df):
    return df.selectExpr("*", *(f"'extra' AS {name}" for name in CONFLICTING_COLUMNS))


def documents(spark, rows, n_partitions=3):
    """Create a repartitioned ``(doc_id, text)`` DataFrame with conflicting extra columns."""
    df = create_local_table(spark, rows, "doc_id bigint, text string")
    return add_conflicting_columns(df.repartition(n_partitions))


def random_words(seed, count, vocabulary=5000):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def random_text(seed, count, vocabulary=5000):
    return " ".join(random_words(seed, count, vocabulary))


def get_sample_dir(scale="sf0.01"):
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def read_sample_rows(name, *columns, scale="sf0.01"):
    table = pq.read_table(
        f"{get_sample_dir(scale)}/{name}.parquet", columns=list(columns)
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)
