"""Parquet tables from which keys can be fetched without reading the rest.

Files are sorted by key, so a lookup skips most of their pages. A large table is also split into
``shard=`` folders by the first digits of the key's hash, so a lookup opens one folder per key.
"""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, lpad, substring, xxhash64

from pagetrawl.sources.files import HIGH_COMPRESSION_CODEC, overwrite_table
from pagetrawl.sources.scratch import materialize_with_metrics
from pagetrawl.sources.tables import create_local_table

MIN_SHARD_BYTES = 256 * 2**20
MAX_SHARD_DIGITS = 4
# Up to this many keys become a filter on the files' pages; more are joined to their shards.
MAX_LITERAL_KEYS = 1000
SHARD_COLUMN = "shard"


def _compute_shard(key: str, n_digits: int) -> Column:
    """The first hexadecimal digits of a key's hash, after a letter that keeps folder names text."""
    digits = lpad(F.hex(xxhash64(col(key).cast("string"))), 16, "0")
    return concat(lit("x"), substring(digits, 1, n_digits))


def _choose_shard_digits(expected_bytes: int) -> int:
    return min(
        MAX_SHARD_DIGITS, int(math.log(max(1, expected_bytes / MIN_SHARD_BYTES), 16))
    )


def repartition_by_shard(
    rows: DataFrame, key: str, expected_bytes: int, *order: str
) -> DataFrame:
    """Rows with their ``shard``, arranged for writing; a small table is the one shard ``x``.

    The rows of a hot key are written by many tasks, so its shard simply has more files.
    """
    n_digits = _choose_shard_digits(expected_bytes)
    sharded = rows.withColumn(SHARD_COLUMN, _compute_shard(key, n_digits))
    dealt = sharded.hint("rebalance", SHARD_COLUMN) if n_digits else sharded
    return dealt.sortWithinPartitions(SHARD_COLUMN, key, *order)


def write_keyed(
    rows: DataFrame, path: str, key: str, expected_bytes: int, *order: str
) -> DataFrame:
    """Replace a keyed table and return its stored rows, with their ``shard`` if it has several.

    In a file, the rows of one key are sorted by the columns in ``order``.
    """
    if not _choose_shard_digits(expected_bytes):
        return overwrite_table(
            rows.sortWithinPartitions(key, *order), path, codec=HIGH_COMPRESSION_CODEC
        )
    return overwrite_table(
        repartition_by_shard(rows, key, expected_bytes, *order),
        path,
        SHARD_COLUMN,
        HIGH_COMPRESSION_CODEC,
    )


def _prune_shards(table: DataFrame, shards: Iterable[str]) -> DataFrame:
    """Prune a table to some of the finest shards, or to the coarser ones that hold them."""
    if SHARD_COLUMN not in table.columns:
        return table
    names = {"x"} | {
        shard[:length] for shard in shards for length in range(2, len(shard) + 1)
    }
    return table.filter(
        f"{SHARD_COLUMN} IN ({', '.join(map(repr, sorted(names)))})"
    ).drop(SHARD_COLUMN)


def _build_in_predicate(key: str, values: Iterable[int | str | None]) -> str:
    """SQL for a filter on literal keys. As columns, each would cost calls into the JVM."""
    literals = [
        f"string(X'{value.encode().hex()}')" if isinstance(value, str) else str(value)
        for value in values
        if value is not None
    ]
    return f"{key} IN ({', '.join(literals)})" if literals else "false"


def fetch_by_keys(table: DataFrame, key: str, values: Sequence) -> DataFrame:
    """The rows of a keyed table that have one of a few keys; planning this runs no job."""
    keys = create_local_table(
        table.sparkSession, zip(values), f"key {dict(table.dtypes)[key]}"
    )
    shards = [
        shard
        for (shard,) in keys.select(_compute_shard("key", MAX_SHARD_DIGITS)).collect()
    ]
    return _prune_shards(table, shards).filter(_build_in_predicate(key, values))


class KeySet:
    """The distinct values of one column, stored as ``keys``, to be fetched from keyed tables."""

    def __init__(self, rows: DataFrame, column: str):
        self.column = column
        keys = (
            rows.select(column)
            .distinct()
            .withColumn(SHARD_COLUMN, _compute_shard(column, MAX_SHARD_DIGITS))
        )
        stored, totals = materialize_with_metrics(
            keys, n="count(*)", shards=f"collect_set({SHARD_COLUMN})"
        )
        self.keys = stored.drop(SHARD_COLUMN)
        self._shards = totals["shards"]
        self._literals = None
        if totals["n"] <= MAX_LITERAL_KEYS:
            self._literals = [key for (key,) in self.keys.collect()]

    def rows_of(self, table: DataFrame) -> DataFrame:
        """The rows of a table that have one of the keys. Only their shards are read."""
        table = _prune_shards(table, self._shards)
        if self._literals is None:
            return table.join(self.keys, self.column, "left_semi")
        return table.filter(_build_in_predicate(self.column, self._literals))
