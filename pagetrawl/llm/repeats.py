"""Exact substring deduplication with suffix arrays.

A window is a substring of ``width`` bytes within one document. It is a duplicate if an identical
window starts earlier: in a document with a smaller id, or at a lower offset in the same document.

1. Each input partition is split into shards. A shard's suffix array and longest common prefix
   (LCP) lengths identify its internal duplicates, so each shard forwards a window at most once.
2. Comparing all pairs of shards would be quadratic. However, identical windows have the same
   *minimizer* (the ``anchor`` column), the minimum hash of their fixed-length substrings. The
   remaining windows are therefore bucketed by minimizer, skipping runs whose minimizer is unique.
3. Each bucket is split into shards again, in corpus order. Each shard's suffix array is merged
   into the preceding ones by binary search, and any window already present is a duplicate.

Hashes are only used for partitioning; every duplicate is verified by comparing bytes.
"""

import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    decode,
    encode,
    explode,
    inline,
    length,
    lit,
    pmod,
    regexp_replace,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from pagetrawl.functions.arrays import splitmix64, concat_ranges, run_start_mask
from pagetrawl.llm.batches import (
    bytes_and_offsets,
    limit_batch_size,
    split_batch_by_key,
)
from pagetrawl.llm.frames import (
    evaluate_once,
    select_texts_with_id,
    null_to_empty,
    materialize_lookup_table,
    store,
    materialize_and_cleanup,
)
from pagetrawl.llm.suffix_arrays import MAX_BYTES, SortedWindows, sliding_values

WINDOW_BYTES = 100
SHARD_BYTES = 2**18
SHARDS_PER_BUCKET = 8
_RUN_SCHEMA = "doc_id bigint, start bigint, n_windows bigint"
# Matches a truncated UTF-8 character at either end of a byte string decoded as Latin-1.
_PARTIAL_UTF8_PATTERN = r"\A[\x80-\xBF]+|(?:[\xC0-\xDF]|[\xE0-\xEF][\x80-\xBF]?|[\xF0-\xF7][\x80-\xBF]{0,2})\z"


def repeated_spans(
    docs: DataFrame, width: int = WINDOW_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return ``doc_id`` and the sorted, maximal byte ``spans`` (start, end) of duplicate windows.

    Documents without duplicates are omitted, including null and empty texts. Rows with a null id
    are ignored. Duplicate rows count as one document and do not match each other. Texts may be
    of any length.
    """
    if not (0 < width <= shard_bytes and 2 * shard_bytes + width <= MAX_BYTES):
        raise ValueError(
            "windows must fit into shards, and two shards into a suffix array"
        )
    texts = select_texts_with_id(docs).selectExpr(
        "doc_id", "cast(text AS binary) AS bytes"
    )
    runs, metrics = materialize_and_cleanup(
        docs.sparkSession,
        lambda: _candidate_runs(texts, width, shard_bytes),
        n_bytes=f"sum(if(n_salts > 1, n_windows * {width}, n_salts * (n_windows + {width})))",
    )
    intra_shard = runs.filter("anchor IS NULL").drop("anchor", "n_salts")
    chunks = _extract_run_bytes(texts, runs.filter("anchor IS NOT NULL"), width)
    cross_shard = _find_cross_shard_repeats(
        chunks, metrics["n_bytes"] or 0, width, shard_bytes
    )
    return materialize_lookup_table(
        _merge_overlapping_runs(intra_shard.unionByName(cross_shard), width),
        "48 + 32 * size(spans)",
    )


def remove_repeats(
    docs: DataFrame, width: int = WINDOW_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove the duplicate spans found by :func:`repeated_spans` from each document.

    Returns each input row as the struct ``record``, with ``spans``, ``kept_bytes`` and
    ``kept_text``. ``kept_bytes`` holds exactly the bytes outside the spans. ``kept_text`` also
    drops characters split by a span boundary, so it is valid UTF-8. If there are no spans, it is
    the original text, even when null.
    """
    spans = repeated_spans(docs, width, shard_bytes)
    records = docs.select(struct("*").alias("record"), col("doc_id").cast("long"))
    text = col("record.text")
    has_no_spans = col("spans").isNull()
    data = null_to_empty(text).cast("binary")
    segments = evaluate_once(
        data, lambda data: _bytes_outside_spans(data, col("spans"))
    )
    trimmed = transform(
        segments, lambda s: regexp_replace(s, _PARTIAL_UTF8_PATTERN, "")
    )

    def join_bytes(segments: Column) -> Column:
        return encode(array_join(segments, ""), "ISO-8859-1")

    return records.join(spans, "doc_id", "left").select(
        "record",
        coalesce("spans", array()).alias("spans"),
        when(has_no_spans, data).otherwise(join_bytes(segments)).alias("kept_bytes"),
        when(has_no_spans, text)
        .otherwise(join_bytes(trimmed).cast("string"))
        .alias("kept_text"),
    )


def _bytes_outside_spans(data: Column, spans: Column) -> Column:
    """Return the byte segments before, between and after the spans, as Latin-1 strings."""
    return zip_with(
        array_prepend(spans["end"], lit(0).cast("long")),
        array_append(spans["start"], length(data).cast("long")),
        lambda start, end: decode(
            substring(data, start + 1, end - start), "ISO-8859-1"
        ),
    )


class _Shard:
    """Rows of ``(doc_id, start, piece)`` in corpus order, indexed as a single byte string."""

    def __init__(self, batch: pa.RecordBatch, width: int):
        self.doc_ids = batch["doc_id"].to_numpy()
        starts = batch["start"].to_numpy()
        self.data, self.cuts = bytes_and_offsets(batch["piece"])
        self._shifts = starts - self.cuts[:-1]
        self.is_start = np.ones(len(self.data), bool)
        self.is_start[
            concat_ranges(self.cuts[1:] - width + 1, np.full(len(batch), width - 1))
        ] = False
        bases = splitmix64(self.doc_ids.view(np.uint64)).view(np.int64) + self._shifts
        origins = np.repeat(bases, np.diff(self.cuts)) + np.arange(len(self.data))
        self.windows, duplicates = SortedWindows.of_shard(
            self.data, origins, self.is_start, width
        )
        self.is_repeat = np.zeros(len(self.data), bool)
        self.is_repeat[duplicates] = True

    def runs(self, mask: np.ndarray, *keys: np.ndarray) -> tuple[np.ndarray, dict]:
        """Run-length encode the consecutive windows that ``mask`` selects and that have equal keys.

        Returns each run's start offset in the shard, and the runs as a dict of columns.
        """
        is_run_start = np.logical_or.reduce(
            [run_start_mask(key) for key in (mask, *keys)]
        )
        is_run_start[self.cuts[:-1]] = True
        offsets = np.flatnonzero(is_run_start)
        lengths = np.diff(offsets, append=len(is_run_start))[mask[offsets]]
        offsets = offsets[mask[offsets]]
        row_idx = np.searchsorted(self.cuts, offsets, "right") - 1
        starts = offsets + self._shifts[row_idx]
        return offsets, {
            "doc_id": self.doc_ids[row_idx],
            "start": starts,
            "n_windows": lengths,
        }


def _window_minimizers(data: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum k-gram hash of the window at each offset, with k about ``width / 3``."""
    k = min(8, max(1, width // 3))
    padded = np.append(data, np.zeros(width, np.uint8))
    hashes = splitmix64(sliding_values(padded, "<u8") << 8 * (8 - k))
    while 2 * k <= width // 3:
        hashes = hashes[:-k] * (splitmix64(np.array([k], np.uint64)) | 1) + hashes[k:]
        k *= 2
    n_compared, n_kgrams = 1, width - k + 1
    while step := min(n_compared, n_kgrams - n_compared):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        n_compared += step
    return hashes[: len(data)].view(np.int64)


def _scan_shards(texts: DataFrame, width: int, shard_bytes: int) -> DataFrame:
    """Return all windows as runs with their ``anchor``, which is null for intra-shard repeats."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in limit_batch_size(batches, "piece", shard_bytes):
            shard = _Shard(
                batch.sort_by([("doc_id", "ascending"), ("start", "ascending")]), width
            )
            minimizers = _window_minimizers(shard.data, width)
            minimizers[shard.is_repeat] = 0
            offsets, runs = shard.runs(shard.is_start, shard.is_repeat, minimizers)
            anchor = pa.array(minimizers[offsets], mask=shard.is_repeat[offsets])
            yield pa.record_batch(runs | {"anchor": anchor})

    starts = sequence(lit(0).cast("long"), length("bytes") - width, lit(shard_bytes))
    chunk = substring("bytes", col("start") + 1, shard_bytes + width - 1)
    chunks = texts.filter(length("bytes") >= width).withColumn("start", explode(starts))
    return chunks.select("doc_id", "start", chunk.alias("piece")).mapInArrow(
        scan_partition, f"{_RUN_SCHEMA}, anchor bigint"
    )


def _candidate_runs(texts: DataFrame, width: int, shard_bytes: int) -> DataFrame:
    """Return the runs that are intra-shard duplicates or share a minimizer with another run.

    For the latter, ``n_salts`` is the number of buckets that the minimizer's runs could fill.
    """
    runs, _ = store(_scan_shards(texts, width, shard_bytes))
    shared_anchors = (
        runs.filter("anchor IS NOT NULL").groupBy("anchor").count().filter("count > 1")
    )
    n_salts = ceil(col("count") * 2 * width / (SHARDS_PER_BUCKET * shard_bytes))
    shared_anchors, _ = store(shared_anchors.select("anchor", n_salts.alias("n_salts")))
    intra_shard = runs.filter("anchor IS NULL")
    return runs.join(shared_anchors, "anchor").unionByName(
        intra_shard, allowMissingColumns=True
    )


def _extract_run_bytes(texts: DataFrame, runs: DataFrame, width: int) -> DataFrame:
    """Attach the bytes of each run as ``piece``.

    To avoid skew, runs with a hot minimizer are exploded into single windows keyed by salted hash.
    """
    run = struct("anchor", "start", "n_windows", "n_salts")
    runs_by_doc = runs.repartition("doc_id").groupBy("doc_id")
    salted = col("n_salts") > 1
    offsets = sequence(lit(0), when(salted, col("n_windows") - 1).otherwise(0))
    n_bytes = when(salted, width).otherwise(col("n_windows") + width - 1)
    salt = pmod(xxhash64("doc_id"), "n_salts")
    return (
        texts.join(runs_by_doc.agg(collect_list(run).alias("runs")), "doc_id")
        .select("doc_id", "bytes", inline("runs"))
        .withColumn("step", explode(offsets))
        .withColumn("start", col("start") + col("step"))
        .withColumns(
            {"piece": substring("bytes", col("start") + 1, n_bytes), "salted": salted}
        )
        .withColumn(
            "anchor", when(salted, xxhash64("piece", salt)).otherwise(col("anchor"))
        )
    )


def _find_cross_shard_repeats(
    chunks: DataFrame, n_bytes: int, width: int, shard_bytes: int
) -> DataFrame:
    """Return the runs duplicated across shards. A second pass deduplicates across salts."""
    first_pass, metrics = store(
        _find_bucket_repeats(chunks, n_bytes, width, shard_bytes),
        n_windows="count(piece)",
    )
    duplicates = first_pass.filter("piece IS NULL")
    if metrics["n_windows"]:
        unsalted_columns = {"anchor": xxhash64("piece"), "salted": lit(False)}
        candidates = first_pass.filter("piece IS NOT NULL").withColumns(
            unsalted_columns
        )
        duplicates = duplicates.unionByName(
            _find_bucket_repeats(
                candidates, metrics["n_windows"] * width, width, shard_bytes
            )
        )
    return duplicates.drop("piece")


def _find_bucket_repeats(
    chunks: DataFrame, n_bytes: int, width: int, shard_bytes: int
) -> DataFrame:
    """Return the runs duplicated within their bucket, with a null ``piece``.

    Salted windows that are not duplicates are also returned, with their ``piece`` set.
    """
    n_buckets = max(1, math.ceil(n_bytes / (SHARDS_PER_BUCKET * shard_bytes)))

    def merge_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards = limit_batch_size(_split_by_bucket(batches), "piece", shard_bytes)
        for _, bucket in groupby(shards, lambda batch: batch["bucket"][0]):
            seen_windows = None
            for batch in bucket:
                shard = _Shard(batch, width)
                if seen_windows is None:
                    seen_windows = shard.windows
                else:
                    shard.is_repeat[seen_windows.merge(shard.windows)] = True
                offsets, runs = shard.runs(shard.is_repeat)
                yield pa.record_batch(
                    runs | {"piece": pa.nulls(len(offsets), pa.binary())}
                )
                is_unresolved = (
                    batch["salted"].to_numpy(False) & ~shard.is_repeat[shard.cuts[:-1]]
                )
                if is_unresolved.any():
                    unresolved = batch.filter(is_unresolved).select(
                        ["doc_id", "start", "piece"]
                    )
                    yield unresolved.add_column(
                        2, "n_windows", pa.repeat(1, len(unresolved))
                    )

    n_partitions = int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket = pmod(xxhash64("anchor"), lit(n_buckets)).alias("bucket")
    return (
        chunks.select(bucket, "doc_id", "start", "piece", "salted")
        .repartitionById(min(n_buckets, n_partitions), col("bucket").cast("int"))
        .sortWithinPartitions("bucket", "doc_id", "start")
        .mapInArrow(merge_shards, f"{_RUN_SCHEMA}, piece binary")
    )


def _split_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from split_batch_by_key(batch, batch["bucket"].to_numpy())


def _merge_overlapping_runs(runs: DataFrame, width: int) -> DataFrame:
    """Merge each document's overlapping or adjacent runs into byte spans."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        runs.withColumn("end", col("start") + col("n_windows") + width - 1)
        .withColumn("after_gap", col("start") > prev_max_end)
        .withColumn("span_no", count_if("after_gap").over(doc_window))
        .groupBy("doc_id", "span_no")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy("doc_id")
        .agg(sort_array(collect_list("span")).alias("spans"))
    )
