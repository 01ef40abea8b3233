"""Read and write web archives (WARC) as a chunked record table.

A record consists of :class:`Chunk` rows ``(record_id, chunk_no, data, ...)``. Tasks stream these to
and from ``.warc.gz`` files with incremental digests, so a payload of any size only needs memory for
one chunk. Archives can be stored on any file system that both Hadoop and pyarrow support.
"""

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, count
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    expr,
    format_string,
    least,
    length,
    lit,
    nullif,
    replace,
    sequence,
    sha1,
    substring,
    substring_index,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pagetrawl.llm.batches import limit_batch_size
from pagetrawl.llm.frames import null_to_empty, materialize_lookup_table, store
from pagetrawl.llm.warc_format import (
    CHUNK_SCHEMA,
    Chunk,
    WarcError,
    read_chunks,
    write_record,
)
from pagetrawl.sources.files import resolve_path, resolve_path_in_task

CHUNK_BYTES = 64 * 2**10
MIN_REVISIT_BYTES = 1000
ARCHIVE_BYTES = 2**30
_BATCH_BYTES = 4 * 2**20
_ID_PREFIX = "urn:pagetrawl:page:"
_PAYLOAD_KEY = ["page_id", "variant"]
_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def parse_page_id(record_id: Column | str) -> Column:
    """Extract the page id from a record id generated by :func:`page_chunks`."""
    return substring_index(record_id, ":", -1).try_cast("long")


def page_chunks(
    pages: DataFrame,
    fetched_at: datetime | None = None,
    chunk_bytes: int = CHUNK_BYTES,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> DataFrame:
    """Convert each ``(page_id, url, html)`` row to a WARC record of consecutive chunks.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the largest page id gets the
    response record, and the others get revisit records that refer to it. Null html is an empty
    payload. A missing url becomes ``about:blank``, and spaces, tabs and line breaks in a url are
    percent-encoded. Duplicate rows produce duplicate records, and rows with a null id are dropped.
    A record id includes the page id and payload hash, so different payloads with the same page id
    become separate records.
    """
    fetch_time = (fetched_at or datetime.now(UTC)).astimezone(UTC)
    prefix = concat(
        lit(f"{_ID_PREFIX}{fetch_time:%Y%m%d%H%M%S%f}:"), F.hex("variant"), lit(":")
    )
    payloads = (
        pages.where("page_id IS NOT NULL")
        .select("page_id", "url", null_to_empty("html").cast("binary").alias("payload"))
        .withColumn("variant", xxhash64("payload"))
    )
    is_revisit = col("original").isNotNull()
    records = payloads.join(
        _find_revisits(payloads, min_revisit_bytes), _PAYLOAD_KEY, "left"
    ).select(
        concat(prefix, "page_id").alias("record_id"),
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _target_uri(col("url")).alias("target_uri"),
        lit(f"{fetch_time:%Y-%m-%dT%H:%M:%SZ}").alias("date"),
        lit("application/http; msgtype=response").alias("content_type"),
        format_string(_HTTP_HEADER, length("payload"))
        .cast("binary")
        .alias("http_header"),
        concat(prefix, "original").alias("refers_to"),
        when(is_revisit, 0)
        .otherwise(length("payload"))
        .cast("long")
        .alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
        "payload",
    )
    last_chunk = expr(f"greatest(payload_bytes - 1, 0) DIV {chunk_bytes}")
    n_bytes = least("payload_bytes", lit(chunk_bytes))
    return (
        records.withColumn(
            "chunk_no", explode(sequence(lit(0).cast("long"), last_chunk))
        )
        .withColumn(
            "data", substring("payload", col("chunk_no") * chunk_bytes + 1, n_bytes)
        )
        .withColumn("is_last", col("chunk_no") == last_chunk)
        .drop("payload")
    )


def _target_uri(url: Column) -> Column:
    for character in " \t\r\n":
        url = replace(url, lit(character), lit(quote(character)))
    return coalesce(nullif(url, lit("")), lit("about:blank"))


def _find_revisits(payloads: DataFrame, min_bytes: int) -> DataFrame:
    """Find each revisit's ``original`` by SHA-256, as SHA-1 is open to collision attacks."""
    candidates = payloads.where(length("payload") >= min_bytes)
    digests, _ = store(
        candidates.selectExpr(*_PAYLOAD_KEY, "unhex(sha2(payload, 256)) AS digest")
    )
    duplicates = (
        digests.groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.min("page_id").alias("earliest"))
        .where("earliest < original")
    )
    revisits = digests.join(store(duplicates)[0], "digest").where("page_id < original")
    return materialize_lookup_table(
        revisits.groupBy(_PAYLOAD_KEY).agg(F.max("original").alias("original")), "48"
    )


def restore_record_order(chunks: DataFrame) -> DataFrame:
    """Deduplicate, co-locate and sort each record's chunks, e.g. after a write or a join."""
    deduplicated = chunks.repartition("record_id").dropDuplicates(
        ["record_id", "chunk_no"]
    )
    return deduplicated.sortWithinPartitions("record_id", "chunk_no")


def write_archives(
    chunks: DataFrame,
    directory: str,
    archive_bytes: int = ARCHIVE_BYTES,
    compression_level: int = 3,
) -> DataFrame:
    """Write records to a new directory and return the ``path`` and ``n_bytes`` of each archive.

    The chunks of a record must be consecutive; see :func:`restore_record_order`. Each task attempt
    writes its own files, and only files from successful attempts are listed in the manifest stored
    in the directory. An executor failure therefore neither loses nor duplicates records.
    """
    spark = chunks.sparkSession
    file_system, output_path = resolve_path(spark, directory)
    if file_system.exists(output_path):
        raise FileExistsError(directory)
    file_system.mkdirs(output_path)
    uri = output_path.toUri().toASCIIString()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            Chunk(*row)
            for batch in limit_batch_size(batches, "data", _BATCH_BYTES)
            for row in zip(
                *(column.to_numpy(zero_copy_only=False) for column in batch.columns)
            )
        )
        attempt_prefix = (
            f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}"
        )
        first_chunk = next(rows, None)
        for file_no in count():
            if first_chunk is None:
                return
            path = f"{uri}/{attempt_prefix}-{file_no:04d}.warc.gz"
            arrow_fs, fs_path = resolve_path_in_task(path)
            with arrow_fs.open_output_stream(
                fs_path, compression=None, buffer_size=2**20
            ) as sink:
                while first_chunk and sink.tell() < archive_bytes:
                    write_record(chain([first_chunk], rows), sink, compression_level)
                    first_chunk = next(rows, None)
                n_bytes = sink.tell()
            yield pa.record_batch({"path": [path], "n_bytes": [n_bytes]})

    manifest = chunks.select(*Chunk._fields[:-1]).mapInArrow(
        write_partition, "path string, n_bytes bigint"
    )
    manifest.write.parquet(f"{directory}/manifest")
    return list_archives(spark, directory)


def list_archives(spark: SparkSession, directory: str) -> DataFrame:
    """List archives from the manifest, falling back to all ``*.warc`` and ``*.warc.gz`` files."""
    file_system, manifest_path = resolve_path(spark, f"{directory}/manifest")
    if file_system.exists(manifest_path):
        return spark.read.schema("path string, n_bytes bigint").parquet(
            f"{directory}/manifest"
        )
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    files = reader.option("recursiveFileLookup", True).load(directory)
    return files.selectExpr("_metadata.file_path AS path", "length AS n_bytes")


def read_archives(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read the archives at ``path`` into a chunked record table, failing on a corrupt archive."""
    schema = to_arrow_schema(StructType.fromDDL(CHUNK_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            arrow_fs, fs_path = resolve_path_in_task(path)
            with arrow_fs.open_input_stream(fs_path, compression=None) as source:
                try:
                    yield from _chunks_to_batches(
                        read_chunks(source, chunk_bytes), schema
                    )
                except WarcError as error:
                    raise WarcError(f"{path}: {error}") from error

    paths = archives.select("path")
    return paths.repartitionByRange(max(1, paths.count()), "path").mapInArrow(
        read_partition, CHUNK_SCHEMA
    )


def _chunks_to_batches(
    chunks: Iterator[Chunk], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for first_chunk in chunks:
        rows, n_bytes = [], 0
        for chunk in chain([first_chunk], chunks):
            rows.append(chunk)
            if (n_bytes := n_bytes + len(chunk.data) + 1024) >= _BATCH_BYTES:
                break
        yield pa.record_batch([list(column) for column in zip(*rows)], schema=schema)


def summarise_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record read, with the actual size and SHA-1 of its payload.

    A revisit takes both from the record it refers to, or null if that is missing. ``intact`` is
    true if the computed digest matches the declared one, and null if either is unknown.
    """
    records, _ = store(chunks.where("is_last").drop("data"))
    originals = (
        records.where("NOT record_type <=> 'revisit'")
        .selectExpr(
            "record_id AS holder",
            "payload_bytes AS n_bytes",
            "running_digest AS digest",
        )
        .dropDuplicates(["holder"])
    )
    original_id = expr("if(record_type = 'revisit', refers_to, record_id)")
    return (
        records.withColumn("holder", original_id)
        .join(store(originals)[0], "holder", "left")
        .selectExpr(
            "record_id",
            "record_type",
            "target_uri",
            "refers_to",
            "chunk_no + 1 AS n_chunks",
            "n_bytes AS payload_bytes",
            "digest AS payload_digest",
            "digest = payload_digest AS intact",
        )
    )
