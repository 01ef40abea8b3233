"""SentencePiece encoding and decoding, with large documents distributed across tasks.

Documents longer than one chunk are split at fixed offsets, regardless of word boundaries. Each
chunk yields a transfer matrix between its boundary states. A max-plus scan over a document's
matrices resolves those states, and each chunk is then encoded between its entry and exit states.
The token ids match those produced by encoding the whole text at once.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_sort,
    collect_list,
    explode,
    flatten,
    lit,
    octet_length,
    sequence,
    struct,
    xxhash64,
)

from pagetrawl.llm.batches import limit_batch_size
from pagetrawl.llm.frames import materialize_lookup_table, store, select_texts
from pagetrawl.llm.piece_codec import PieceCodec, viterbi_states

CHUNK_CHARS = 16_384
_BATCH_BYTES = 4 * 2**20
_BATCH_TOKENS = 2**18
_DOCUMENT_KEY = ["doc_id", "text_hash"]
_CHUNK_KEY_SCHEMA = "doc_id bigint, text_hash bigint, chunk_no bigint"


def encode_documents(
    docs: DataFrame,
    model: bytes,
    chunk_chars: int = CHUNK_CHARS,
    decode_again: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` (Spark's xxhash64) and ``token_ids`` for each input row.

    Null and empty texts produce no tokens. Duplicate rows and rows with a null id are encoded
    normally. Without byte fallback, a run of unknown characters that spans chunks produces an
    unknown token in each chunk. ``decode_again`` also decodes the ids as they are produced, adding
    the same ``text`` column as :func:`decode_documents`.
    """
    codec = PieceCodec(model)
    if chunk_chars < codec.longest_piece:
        raise ValueError("a chunk must be at least as long as the longest piece")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in limit_batch_size(batches, "text", _BATCH_BYTES):
            token_ids = codec.segment(codec.normalise(batch["text"]))
            encoded = batch.select(_DOCUMENT_KEY).append_column("token_ids", token_ids)
            yield _with_decoded_text(encoded, codec) if decode_again else encoded

    texts = select_texts(docs).withColumn("text_hash", xxhash64("text"))
    # Single-chunk documents have no boundaries to resolve, so they are encoded without a shuffle.
    is_single_chunk = octet_length("text") <= chunk_chars
    schema = "doc_id bigint, text_hash bigint, token_ids array<int>"
    encoded_large_docs = _encode_in_chunks(
        texts.filter(~is_single_chunk), codec, chunk_chars
    )
    if decode_again:
        schema = f"{schema}, text string"
        encoded_large_docs = _decode(encoded_large_docs, codec)
    return (
        texts.filter(is_single_chunk)
        .mapInArrow(encode, schema)
        .unionByName(encoded_large_docs)
    )


def _encode_in_chunks(
    texts: DataFrame, codec: PieceCodec, chunk_chars: int
) -> DataFrame:
    def encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in limit_batch_size(batches, "text", _BATCH_BYTES):
            chunk_rows = batch.select(
                ["text", "start", "end", "entry", "leaving"]
            ).to_pylist()
            ids = codec.segment([codec.between(**chunk) for chunk in chunk_rows])
            yield batch.select([*_DOCUMENT_KEY, "chunk_no", "count"]).append_column(
                "ids", ids
            )

    chunks = _split_into_chunks(texts, codec, chunk_chars)
    # The aggregation shuffles each document's chunks across tasks and deduplicates identical rows.
    chunks, _ = store(
        _with_transfer_matrices(chunks.groupBy(*chunks.columns).count(), codec)
    )
    matrices = chunks.select(*_DOCUMENT_KEY, "chunk_no", "matrix").groupBy(
        *_DOCUMENT_KEY
    )
    states = matrices.applyInArrow(
        _resolve_boundary_states, f"{_CHUNK_KEY_SCHEMA}, entry bigint, leaving bigint"
    )
    chunk_key = struct(*_DOCUMENT_KEY, "chunk_no").alias("key")
    states = materialize_lookup_table(
        states.select(chunk_key, "entry", "leaving"), row_bytes="96"
    )
    resolved_chunks = (
        chunks.drop("matrix").select("*", chunk_key).join(states, "key").drop("key")
    )
    sorted_chunks = array_sort(collect_list(struct("chunk_no", "ids")))
    return (
        resolved_chunks.mapInArrow(
            encode_chunks, f"{_CHUNK_KEY_SCHEMA}, count bigint, ids array<int>"
        )
        .repartition(*_DOCUMENT_KEY)
        .groupBy(*_DOCUMENT_KEY, "count")
        .agg(flatten(sorted_chunks["ids"]).alias("token_ids"))
        .withColumn("count", explode(sequence(lit(1), "count")))
        .drop("count")
    )


def _split_into_chunks(
    texts: DataFrame, codec: PieceCodec, chunk_chars: int
) -> DataFrame:
    """Split normalised text into chunks with up to one maximum piece length of overlap per side.

    ``start`` and ``end`` delimit the chunk within ``text``, excluding the overlap.
    """

    def split_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in limit_batch_size(batches, "text", _BATCH_BYTES):
            chunks = []
            for row_index, text in enumerate(codec.normalise(batch["text"])):
                for chunk_no, offset in enumerate(
                    range(0, len(text) or 1, chunk_chars)
                ):
                    start = min(offset, codec.longest_piece)
                    size = min(chunk_chars, len(text) - offset)
                    text_with_overlap = text[
                        offset - start : offset + size + codec.longest_piece
                    ]
                    chunks.append(
                        (row_index, chunk_no, text_with_overlap, start, start + size)
                    )
            row_indices, *columns = map(pa.array, zip(*chunks))
            names = [*_DOCUMENT_KEY, "chunk_no", "text", "start", "end"]
            yield pa.record_batch(
                [*batch.select(_DOCUMENT_KEY).take(row_indices).columns, *columns],
                names,
            )

    return texts.mapInArrow(
        split_texts, f"{_CHUNK_KEY_SCHEMA}, text string, start bigint, end bigint"
    )


def _with_transfer_matrices(chunks: DataFrame, codec: PieceCodec) -> DataFrame:
    def compute_matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in limit_batch_size(batches, "text", _BATCH_BYTES):
            chunk_rows = batch.select(["text", "start", "end"]).to_pylist()
            matrices = [codec.transfer_matrix(**chunk).tolist() for chunk in chunk_rows]
            yield batch.append_column("matrix", pa.array(matrices))

    return chunks.mapInArrow(
        compute_matrices, f"{chunks.schema.toDDL()}, matrix array<array<double>>"
    )


def _resolve_boundary_states(document: pa.Table) -> pa.Table:
    """Return the entry and exit states for each chunk of one document."""
    document = document.sort_by("chunk_no")
    states = viterbi_states(
        [np.array(matrix) for matrix in document["matrix"].to_pylist()]
    )
    resolved_chunks = document.drop_columns("matrix").append_column(
        "entry", pa.array(states[:-1])
    )
    return resolved_chunks.append_column("leaving", pa.array(states[1:]))


def decode_documents(encoded: DataFrame, model: bytes) -> DataFrame:
    """Decode ``token_ids`` into ``text``, replacing that column if it exists.

    The text is null if any id is null or out of range. With byte fallback and no normalisation,
    decoding restores the original text, except that the marker ``▁`` becomes a space.
    """
    return _decode(encoded.drop("text"), PieceCodec(model))


def _decode(encoded: DataFrame, codec: PieceCodec) -> DataFrame:
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in limit_batch_size(batches, "token_ids", _BATCH_TOKENS):
            yield _with_decoded_text(batch, codec)

    return encoded.mapInArrow(decode, f"{encoded.schema.toDDL()}, text string")


def _with_decoded_text(encoded: pa.RecordBatch, codec: PieceCodec) -> pa.RecordBatch:
    texts = map(codec.decode, encoded["token_ids"].to_numpy(zero_copy_only=False))
    return encoded.append_column("text", pa.array(texts, pa.string()))
