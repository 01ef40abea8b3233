"""Compute tokens, postings and partial counts from ``(doc_id, body)`` rows without a shuffle.

No Spark function returns the offset of every pattern match; deriving offsets from built-ins takes
a window and a shuffle over every token. A document's postings depend only on that document, so
they are built in the task that reads it. The ``*_partial_*`` functions also pre-aggregate each
batch of documents, which leaves far fewer rows for the downstream aggregation.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, octet_length

from pagetrawl.functions import varints
from pagetrawl.functions.arrays import slices_by_size, release_freed_memory
from pagetrawl.functions.tokenizer import Tokens, find_tokens, build_posting_lists
from pagetrawl.operators.grouping import repartition_by_workload

# Documents are tokenized in groups of about this many bytes, to bound a task's memory usage.
GROUP_BYTES = 4 * 2**20
# Tokens use about 20x the memory of their text, so use smaller groups where that does not
# increase shuffle size.
_SMALL_GROUP_BYTES = 2**19
# Prose rarely yields more than one posting per this many bytes.
_BYTES_PER_POSTING = 8


def repartition_documents(
    documents: DataFrame, key: Column | str = "doc_id"
) -> DataFrame:
    """Repartition materialized documents so a task can sort or aggregate its postings in memory."""
    (n_bytes,) = documents.agg(F.sum(octet_length("body"))).first()
    return repartition_by_workload(documents, (n_bytes or 0) // _BYTES_PER_POSTING, key)


def map_tokens(
    documents: DataFrame,
    schema: str,
    make_columns: Callable[[pa.Array, Tokens], dict],
    group_bytes: int = GROUP_BYTES,
) -> DataFrame:
    """Apply ``make_columns`` to the IDs and tokens of each group of whole documents."""
    max_bytes = min(group_bytes, GROUP_BYTES)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slices_by_size(
                pc.binary_length(batch["text"]).to_numpy(), max_bytes
            ):
                group = batch[row_slice]
                yield pa.record_batch(
                    make_columns(group["doc_id"], find_tokens(group["text"]))
                )
            release_freed_memory()

    texts = documents.select("doc_id", concat_ws("", "body", lit(" ")).alias("text"))
    return texts.mapInArrow(process_batches, schema)


def explode_tokens(documents: DataFrame) -> DataFrame:
    """Return one row per token, with its zero-based position and character offset."""

    def make_columns(doc_ids: pa.Array, tokens: Tokens) -> dict:
        return {
            "doc_id": doc_ids.take(tokens.row),
            "token_no": tokens.position,
            "term": tokens.terms.take(tokens.term_no),
            "char_offset": tokens.offset,
            "n_tokens": tokens.n_tokens,
        }

    schema = "doc_id bigint, token_no bigint, term string, char_offset bigint, n_tokens bigint"
    return map_tokens(documents, schema, make_columns)


def extract_postings(
    documents: DataFrame,
    positional_columns: Sequence[str] = (),
    only: pa.Array | None = None,
) -> DataFrame:
    """Return one row per document and distinct term, optionally limited to the terms in ``only``.

    Columns are ``doc_id``, ``term``, ``occurrences``, the document's ``n_tokens`` and their ratio
    ``tf``. ``positional_columns`` adds ascending arrays of character ``offsets``, token
    ``positions`` or both.
    """

    def make_columns(doc_ids: pa.Array, tokens: Tokens) -> dict:
        tokens = tokens if only is None else tokens.only(only)
        posting_lists = build_posting_lists(tokens.term_no, tokens.row)
        first_idx = posting_lists.first_tokens()
        values = {"offsets": tokens.offset, "positions": tokens.position}
        return {
            "doc_id": doc_ids.take(tokens.row[first_idx]),
            "term": tokens.term(first_idx),
            "occurrences": np.diff(posting_lists.posting_bounds),
            "n_tokens": tokens.n_tokens[first_idx],
            **{
                name: posting_lists.per_posting(values[name])
                for name in positional_columns
            },
        }

    schema = "doc_id bigint, term string, occurrences bigint, n_tokens bigint"
    schema += "".join(f", {name} array<bigint>" for name in positional_columns)
    return with_tf(map_tokens(documents, schema, make_columns, _SMALL_GROUP_BYTES))


def with_tf(postings: DataFrame) -> DataFrame:
    """Add ``tf``, the term frequency normalized by the document's token count."""
    return postings.withColumn("tf", col("occurrences") / col("n_tokens"))


def compute_partial_term_counts(documents: DataFrame) -> DataFrame:
    """Compute ``df``, ``occurrences`` and ``max_tf`` per batch and term."""

    def make_columns(_doc_ids: pa.Array, tokens: Tokens) -> dict:
        posting_lists = build_posting_lists(tokens.term_no, tokens.row)
        first_idx, doc_freq, occurrences = posting_lists.list_totals()
        tf = (
            np.diff(posting_lists.posting_bounds)
            / tokens.n_tokens[posting_lists.first_tokens()]
        )
        max_tf = np.maximum.reduceat(tf, posting_lists.list_bounds[:-1])
        return {
            "term": tokens.term(first_idx),
            "df": doc_freq,
            "occurrences": occurrences,
            "max_tf": max_tf,
        }

    schema = "term string, df bigint, occurrences bigint, max_tf double"
    return map_tokens(documents, schema, make_columns, _SMALL_GROUP_BYTES)


def compute_partial_pair_counts(documents: DataFrame) -> DataFrame:
    """Compute ``occurrences`` and document frequency (``n_pages``) per batch and bigram."""

    def make_columns(_doc_ids: pa.Array, tokens: Tokens) -> dict:
        right_idx = np.flatnonzero(tokens.position > 0)
        bigram_keys = (
            tokens.term_no[right_idx - 1] * len(tokens.terms)
            + tokens.term_no[right_idx]
        )
        bigram_ids = np.unique(bigram_keys, return_inverse=True)[1]
        first_idx, n_pages, occurrences = build_posting_lists(
            bigram_ids, tokens.row[right_idx]
        ).list_totals()
        return {
            "first_term": tokens.term(right_idx[first_idx] - 1),
            "second_term": tokens.term(right_idx[first_idx]),
            "occurrences": occurrences,
            "n_pages": n_pages,
        }

    schema = "first_term string, second_term string, occurrences bigint, n_pages bigint"
    return map_tokens(documents, schema, make_columns)


def build_partial_posting_lists(documents: DataFrame) -> DataFrame:
    """Build a varint-encoded posting list and its ``df`` per batch and term.

    ``heads`` holds each posting's document ID, occurrences and document token count, and
    ``offsets`` holds their concatenated offsets. This is far smaller than the text format, so
    ``packed`` is left empty at this stage.
    """

    def make_columns(doc_ids: pa.Array, tokens: Tokens) -> dict:
        posting_lists = build_posting_lists(tokens.term_no, tokens.row)
        first_idx = posting_lists.first_tokens()
        ids = doc_ids.cast(pa.int64()).to_numpy()[tokens.row[first_idx]]
        headers = np.column_stack(
            [ids, np.diff(posting_lists.posting_bounds), tokens.n_tokens[first_idx]]
        )
        list_first_idx, doc_freq, _ = posting_lists.list_totals()
        token_bounds = posting_lists.posting_bounds[posting_lists.list_bounds]
        return {
            "term": tokens.term(list_first_idx),
            "df": doc_freq,
            "heads": varints.encode(headers.ravel(), 3 * posting_lists.list_bounds),
            "offsets": varints.encode(tokens.offset[posting_lists.order], token_bounds),
        }

    schema = "term string, df bigint, heads binary, offsets binary"
    return map_tokens(documents, schema, make_columns).withColumn("packed", lit(""))
