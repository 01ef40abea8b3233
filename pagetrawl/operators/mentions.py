"""Find mentions of page titles in the text of other pages."""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, bit_or

from pagetrawl.functions.arrays import splitmix64, lengths_to_offsets, concat_ranges
from pagetrawl.functions.text import extract_terms
from pagetrawl.functions.tokenizer import Tokens
from pagetrawl.operators.graph.links import LinkGraph
from pagetrawl.operators.tokens import map_tokens
from pagetrawl.sources.scratch import materialize

# Bloom filter sizing: entries per 64-bit word, and the maximum number of words. Phrase sets that
# exceed this capacity are processed in multiple passes.
ENTRIES_PER_WORD = 4
MAX_FILTER_WORDS = 2**22
_BITS_PER_ENTRY = 5


def count_candidate_phrases(documents: DataFrame, phrases: DataFrame) -> DataFrame:
    """Count the n-grams in each document that may match the materialized ``phrases(terms)``.

    A Bloom filter of the phrases and their prefixes is sent to the tasks that read the text. An
    n-gram is extended only while it may be a phrase prefix, so phrases can be of any length, and
    each task emits only the counts of likely phrases.
    """
    (n_entries,) = phrases.selectExpr("coalesce(sum(size(terms) + 1), 1)").first()
    n_words = math.ceil(n_entries / ENTRIES_PER_WORD)
    n_passes = math.ceil(n_words / MAX_FILTER_WORDS)
    phrase_texts = phrases.selectExpr(
        "0L AS doc_id", "array_join(terms, ' ') AS phrase"
    )
    pass_results = []
    for pass_no in range(n_passes):
        in_pass = f"pmod(xxhash64(phrase), {n_passes}) = {pass_no}"
        bloom_filter = _build_bloom_filter(
            phrase_texts.where(in_pass), math.ceil(n_words / n_passes)
        )
        pass_results.append(
            _find_candidate_phrases(documents, bloom_filter).where(in_pass)
        )
    return reduce(DataFrame.union, pass_results)


def _get_word_index_and_mask(
    hashes: np.ndarray, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    mixed_hashes = splitmix64(hashes)
    bits = (
        np.uint64(1) << (mixed_hashes >> 6 * n & 63) for n in range(_BITS_PER_ENTRY)
    )
    return (hashes % n_words).view(np.int64), reduce(np.bitwise_or, bits).view(np.int64)


def _might_contain(bloom_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    word_index, mask = _get_word_index_and_mask(hashes, len(bloom_filter))
    return bloom_filter[word_index] & mask == mask


def _iter_candidate_ngrams(
    tokens: Tokens, starts: np.ndarray, bloom_filter: np.ndarray | None = None
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(length, starts, hashes)`` for n-grams whose prefixes all pass the filter, if any."""
    term_hashes = pd.util.hash_array(
        tokens.terms.to_numpy(zero_copy_only=False), categorize=False
    )
    hashes = np.zeros(len(starts), np.uint64)
    for length in count(1):
        hashes = splitmix64(hashes + term_hashes[tokens.term_no[starts + length - 1]])
        if bloom_filter is not None:
            is_candidate = _might_contain(bloom_filter, hashes)
            starts = starts[is_candidate]
            hashes = hashes[is_candidate]
        yield length, starts, hashes
        has_next_token = tokens.position[starts] + length < tokens.n_tokens[starts]
        starts = starts[has_next_token]
        hashes = hashes[has_next_token]
        if not len(starts):
            return


def _build_bloom_filter(phrases: DataFrame, n_words: int) -> np.ndarray:
    """Build a Bloom filter of all prefix hashes and the bitwise complement of each phrase hash."""

    def compute_filter_entries(_doc_ids: pa.Array, tokens: Tokens) -> dict:
        entry_hashes = []
        for length, starts, hashes in _iter_candidate_ngrams(
            tokens, np.flatnonzero(tokens.position == 0)
        ):
            entry_hashes += [hashes, ~hashes[tokens.n_tokens[starts] == length]]
        return dict(
            zip(
                ("word_no", "bits"),
                _get_word_index_and_mask(np.concatenate(entry_hashes), n_words),
            )
        )

    entries = map_tokens(
        phrases.toDF("doc_id", "body"),
        "word_no bigint, bits bigint",
        compute_filter_entries,
    )
    word_index, mask = entries.groupBy("word_no").agg(bit_or("bits")).toArrow().columns
    bloom_filter = np.zeros(n_words, np.int64)
    bloom_filter[word_index.to_numpy()] = mask.to_numpy()
    return bloom_filter


def _find_candidate_phrases(
    documents: DataFrame, bloom_filter: np.ndarray
) -> DataFrame:
    def count_mentions(doc_ids: pa.Array, tokens: Tokens) -> dict:
        ngrams = _iter_candidate_ngrams(
            tokens, np.arange(len(tokens.row)), bloom_filter
        )
        starts_by_length = [
            starts[_might_contain(bloom_filter, ~hashes)]
            for _, starts, hashes in ngrams
        ]
        starts = np.concatenate(starts_by_length)
        lengths = np.repeat(
            np.arange(len(starts_by_length)) + 1, list(map(len, starts_by_length))
        )
        terms = pa.ListArray.from_arrays(
            lengths_to_offsets(lengths), tokens.term(concat_ranges(starts, lengths))
        )
        group_keys = {
            "doc_id": doc_ids.take(tokens.row[starts]),
            "phrase": pc.binary_join(terms, " "),
        }
        groups = pa.table(group_keys | {"at": tokens.offset[starts]}).group_by(
            list(group_keys), False
        )
        totals = groups.aggregate([("at", "count"), ("at", "min")])
        totals = totals.rename_columns(
            {"at_count": "n_mentions", "at_min": "first_offset"}
        )
        return {name: totals[name].combine_chunks() for name in totals.column_names}

    schema = "doc_id bigint, phrase string, n_mentions bigint, first_offset bigint"
    return map_tokens(documents, schema, count_mentions)


def find_unlinked_mentions(pages: DataFrame, graph: LinkGraph) -> DataFrame:
    """Find titles that a page's body mentions but that no page sharing its title links to."""
    targets = graph.titles("dst", "mentioned_title").withColumn(
        "terms", extract_terms("mentioned_title")
    )
    phrases = materialize(targets.where("size(terms) > 0"))
    sources = pages.join(graph.titles("src"), "title").select("doc_id", "src")
    return (
        count_candidate_phrases(pages, phrases)
        .join(sources, "doc_id")
        .join(phrases.withColumn("phrase", array_join("terms", " ")), "phrase")
        .where("src != dst")
        .join(graph.edges, ["src", "dst"], "left_anti")
        .select("doc_id", "mentioned_title", "n_mentions", "first_offset")
    )
