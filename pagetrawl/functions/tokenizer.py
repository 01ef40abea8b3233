"""Vectorised tokenisation and posting list construction for Arrow batches of text."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class Tokens(NamedTuple):
    """Tokens in text order. ``terms`` is the dictionary; other fields have one entry per token."""

    terms: pa.Array
    term_no: np.ndarray
    row: np.ndarray
    position: np.ndarray
    offset: np.ndarray
    n_tokens: np.ndarray

    def term(self, token_indices: np.ndarray) -> pa.Array:
        """Return the terms of the tokens at the given indices."""
        return self.terms.take(self.term_no[token_indices])

    def only(self, terms: pa.Array) -> "Tokens":
        """Filter to the tokens of the given terms.

        ``terms`` may be large, so the hash table is built on the batch's dictionary instead.
        """
        term_mask = np.zeros(len(self.terms), bool)
        term_mask[pc.index_in(terms, self.terms).drop_null().to_numpy()] = True
        token_mask = term_mask[self.term_no]
        return Tokens(self.terms, *(field[token_mask] for field in self[1:]))


class PostingLists(NamedTuple):
    """Token indices grouped into postings and posting lists.

    ``order`` holds the token indices sorted by key, then in text order. A posting contains the
    tokens of one key in one text, and a posting list contains the postings of one key. Each bounds
    array holds the start offsets, followed by the final end offset.
    """

    order: np.ndarray
    posting_bounds: np.ndarray
    list_bounds: np.ndarray

    def first_tokens(self) -> np.ndarray:
        """Return the index of each posting's first token."""
        return self.order[self.posting_bounds[:-1]]

    def list_totals(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the first token index, posting count and token count of each posting list."""
        token_bounds = self.posting_bounds[self.list_bounds]
        return (
            self.order[token_bounds[:-1]],
            np.diff(self.list_bounds),
            np.diff(token_bounds),
        )

    def per_posting(self, values: np.ndarray) -> pa.Array:
        """Group per-token values into one array per posting."""
        return pa.ListArray.from_arrays(self.posting_bounds, values[self.order])


def find_tokens(texts: pa.Array) -> Tokens:
    """Tokenise UTF-8 texts into runs of ASCII letters. Each text must end with a space."""
    text_bounds = np.r_[0, np.cumsum(pc.binary_length(texts).to_numpy())]
    data = np.frombuffer(
        pa.concat_arrays([texts]).buffers()[2], np.uint8, text_bounds[-1]
    )
    lowered = data | 0x20
    is_letter = (lowered >= ord("a")) & (lowered <= ord("z"))
    transitions = np.flatnonzero(np.diff(is_letter, prepend=False))
    starts, ends = transitions[::2], transitions[1::2]

    term_bounds = np.r_[0, np.cumsum(ends - starts)].astype(np.int32)
    terms = pa.StringArray.from_buffers(
        len(starts), pa.py_buffer(term_bounds), pa.py_buffer(lowered[is_letter])
    ).dictionary_encode()
    first_token = np.searchsorted(starts, text_bounds)
    n_tokens = np.diff(first_token)
    row_idx = np.repeat(np.arange(len(texts)), n_tokens)

    # Offsets are in code points, so subtract the UTF-8 continuation bytes before each token.
    continuations = np.flatnonzero((data & 0xC0) == 0x80)
    token_char_offsets = starts - np.searchsorted(continuations, starts)
    text_char_offsets = text_bounds - np.searchsorted(continuations, text_bounds)
    return Tokens(
        terms=terms.dictionary,
        term_no=terms.indices.to_numpy().astype(np.int64),
        row=row_idx,
        position=np.arange(len(starts)) - first_token[row_idx],
        offset=token_char_offsets - text_char_offsets[row_idx],
        n_tokens=n_tokens[row_idx],
    )


def build_posting_lists(key_ids: np.ndarray, row_idx: np.ndarray) -> PostingLists:
    """Group tokens, given in text order, by a zero-based integer key such as the term id."""
    # Sorting key and token index as one integer is several times faster than a stable argsort.
    packed = np.sort(key_ids << 32 | np.arange(len(key_ids)))
    order = packed & 0xFFFFFFFF
    is_list_start = np.diff(packed >> 32, prepend=-1) != 0
    starts = np.flatnonzero(is_list_start | (np.diff(row_idx[order], prepend=-1) != 0))
    list_bounds = np.r_[np.flatnonzero(is_list_start[starts]), len(starts)]
    return PostingLists(order, np.r_[starts, len(order)], list_bounds)
