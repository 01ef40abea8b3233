"""Greedy WordPiece token counting in linear time, using a trie with failure links.

The automaton is LinMaxMatch (Song et al., "Fast WordPiece Tokenization", 2021). On a mismatch, a
node's failure link points to the suffix that remains after popping the longest matching tokens.
Only the number of pops is stored, so tokens are never materialized and there is no backtracking.
"""

from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pagetrawl.llm.batches import bytes_and_offsets, limit_batch_size, split_words
from pagetrawl.llm.frames import select_texts

BATCH_BYTES = 8 * 2**20
# With fewer unfinished words than this, a scalar loop is faster than NumPy.
_MIN_LANES = 128
_DEAD, _ROOT = 0, 1


class PieceAutomaton:
    """Counts the tokens in words using longest-match-first tokenization over UTF-8 bytes.

    Nodes are numbered breadth-first with siblings in byte order, so a child can be located from
    its parent's 256-bit edge bitmap by a popcount of the bits below its byte.
    """

    def __init__(self, vocab: Iterable[str]):
        """Build the automaton from ``vocab``, in which word-initial tokens have a leading space."""
        tokens = {token.encode() for token in vocab if token}
        prefixes = {token[:end] for token in tokens for end in range(1, len(token) + 1)}
        sorted_prefixes = [
            b"",
            *sorted(prefixes, key=lambda prefix: (len(prefix), prefix)),
        ]
        node_ids = {prefix: node for node, prefix in enumerate(sorted_prefixes, _ROOT)}
        children: list[dict[int, int]] = [{} for _ in range(len(sorted_prefixes) + 1)]
        for prefix in sorted_prefixes[1:]:
            children[node_ids[prefix[:-1]]][prefix[-1]] = node_ids[prefix]

        self._start = node_ids.get(b" ", _DEAD)
        self._fail, self._pops = _failure_links(
            children, {node_ids[token] for token in tokens}
        )
        edges = [
            256 * node + byte for node, edges in enumerate(children) for byte in edges
        ]
        block, bit = np.divmod(np.array(edges, np.uint64), 64)
        self._edge_bits = np.zeros(4 * len(children), np.uint64)
        np.bitwise_or.at(self._edge_bits, block, np.uint64(1) << bit)
        n_edges = np.bitwise_count(self._edge_bits).astype(np.int32)
        self._first_child = (np.cumsum(n_edges) - n_edges + _ROOT + 1).astype(np.int32)

    def count(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the token count of each word delimited by ``offsets``, or 0 if it is unknown.

        All words advance in lockstep, each following one edge or one failure link per step.
        """
        counts = np.zeros(len(offsets) - 1, np.int64)
        word_idx, pos, end = np.arange(len(counts)), offsets[:-1], offsets[1:]
        node, n_tokens = np.full(len(word_idx), self._start), np.zeros(
            len(word_idx), np.int64
        )
        while len(word_idx) >= _MIN_LANES:
            byte = data.take(pos, mode="clip")
            block = 4 * node + (byte >> 6)
            bit = np.uint64(1) << (byte & 63)
            bits = self._edge_bits[block]
            has_edge = ((bits & bit) != 0) & (pos < end)
            child = self._first_child[block] + np.bitwise_count(
                bits & (bit - np.uint64(1))
            )
            n_tokens = n_tokens + np.where(has_edge, 0, self._pops[node])
            node, pos = np.where(has_edge, child, self._fail[node]), pos + has_edge
            is_complete = (node == _ROOT) & (pos == end)
            counts[word_idx[is_complete]] = n_tokens[is_complete]
            active = np.flatnonzero(~is_complete & (node != _DEAD))
            word_idx, pos, end, node, n_tokens = (
                arr[active] for arr in (word_idx, pos, end, node, n_tokens)
            )
        for i in range(len(word_idx)):
            counts[word_idx[i]] = self._finish(
                data[pos[i] : end[i]], int(node[i]), int(n_tokens[i])
            )
        return counts

    def _finish(self, remaining: np.ndarray, node: int, n_tokens: int) -> int:
        """Finish counting one word's tokens in a scalar loop, resuming from ``node``."""
        edge_bits, first_child, fail, pops = map(
            memoryview, (self._edge_bits, self._first_child, self._fail, self._pops)
        )
        for byte in remaining.tobytes():
            block_offset, bit = byte >> 6, 1 << (byte & 63)
            while not edge_bits[block := 4 * node + block_offset] & bit:
                if node == _DEAD:
                    return 0
                node, n_tokens = fail[node], n_tokens + pops[node]
            node = first_child[block] + (edge_bits[block] & (bit - 1)).bit_count()
        while node > _ROOT:
            node, n_tokens = fail[node], n_tokens + pops[node]
        return n_tokens if node == _ROOT else 0


def _failure_links(
    children: list[dict[int, int]], terminal_nodes: set[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each node's failure link and the number of tokens popped when following it."""
    fail = [_DEAD] * len(children)
    pops = [0] * len(children)
    queue = deque([_ROOT])
    while queue:
        parent = queue.popleft()
        for byte, node in children[parent].items():
            queue.append(node)
            if node in terminal_nodes:
                fail[node], pops[node] = _ROOT, 1
                continue
            fallback, n_tokens = fail[parent], pops[parent]
            while fallback != _DEAD and byte not in children[fallback]:
                fallback, n_tokens = fail[fallback], n_tokens + pops[fallback]
            fail[node], pops[node] = children[fallback].get(byte, _DEAD), n_tokens
    return np.array(fail, np.int32), np.array(pops, np.int32)


def count_tokens(docs: DataFrame, vocab: Iterable[str]) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown`` per row, without a shuffle.

    Words are split on ASCII whitespace and may be of any length. A word that greedy matching cannot
    tokenize counts as one unknown token. All counts are 0 for null and empty texts. Duplicate rows
    and rows with a null id are counted like any other.
    """
    automaton = PieceAutomaton(vocab)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in limit_batch_size(batches, "text", BATCH_BYTES):
            distinct_words, word_idx, row_idx = split_words(batch["text"])
            tokens_per_word = automaton.count(*bytes_and_offsets(distinct_words))[
                word_idx
            ]
            n_unknown = np.bincount(row_idx[tokens_per_word == 0], minlength=len(batch))
            n_known = np.bincount(row_idx, tokens_per_word, len(batch)).astype(np.int64)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": np.bincount(row_idx, minlength=len(batch)),
                    "n_tokens": n_known + n_unknown,
                    "n_unknown": n_unknown,
                }
            )

    schema = "doc_id bigint, n_words bigint, n_tokens bigint, n_unknown bigint"
    return select_texts(docs).mapInArrow(count_partition, schema)
