"""Suffix array construction and merging for byte shards, implemented in NumPy."""

from dataclasses import dataclass

import numpy as np

from pagetrawl.functions.arrays import run_start_mask

# A sort key packs a group, a rank and a position into one int64.
_BITS = 21
_INITIAL_DEPTH = 5
MAX_BYTES = 2**_BITS - _INITIAL_DEPTH
_LANE_LENGTH = 8


def sliding_values(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return the zero-padded ``dtype`` value at each byte offset, including the end offset."""
    padded = np.concatenate([data, np.zeros(np.dtype(dtype).itemsize, np.uint8)])
    return np.ndarray(len(data) + 1, dtype, padded, strides=(1,))


def suffix_array(data: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array using Larsson-Sadakane prefix doubling.

    Suffixes are first sorted by their leading bytes. Each round then sorts only the groups that are
    still tied, by the rank of the suffix ``depth`` bytes ahead, which doubles the sorted depth.
    Also returns the suffix array indices that stayed tied long enough to possibly share a prefix
    of ``width`` bytes.
    """
    n = len(data)
    if n > MAX_BYTES:
        raise ValueError(f"a shard holds at most {MAX_BYTES} bytes")
    sa, indices = np.empty(n, np.int64), np.arange(n)
    # Ranks decrease past the end, so a suffix sorts before any suffix it is a prefix of.
    rank = np.concatenate([indices, -1 - np.arange(_INITIAL_DEPTH)], dtype=np.int32)
    keys = (sliding_values(data, ">u8")[:n] >> (64 - 8 * _INITIAL_DEPTH)).view(np.int64)
    depth = _INITIAL_DEPTH
    suffixes = candidates = indices
    while len(indices):
        packed = keys << _BITS | suffixes
        packed.sort()
        sa[indices] = suffixes = packed & (2**_BITS - 1)
        is_group_start = run_start_mask(packed >> _BITS)
        rank[suffixes] = group = np.maximum.accumulate(indices * is_group_start)
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        indices, suffixes = indices[tied], suffixes[tied]
        keys = group[tied] << _BITS | (rank[suffixes + depth] + _INITIAL_DEPTH)
        candidates = indices if depth <= width else candidates
        depth *= 2
    return sa, candidates


def common_prefix_lengths(
    data: np.ndarray, sa: np.ndarray, indices: np.ndarray, max_length: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) lengths at ``indices``, capped at ``max_length``.

    Each suffix is compared with its predecessor in the suffix array ``sa``, using Kasai's
    algorithm: in text order, the LCP drops by at most one per byte advanced, so comparison resumes
    from there. Multiple ranges of suffixes are processed together as vectorized lanes.
    """
    words = sliding_values(data, "<u8")
    text_order = np.argsort(sa[indices])
    starts = sa[indices[text_order]]
    prev_starts = np.append(len(data), sa)[indices[text_order]]
    limits = np.minimum(len(data) - np.maximum(starts, prev_starts), max_length)
    deltas = np.diff(starts, prepend=0)
    lcp = np.empty(len(indices), np.int64)
    length = np.zeros_like(starts[::_LANE_LENGTH])
    for step in range(_LANE_LENGTH):
        pos, prev_pos, limit = (
            arr[step::_LANE_LENGTH] for arr in (starts, prev_starts, limits)
        )
        length = np.maximum(length[: len(pos)] - deltas[step::_LANE_LENGTH], 0)
        active = np.flatnonzero(length < limit)
        while len(active):
            matched = length[active]
            diff = words[pos[active] + matched] ^ words[prev_pos[active] + matched]
            length[active] = matched = matched + (
                np.bitwise_count(~diff & (diff - 1)) >> 3
            )
            active = active[(diff == 0) & (matched < limit[active])]
        lcp[text_order[step::_LANE_LENGTH]] = length = np.minimum(length, limit)
    return lcp


@dataclass
class SortedWindows:
    """A sorted index of the first occurrence of each distinct ``width``-byte window in a text.

    ``origins`` identifies the corpus position of every byte. A window that was read twice has the
    same origin both times, so it is not reported as a duplicate of itself.
    """

    data: np.ndarray
    origins: np.ndarray
    starts: np.ndarray
    width: int

    @classmethod
    def of_shard(
        cls, data: np.ndarray, origins: np.ndarray, is_start: np.ndarray, width: int
    ) -> tuple["SortedWindows", np.ndarray]:
        """Index the windows marked by ``is_start``; also return the start offsets of duplicates."""
        sa, candidates = suffix_array(data, width)
        group = np.cumsum(common_prefix_lengths(data, sa, candidates, width) < width)
        mask = is_start[sa[candidates]]
        offsets = sa[candidates[mask]]
        group_starts = np.flatnonzero(run_start_mask(group[mask]))
        first_offsets = np.repeat(
            np.minimum.reduceat(offsets, group_starts),
            np.diff(group_starts, append=len(offsets)),
        )
        is_first = is_start.copy()
        is_first[offsets] = offsets == first_offsets
        duplicates = offsets[origins[offsets] != origins[first_offsets]]
        return cls(data, origins, sa[is_first[sa]], width), duplicates

    def merge(self, other: "SortedWindows") -> np.ndarray:
        """Insert a later shard's new windows and return the offsets of duplicates in that shard."""
        idx, found = self._search(other)
        matches = other.starts[found]
        duplicates = matches[
            other.origins[matches] != self.origins[self.starts[idx[found]]]
        ]
        self.starts = np.insert(
            self.starts, idx[~found], other.starts[~found] + len(self.data)
        )
        self.data = np.concatenate([self.data, other.data])
        self.origins = np.concatenate([self.origins, other.origins])
        return duplicates

    def _search(self, other: "SortedWindows") -> tuple[np.ndarray, np.ndarray]:
        """Binary search for each window of ``other``; return insertion points and a match mask."""
        keys = self._leading_bytes()
        query_keys = other._leading_bytes()
        low = np.searchsorted(keys, query_keys)
        high = np.searchsorted(keys, query_keys, "right")
        windows, queries = (
            sliding_values(side.data, f"S{self.width}") for side in (self, other)
        )
        found = np.zeros(len(query_keys), bool)
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) // 2
            pivot = windows[self.starts[middle]]
            query = queries[other.starts[active]]
            is_equal, is_less = pivot == query, pivot < query
            found[active] = is_equal
            low[active] = np.where(is_less | is_equal, middle + is_less, low[active])
            high[active] = np.where(is_less, high[active], middle)
            active = active[low[active] < high[active]]
        return low, found

    def _leading_bytes(self) -> np.ndarray:
        return sliding_values(self.data, ">u8")[self.starts] >> 8 * max(
            0, 8 - self.width
        )
