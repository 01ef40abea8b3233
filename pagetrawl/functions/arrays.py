"""Vectorised array helpers for code that runs on executors."""

import numpy as np
import pyarrow as pa

_DENSE_COLUMNS = 4096


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask that marks the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def slices_by_size(sizes: np.ndarray, max_size: int) -> list[slice]:
    """Split items into contiguous slices of total size at most ``max_size``, plus one item."""
    starts = np.flatnonzero(
        run_start_mask(np.cumsum(sizes, dtype=np.int64) // max_size)
    ).tolist()
    return list(map(slice, starts, [*starts[1:], len(sizes)]))


def release_freed_memory() -> None:
    """Release unused Arrow pool memory, which a worker would otherwise accumulate over batches."""
    pa.default_memory_pool().release_unused()


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each ``(start, length)`` pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def inner_products(
    lengths: np.ndarray, features: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute the pairwise inner products of concatenated sparse vectors, in dense blocks.

    Only features shared by multiple vectors are used, so the diagonal excludes features that are
    unique to one vector.
    """
    row_idx = np.repeat(np.arange(len(lengths)), lengths)
    _, feature_idx, counts = np.unique(
        features, return_inverse=True, return_counts=True
    )
    col_idx = np.where(counts > 1, np.cumsum(counts > 1) - 1, -1)[feature_idx]
    n_columns = col_idx.max() + 1
    products = np.zeros((len(lengths), len(lengths)))
    for start in range(0, n_columns, _DENSE_COLUMNS):
        in_block = (start <= col_idx) & (col_idx < start + _DENSE_COLUMNS)
        block = np.zeros((len(lengths), min(_DENSE_COLUMNS, n_columns - start)))
        block[row_idx[in_block], col_idx[in_block] - start] = weights[in_block]
        products += block @ block.T
    return products
