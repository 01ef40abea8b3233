"""Shingle sets and their HyperMinHash sketches (Yu and Weber, 2017), implemented in NumPy.

The top bits of a shingle's hash select one of 256 buckets. Each bucket's 16-bit register encodes
its minimum hash like a floating-point number: the high bits hold the leading-zero count plus one,
and the low bits hold the ten bits after the leading one. An empty bucket's register is 0.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from pagetrawl.functions.arrays import splitmix64, lengths_to_offsets, run_start_mask
from pagetrawl.llm.batches import split_words

N_BUCKETS = 256
MANTISSA_BITS = 10
_BUCKET_BITS = 8
_FRACTION_BITS = 53
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, n_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit word shingle hashes of each ASCII-lowercased text.

    A text shorter than ``n_words`` yields one shingle, and a text with no words yields none.
    """
    vocabulary, word_ids, row_ids = split_words(pc.ascii_lower(texts))
    word_bytes = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )
    word_counts = np.bincount(row_ids, minlength=len(texts))
    # Zero-pad each text so that shingles do not cross text boundaries.
    offsets = lengths_to_offsets(word_counts + n_words)
    padded = np.zeros(offsets[-1] + n_words, np.uint64)
    padded[np.arange(len(row_ids)) + n_words * row_ids] = word_hashes[word_ids]
    shingles = np.zeros(offsets[-1], np.uint64)
    for step in range(n_words):
        shingles = shingles * _HASH_MULTIPLIER + padded[step : step + len(shingles)]
    shingles = splitmix64(shingles)
    sizes = np.maximum(word_counts - n_words + 1, word_counts > 0)
    sorted_hashes = (
        np.sort(shingles[start : start + size]) for start, size in zip(offsets, sizes)
    )
    return [hashes[run_start_mask(hashes)] for hashes in sorted_hashes]


def compute_registers(sets: list[np.ndarray]) -> np.ndarray:
    """Return one row of registers for each sorted shingle set."""
    hashes = np.concatenate(sets)
    row_ids = np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])
    register_ids = row_ids * N_BUCKETS + (hashes >> 64 - _BUCKET_BITS).view(np.int64)
    min_indices = np.flatnonzero(run_start_mask(register_ids))
    fraction = hashes[min_indices] << _BUCKET_BITS >> 64 - _FRACTION_BITS | 1
    significand, n_bits = np.frexp(fraction.astype(np.float64))
    mantissa = ((2 * significand - 1) * 2**MANTISSA_BITS).astype(np.int32)
    registers = np.zeros(len(sets) * N_BUCKETS, "<u2")
    registers[register_ids[min_indices]] = (
        _FRACTION_BITS - n_bits + 1
    ) << MANTISSA_BITS | mantissa
    return registers.reshape(-1, N_BUCKETS)


def estimate_jaccard(
    registers: np.ndarray,
    size: int,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the Jaccard similarity between one sketch and each of several others.

    Returns the estimates and the number of non-empty buckets each is based on. Registers of
    unrelated sets collide when their minimum hashes quantize to the same value, so the expected
    number of collisions is subtracted from the match count.
    """
    n_matches = np.count_nonzero(
        (other_registers == registers) & (registers != 0), axis=1
    )
    n_filled = np.count_nonzero(other_registers | registers, axis=1)
    bucket_load = (size + other_sizes) / N_BUCKETS
    relative_step = 2.0**-MANTISSA_BITS / (2 * np.log(2))
    both_filled = 1 - np.exp(-bucket_load) * (1 + bucket_load)
    n_collisions = (
        N_BUCKETS
        * relative_step
        * both_filled
        * size
        * other_sizes
        / (size + other_sizes) ** 2
    )
    return np.maximum(n_matches - n_collisions, 0) / n_filled, n_filled


class LshBanding:
    """Hashes register bands so that sets at the similarity threshold very likely share a band."""

    def __init__(self, threshold: float, miss_rate: float):
        """Pick the widest bands with a false negative rate at ``threshold`` within ``miss_rate``."""
        widths = range(1, N_BUCKETS + 1)
        valid_widths = [
            n for n in widths if (1 - threshold**n) ** (N_BUCKETS // n) <= miss_rate
        ]
        self.width = max(valid_widths, default=1)
        self.n_bands = N_BUCKETS // self.width

    def keys(self, registers: np.ndarray) -> np.ndarray:
        """Return the band keys for each row of registers.

        Short texts would all match on their empty buckets, so sketches are densified: each empty
        bucket copies the register of the first non-empty bucket in its own fixed random order.
        """
        buckets = np.arange(N_BUCKETS, dtype=np.uint64)
        ranks = splitmix64(buckets[:, None] * N_BUCKETS + buckets + 1) >> 41 | 1
        np.fill_diagonal(ranks, 0)
        ranked_buckets = (ranks << _BUCKET_BITS | buckets[:, None]).astype(np.int32)
        source_buckets = np.array(
            [ranked_buckets[row != 0].min(0, initial=2**31 - 1) for row in registers]
        )
        source_buckets %= N_BUCKETS
        densified = (
            source_buckets << 16 | np.take_along_axis(registers, source_buckets, 1)
        ).astype(np.uint64)
        hashes = splitmix64(densified | buckets << 32)[:, : self.n_bands * self.width]
        return hashes.reshape(-1, self.n_bands, self.width).sum(2).view(np.int64)
