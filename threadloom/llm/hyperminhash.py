"""HyperMinHash sketches of shingle sets (Yu and Weber, 2017).

The top bits of a shingle's hash select one of 256 buckets. Each bucket's 16-bit register encodes
its minimum hash in a floating-point-like format: six bits for the leading-zero count and ten for
the bits after the leading one. A zero register marks an empty bucket.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from threadloom.llm.arrays import (
    lengths_to_offsets,
    ngram_hashes,
    mix64,
    concat_ranges,
    find_runs,
)
from threadloom.llm.words import WHITESPACE_CASEFOLD_RULE, hash_words

_BUCKET_BITS = 8
_MANTISSA_BITS = 10
_FLOAT_BITS = 53
N_REGISTERS = 1 << _BUCKET_BITS


def shingle_sets(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with per-text offsets.

    A text with at least one word but fewer than ``n_words`` produces a single shingle.
    """
    words, offsets = WHITESPACE_CASEFOLD_RULE.split(texts)
    lengths = np.diff(offsets)
    padded_offsets = lengths_to_offsets(np.maximum(lengths, n_words))
    padded_hashes = np.zeros(padded_offsets[-1], np.uint64)
    padded_hashes[concat_ranges(padded_offsets[:-1], lengths)] = hash_words(words)
    counts = np.maximum(lengths - n_words + 1, lengths > 0)
    hashes = ngram_hashes(padded_hashes, n_words)[
        concat_ranges(padded_offsets[:-1], counts)
    ]
    offsets = lengths_to_offsets(counts)
    for doc_hashes in np.split(hashes, offsets[1:-1]):
        doc_hashes.sort()
    is_run_start = np.zeros(len(hashes) + 1, np.bool_)
    is_run_start[find_runs(hashes)[0]] = is_run_start[offsets] = True
    unique_idx = np.flatnonzero(is_run_start)
    return hashes[unique_idx[:-1]], np.searchsorted(unique_idx, offsets)


def sketch(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute one row of HyperMinHash registers for each sorted set of hashes."""
    n_sets = len(offsets) - 1
    bucket = (hashes >> (64 - _BUCKET_BITS)).astype(np.int64)
    register_idx = np.repeat(np.arange(n_sets) * N_REGISTERS, np.diff(offsets)) + bucket
    min_idx, _ = find_runs(register_idx)
    remaining_bits = hashes[min_idx] << _BUCKET_BITS >> (64 - _FLOAT_BITS) | 1
    fraction, exponent = np.frexp(remaining_bits.astype(np.float64))
    leading_zeros = _FLOAT_BITS - exponent
    mantissa = ((2 * fraction - 1) * (1 << _MANTISSA_BITS)).astype(np.int32)
    registers = np.zeros(n_sets * N_REGISTERS, np.uint16)
    registers[register_idx[min_idx]] = (leading_zeros + 1) << _MANTISSA_BITS | mantissa
    return registers.reshape(n_sets, N_REGISTERS)


def band_width(similarity: float, miss_rate: float) -> int:
    """Return the largest LSH band width that meets ``miss_rate`` at ``similarity``, or else 1."""
    widths = range(1, N_REGISTERS + 1)
    valid_widths = (
        w for w in widths if (1 - similarity**w) ** (N_REGISTERS // w) <= miss_rate
    )
    return max(valid_widths, default=1)


def band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    """Compute one hash per LSH band of ``width`` registers for each sketch.

    Short texts would all collide on their empty buckets, so each empty bucket copies the first
    non-empty bucket in its own random probe order (densification; Shrivastava, 2017).
    """
    tagged = np.where(registers > 0, np.arange(N_REGISTERS) << 16 | registers, 0)
    probe_order = np.argsort(
        mix64(np.arange(N_REGISTERS**2)).reshape(N_REGISTERS, -1), axis=0
    )
    densified = tagged.copy()
    row, bucket = np.nonzero((tagged == 0) & tagged.any(axis=1, keepdims=True))
    for probe in probe_order:
        densified[row, bucket] = fill_values = tagged[row, probe[bucket]]
        row = row[fill_values == 0]
        bucket = bucket[fill_values == 0]
    n_bands = N_REGISTERS // width
    keys = mix64(np.arange(n_bands))
    for k in range(width):
        keys = mix64(
            keys + densified[:, k * n_bands : (k + 1) * n_bands].astype(np.uint64)
        )
    return keys.view(np.int64)


def estimate_jaccard(
    left: np.ndarray, left_sizes: np.ndarray, right: np.ndarray, right_sizes: np.ndarray
) -> np.ndarray:
    """Estimate the Jaccard similarity of sketch pairs, correcting for expected collisions.

    Unrelated registers collide when they have the same leading-zero count, which is more likely
    for sets of similar size, and the same mantissa.
    """
    n_matching = np.count_nonzero((left == right) & (left > 0), axis=-1)
    n_nonempty = np.count_nonzero(left | right, axis=-1)
    p_same_zeros = (
        _zero_count_probabilities(left_sizes) * _zero_count_probabilities(right_sizes)
    ).sum(axis=-1)
    expected_collisions = N_REGISTERS * p_same_zeros / (1 << _MANTISSA_BITS)
    return np.maximum(n_matching - expected_collisions, 0) / np.maximum(
        n_nonempty - expected_collisions, 1e-9
    )


def _zero_count_probabilities(sizes: np.ndarray) -> np.ndarray:
    """Return the probability of 0, 1, 2, ... leading zeros in a register for each set size."""
    p_none_below = np.exp(-np.multiply.outer(sizes / N_REGISTERS, 0.5 ** np.arange(32)))
    return np.diff(p_none_below, axis=-1)
