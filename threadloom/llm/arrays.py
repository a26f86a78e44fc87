"""Vectorized NumPy and Arrow helpers for processing text chunks without per-word Python loops."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST = 0xBF58476D1CE4E5B9
_SECOND = 0x94D049BB133111EB

_LOOKAHEAD_BYTES = 64


def byte_lengths(values: pa.Array) -> np.ndarray:
    return pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def flatten(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a binary array and the offsets of its values."""
    offsets = np.frombuffer(
        values.buffers()[1], np.int32, len(values) + 1, 4 * values.offset
    )
    data = np.frombuffer(values.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], (offsets - offsets[0]).astype(np.int64)


def unflatten(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from ``data`` and ``offsets`` without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def dictionary_encode(values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return the dictionary index of each value and the dictionary of distinct values."""
    encoded = values.dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary


def to_object_array(values: pa.Array) -> np.ndarray:
    """Convert to a NumPy array of Python objects for iteration; much faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for all (start, length) pairs."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal keys."""
    starts = np.flatnonzero(np.concatenate([[len(keys) > 0], keys[1:] != keys[:-1]]))
    return starts, np.diff(starts, append=len(keys))


def find_segment_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the segment containing each position."""
    return np.searchsorted(offsets, positions, side="right") - 1


def min_per_code(codes: np.ndarray, values: np.ndarray, n_codes: int) -> np.ndarray:
    """Return the minimum value for each code."""
    minimums = np.full(n_codes, np.iinfo(np.int64).max)
    np.minimum.at(minimums, codes, values)
    return minimums


def find_sorted(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in ``sorted_values``, or -1 if it is not found."""
    if not len(sorted_values):
        return np.full(np.shape(targets), -1)
    indices = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return np.where(sorted_values[indices] == targets, indices, -1)


def slices_by_weight(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices totaling at most ``max_weight``; an oversized item gets its own."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        end = max(
            start + 1, int(find_segment_indices(offsets, offsets[start] + max_weight))
        )
        yield slice(start, end)
        start = end


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64) + np.uint64(_GOLDEN)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(_FIRST)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(_SECOND)
    return mixed ^ (mixed >> 31)


def ngram_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """Hash every n-gram of ``width`` symbols in log(width) vectorized steps."""
    hashes, covered = symbols.astype(np.uint64), 1
    multipliers = mix64(np.arange(width)) | 1
    while step := min(covered, width - covered):
        hashes = hashes[:-step] * multipliers[covered] + hashes[step:]
        covered += step
    return mix64(hashes)


def lookahead_view(symbols: np.ndarray) -> np.ndarray:
    """Return a zero-padded sliding window view whose row ``p`` starts at ``symbols[p]``."""
    width = _LOOKAHEAD_BYTES // symbols.itemsize
    return sliding_window_view(
        np.concatenate([symbols, np.zeros(width, symbols.dtype)]), width
    )


def common_prefix_lengths(
    windows: np.ndarray, left: np.ndarray, right: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the common prefix length of position pairs in a ``lookahead_view``, up to ``limits``."""
    lcp = np.zeros(len(left), np.int64)
    active = np.flatnonzero(limits > 0)
    while len(active):
        mismatches = (
            windows[left[active] + lcp[active]] != windows[right[active] + lcp[active]]
        )
        first_mismatch = mismatches.argmax(axis=1)
        has_mismatch = (first_mismatch > 0) | mismatches[:, 0]
        lcp[active] += np.where(has_mismatch, first_mismatch, windows.shape[1])
        active = active[~has_mismatch & (lcp[active] < limits[active])]
    return np.minimum(lcp, limits)
