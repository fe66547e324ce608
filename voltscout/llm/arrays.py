"""NumPy helpers shared by the executor-side code of several operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def chain(hashes: np.ndarray, next_values: np.ndarray) -> np.ndarray:
    """Extend each polynomial sequence hash by one element."""
    return hashes * _GOLDEN_RATIO + next_values


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of ``width`` elements starting at each index, zero-padding the end."""
    padded = np.pad(hashes, (0, width - 1))
    for shift in range(1, width):
        hashes = chain(hashes, padded[shift : shift + len(hashes)])
    return mix64(hashes)


def window_sums(values: np.ndarray, width: int) -> np.ndarray:
    """Sum the sliding window of ``width`` elements starting at each index, zero-padding the end."""
    prefix_sums = bounds(np.pad(values, (0, width - 1)))
    return prefix_sums[width:] - prefix_sums[:-width]


def bounds(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments of the given sizes, followed by the final end offset."""
    return np.cumulative_sum(sizes, dtype=np.int64, include_initial=True)


def owners(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the sizes of consecutive segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = bounds(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each maximal run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of one occurrence of each distinct value, and each element's code into those indices.

    Structured arrays are supported. Values are compared as bytes, using a hash table instead of a sort.
    """
    buffer = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    encoded = pa.Array.from_buffers(
        pa.binary(values.itemsize), len(values), [None, buffer]
    ).dictionary_encode()
    codes = encoded.indices.to_numpy()
    unique_indices = np.empty(len(encoded.dictionary), np.int64)
    unique_indices[codes] = np.arange(len(values))
    return unique_indices, codes
