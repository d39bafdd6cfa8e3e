"""Helpers for ragged arrays stored as flat values and offsets: sequence `i` is `values[offsets[i]:offsets[i + 1]]`."""

from collections.abc import Iterator

import numpy as np

# Fibonacci hashing multiplier, used to mix bits: the odd integer closest to 2**64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(np.asarray(lengths, np.int64), out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def gather(
    values: np.ndarray, offsets: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of the sequences at `indices`."""
    lengths = offsets[indices + 1] - offsets[indices]
    return values[concat_ranges(offsets[indices], lengths)], lengths_to_offsets(lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each sequence, or 0 if it is empty."""
    totals = np.zeros(len(offsets) - 1, values.dtype)
    non_empty = offsets[1:] > offsets[:-1]
    totals[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return totals


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def find(sorted_values: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Binary search a sorted, non-empty array. Return an in-bounds index for each key and whether it was found."""
    index = np.minimum(np.searchsorted(sorted_values, keys), len(sorted_values) - 1)
    return index, sorted_values[index] == keys


def iter_bounded_slices(offsets: np.ndarray, max_elements: int) -> Iterator[slice]:
    """Yield slices of consecutive sequences totaling at most `max_elements`. A longer sequence gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            int(np.searchsorted(offsets, offsets[start] + max_elements, "right")) - 1,
            start + 1,
        )
        yield slice(start, end)
        start = end


def hash_ngrams(values: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a 64-bit hash of each n-gram in `values`."""
    hashes = values.astype(np.uint64)
    for step in _doubling_steps(ngram_size):
        mixed = hashes[:-step] * GOLDEN_RATIO_64
        mixed ^= mixed >> np.uint64(29)
        mixed += hashes[step:]
        hashes = mixed
    return (hashes * GOLDEN_RATIO_64).view(np.int64)


def sliding_min(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window over `values`."""
    for step in _doubling_steps(window_size):
        values = np.minimum(values[:-step], values[step:])
    return values


def _doubling_steps(window_size: int) -> Iterator[int]:
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        yield step
        covered += step
