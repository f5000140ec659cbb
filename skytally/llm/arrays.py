"""NumPy and Arrow helpers used within tasks: hashing, range expansion and batch slicing."""

from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skytally.llm.runtime import Batches

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_FIRST_MULTIPLIER = 0xBF58476D1CE4E5B9
_SECOND_MULTIPLIER = 0x94D049BB133111EB

SLICE_ROWS = 1 << 10
_SLICE_BYTES = 1 << 18
_CACHED_POWERS = 2 * _SLICE_BYTES


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= _FIRST_MULTIPLIER
    values ^= values >> 27
    values *= _SECOND_MULTIPLIER
    values ^= values >> 31
    return values


@lru_cache(maxsize=2)
def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


class RollingHash:
    """Polynomial rolling hash that uses prefix sums to hash any slice of `values` in O(1)."""

    def __init__(self, values: np.ndarray):
        count = max(len(values) + 1, _CACHED_POWERS)
        self._unshift = _powers(pow(GOLDEN_RATIO_64, -1, 2**64), count)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.multiply(
            values,
            _powers(GOLDEN_RATIO_64, count)[1 : len(values) + 1],
            out=self._sums[1:],
        )
        np.cumsum(self._sums, out=self._sums)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the hash of each `values[start:end]`."""
        return (self._sums[ends] - self._sums[starts]) * self._unshift[starts]

    def windows(self, width: int) -> np.ndarray:
        """Return the hash of every sliding window of `width` values."""
        hashes = self._sums[width:] - self._sums[:-width]
        hashes *= self._unshift[: len(hashes)]
        return hashes


def expand_ranges(
    starts: np.ndarray | int, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten ranges into two arrays: each element's range index and its value."""
    range_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        range_ids,
        np.arange(len(range_ids)) + (starts - np.cumsum(counts) + counts)[range_ids],
    )


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.flatnonzero(is_run_start)


def lists(values: np.ndarray, parent_indices: np.ndarray, count: int) -> pa.ListArray:
    """Group `values` into `count` lists by `parent_indices`, which must be non-decreasing."""
    return pa.ListArray.from_arrays(
        np.searchsorted(parent_indices, np.arange(count + 1)), values
    )


def slice_text_batches(batches: Batches, *columns: str) -> Batches:
    """Split batches into slices of at most `SLICE_ROWS` rows whose working arrays fit in CPU cache.

    Row size is the total byte length of `columns`, which defaults to `text`.
    """
    for batch in batches:
        row_bytes = sum(
            pc.binary_length(batch[name]).to_numpy() for name in columns or ["text"]
        )
        byte_buckets = np.cumsum(row_bytes) // _SLICE_BYTES
        starts = find_run_starts(byte_buckets, np.arange(len(batch)) // SLICE_ROWS)
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)
