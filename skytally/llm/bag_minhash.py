"""Vectorized BagMinHash (Ertl, 2018) over multisets (bags) of word shingles.

Each element of a bag generates points from a Poisson process over weight and time, seeded only by
that element. A point is accepted if it lies below the element's weight, and each signature slot
keeps the earliest accepted point assigned to it. The probability that two bags match in a slot
then equals their weighted Jaccard similarity.
"""

import hashlib
from itertools import pairwise

import numpy as np
import pyarrow as pa

from skytally.llm.arrays import (
    GOLDEN_RATIO_64,
    SLICE_ROWS,
    RollingHash,
    expand_ranges,
    find_run_starts,
    mix_hash64,
)
from skytally.llm.units import Words

_ROW_BITS = (SLICE_ROWS - 1).bit_length()
_ELEMENT_BITS = 64 - _ROW_BITS
# Each point uses 32 random bits for time, 16 for its step in a weight range and 16 for its slot.
_STEPS = 1 << 16


class Bags:
    """Shingle multisets for up to `SLICE_ROWS` texts.

    Shingle `elements[i]` occurs `weights[i]` times in text `owners[i]`. A text shorter than the
    shingle size, including an empty one, is treated as a single shingle.
    """

    def __init__(self, texts: pa.Array, shingle_size: int):
        words = Words(texts)
        self.sizes = np.maximum(np.diff(words.bounds) - shingle_size + 1, 1)
        row, start = expand_ranges(words.bounds[:-1], self.sizes)
        end = np.minimum(start + shingle_size, words.bounds[row + 1])
        hashes = mix_hash64(RollingHash(words.values).spans(start, end))
        sorted_keys = np.sort(
            (row.view(np.uint64) << _ELEMENT_BITS) | (hashes >> _ROW_BITS)
        )
        run_starts = find_run_starts(sorted_keys)
        self._keys = sorted_keys[run_starts]
        self.owners, self.elements = row[run_starts], self._keys << _ROW_BITS
        self.weights = np.diff(run_starts, append=len(sorted_keys))

    def digests(self) -> list[bytes]:
        """Return the SHA-256 digest of each bag."""
        entries = np.column_stack([self.elements, self.weights.view(np.uint64)])
        offsets = np.searchsorted(self.owners, np.arange(len(self.sizes) + 1))
        return [
            hashlib.sha256(entries[start:end]).digest()
            for start, end in pairwise(offsets)
        ]

    def similarity(self, other: "Bags") -> np.ndarray:
        """Return the row-wise weighted Jaccard similarity with `other`."""
        indices = np.searchsorted(other._keys, self._keys).clip(
            max=len(other._keys) - 1
        )
        shared = np.minimum(self.weights, other.weights[indices]) * (
            other._keys[indices] == self._keys
        )
        intersection = np.bincount(self.owners, shared, len(self.sizes))
        return intersection / (self.sizes + other.sizes - intersection)


def compute_signatures(bags: Bags, num_slots: int) -> np.ndarray:
    """Compute a signature of `num_slots` values for each bag.

    The weight axis is split into the dyadic ranges (0, 1], (1, 2], (2, 4] and so on, each with its
    own Poisson process. An element only samples the ranges that its weight reaches. A process stops
    once its time exceeds every slot value of its bag, which usually happens at its first point.
    """
    element_idx, level = expand_ranges(
        0, np.frexp(bags.weights - 1)[1].astype(np.int64) + 1
    )
    lower_bound = (1 << level) >> 1
    rate = np.maximum(lower_bound, 1)
    threshold = ((bags.weights[element_idx] - lower_bound) * _STEPS // rate).view(
        np.uint64
    )
    seed = mix_hash64(bags.elements[element_idx] | level.view(np.uint64))
    bag_idx = bags.owners[element_idx]
    last_time = np.zeros(len(seed))
    num_drawn = 0

    min_times = np.full((len(bags.sizes), num_slots), np.inf)
    while len(seed):
        # Batch sizes double independently of the data, so equal elements get identical times.
        draw_ids = np.arange(num_drawn, max(2 * num_drawn, 1), dtype=np.uint64) + 1
        bits = mix_hash64(seed + draw_ids[:, None] * GOLDEN_RATIO_64)
        times = (
            last_time - np.cumsum(np.log(((bits >> 32) + 0.5) / 2**32), axis=0) / rate
        )
        slot_idx = bag_idx * num_slots + ((bits & 0xFFFF) * num_slots >> 16).view(
            np.int64
        )
        accepted_times = np.where((bits >> 16) & 0xFFFF < threshold, times, np.inf)
        np.minimum.at(min_times.reshape(-1), slot_idx.ravel(), accepted_times.ravel())
        active = np.flatnonzero(times[-1] < min_times.max(axis=1)[bag_idx])
        seed = seed[active]
        rate = rate[active]
        threshold = threshold[active]
        bag_idx = bag_idx[active]
        last_time = times[-1, active]
        num_drawn = num_drawn + len(draw_ids)
    # Casting to float32 hides last-bit differences in logarithms between processors.
    return min_times.astype(np.float32)


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each signature into `num_bands` equal LSH bands and return one hash per band."""
    bands = signatures.view(np.uint32).reshape(len(signatures), num_bands, -1)
    keys = np.arange(1, num_bands + 1, dtype=np.uint64) * GOLDEN_RATIO_64
    for values in np.moveaxis(bands, 2, 0):
        keys = mix_hash64(keys + values)
    return keys.view(np.int64)
