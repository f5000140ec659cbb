"""Flatten a text column into one sequence of *units*, which are either bytes or words.

Text i spans the units in `[bounds[i], bounds[i + 1])`. Equal units have equal `values`.
"""

from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from skytally.llm.arrays import RollingHash, mix_hash64
from skytally.llm.runtime import make_arrow_udf


def _to_binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class Bytes:
    """Byte-level view of an array of non-null binary texts."""

    def __init__(self, texts: pa.Array):
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        self.bounds = offsets - offsets[0]
        self.values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]

    def between(self, offsets: np.ndarray) -> pa.Array:
        """Return zero-copy byte slices between consecutive offsets."""
        return _to_binary_array(offsets, self.values)

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the text of each byte range."""
        data = self.values.tobytes()
        return [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())]

    def without(
        self, row_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> pa.Array:
        """Remove byte ranges from the texts. Ranges must be disjoint and within the given rows."""
        depth_deltas = np.zeros(len(self.values) + 1, np.int8)
        depth_deltas[starts] += 1
        depth_deltas[ends] -= 1
        retained_bytes = self.values[np.cumsum(depth_deltas[:-1], dtype=np.int8) == 0]
        removed_counts = np.bincount(
            row_indices + 1, ends - starts, len(self.bounds)
        ).astype(np.int64)
        return _to_binary_array(
            self.bounds - np.cumsum(removed_counts), retained_bytes
        ).cast(pa.binary())


class Words:
    """Word-level view of an array of non-null binary texts, split on ASCII whitespace."""

    def __init__(self, texts: pa.Array):
        self._bytes = Bytes(texts)
        self._in_word = self._is_word_byte(self._bytes.values)
        # same_word[i] is true if bytes i - 1 and i belong to the same word.
        same_word = np.zeros(len(self._in_word) + 1, bool)
        same_word[1:-1] = self._in_word[1:] & self._in_word[:-1]
        same_word[self._bytes.bounds] = False
        self._starts = np.flatnonzero(self._in_word & ~same_word[:-1])
        self._ends = np.flatnonzero(self._in_word & ~same_word[1:]) + 1
        self.bounds = np.searchsorted(self._starts, self._bytes.bounds)

    @staticmethod
    def _is_word_byte(data: np.ndarray) -> np.ndarray:
        return (data != 0x20) & ((data < 0x09) | (data > 0x0D))

    @cached_property
    def values(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        hashes = RollingHash(self._bytes.values).spans(self._starts, self._ends)
        return mix_hash64(hashes + (self._ends - self._starts).view(np.uint64))

    def spellings(self) -> pa.Array:
        """Return the bytes of each word."""
        offsets = np.concatenate([[0], np.cumsum(self._ends - self._starts)])
        return _to_binary_array(offsets, self._bytes.values[self._in_word])

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the words in each range, joined by single spaces."""
        raw_excerpts = self._bytes.excerpts(self._starts[starts], self._ends[ends - 1])
        return [b" ".join(excerpt.split()) for excerpt in raw_excerpts]

    def without(
        self, row_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> pa.Array:
        """Remove word ranges and their trailing whitespace from the texts."""
        next_word_starts = np.append(self._starts, len(self._in_word))[ends]
        byte_ends = np.minimum(next_word_starts, self._bytes.bounds[row_indices + 1])
        return self._bytes.without(row_indices, self._starts[starts], byte_ends)


def _count_words(texts: pa.Array) -> pa.Array:
    return pa.array(np.diff(Words(texts).bounds))


def word_count(text: Column) -> Column:
    """Count the words in a non-null text. Several times faster than a regex."""
    return make_arrow_udf(_count_words, "long")(text)
