"""Vectorised word and n-gram hashing for text batches stored as flat arrays of UTF-8 bytes."""

import re
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def byte_classes(*patterns: bytes) -> bytes:
    """Build a table mapping each byte to the 1-based index of its first matching pattern, or 0."""

    def classify_byte(byte: bytes) -> int:
        return next(
            (n for n, pattern in enumerate(patterns, 1) if re.match(pattern, byte)), 0
        )

    return bytes(classify_byte(bytes([value])) for value in range(256))


NON_SPACE = byte_classes(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_classes(rb"[0-9A-Za-z\x80-\xFF]")
CONTINUATION = byte_classes(rb"[\x80-\xBF]")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert sizes to cumulative offsets, starting at 0 and ending at the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


@dataclass(frozen=True)
class HashBatch:
    """Sequences of 64-bit hashes: text ``i`` has ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @cached_property
    def sizes(self) -> np.ndarray:
        """The number of hashes in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each hash belongs to."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    @cached_property
    def keys(self) -> np.ndarray:
        """Hashes salted with their text index, so equal values match only within the same text."""
        return self.values + self.owners.view(np.uint64) * _MIX_2

    def total(self, weights: np.ndarray) -> np.ndarray:
        """Sum ``weights`` per text, given one weight per hash."""
        return np.bincount(self.owners, weights, len(self.sizes))

    def is_repeat(self, first_too: bool = False) -> np.ndarray:
        """Flag duplicate hashes within each text, including first occurrences if ``first_too``."""
        return (
            pd.Series(self.keys)
            .duplicated(keep=False if first_too else "first")
            .to_numpy()
        )

    def where(self, mask: np.ndarray) -> Self:
        """Filter the hashes by a boolean mask."""
        positions = np.flatnonzero(mask)
        return HashBatch(
            self.values[positions], np.searchsorted(positions, self.bounds)
        )

    def starts_ngram(self, n: int) -> np.ndarray:
        """Flag the hashes that are followed by at least ``n - 1`` more in the same text."""
        is_start = np.ones(len(self.values), bool)
        for offset in range(1, n):
            is_start[self.bounds[1:][self.sizes >= offset] - offset] = False
        return is_start

    def ngrams(self, n: int) -> Self:
        """Hash every sliding window of ``n`` values within each text."""
        window_hashes = self.values.copy()
        for offset in range(1, n):
            window_hashes *= GOLDEN_RATIO_64
            window_hashes[:-offset] += self.values[offset:]
        return HashBatch(mix64(window_hashes), self.bounds).where(self.starts_ngram(n))


@dataclass(frozen=True)
class TextBatch:
    """Texts in one contiguous buffer: text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Build a batch from an Arrow string or binary array, treating nulls as empty."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        return cls(
            bytes(memoryview(data or b"")[bounds[0] : bounds[-1]]), bounds - bounds[0]
        )

    def to_arrow(self) -> pa.LargeBinaryArray:
        """Return the texts as a zero-copy Arrow binary array."""
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self.bounds) - 1, buffers)

    def classes(self, table: bytes) -> np.ndarray:
        """Classify every byte using a lookup table from ``byte_classes``."""
        return np.frombuffer(self.data.translate(table), np.uint8)

    def count(self, table: bytes) -> np.ndarray:
        """Count the bytes in each text that match a single-class lookup table."""
        positions = np.flatnonzero(self.classes(table).view(bool))
        return np.diff(np.searchsorted(positions, self.bounds))

    def cut(self, split_after: np.ndarray) -> np.ndarray:
        """Return the offsets that split the buffer between texts and after each flagged byte."""
        is_boundary = np.empty(len(self.data) + 1, bool)
        is_boundary[1:-1] = split_after
        is_boundary[self.bounds] = True
        return np.flatnonzero(is_boundary)

    def spans(self, table: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return start and end offsets of maximal runs of same-class bytes, excluding class 0."""
        classes = self.classes(table)
        run_bounds = self.cut(classes[1:] != classes[:-1])
        runs = np.flatnonzero(classes[run_bounds[:-1]] != 0)
        return run_bounds[runs], run_bounds[runs + 1]

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> HashBatch:
        """Hash the full contents of each span in 8-byte chunks."""
        uint64_view = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), strides=(1,)
        )

        def hash_chunk(start: np.ndarray, end: np.ndarray) -> np.ndarray:
            remaining_bytes = end - start
            chunk = uint64_view[start] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            return mix64(chunk + remaining_bytes.view(np.uint64) * GOLDEN_RATIO_64)

        values = hash_chunk(starts, ends)
        long_spans = np.flatnonzero(ends - starts > 8)
        n_extra = (ends[long_spans] - starts[long_spans] - 1) // 8
        span_ids = np.repeat(long_spans, n_extra)
        chunk_ids = np.arange(1, len(span_ids) + 1) - np.repeat(
            sizes_to_offsets(n_extra)[:-1], n_extra
        )
        np.add.at(
            values,
            span_ids,
            hash_chunk(starts[span_ids] + 8 * chunk_ids, ends[span_ids]),
        )
        return HashBatch(values, np.searchsorted(starts, self.bounds))

    def words(self, table: bytes = NON_SPACE) -> HashBatch:
        """Hash each text's words, where a word is a run of same-class bytes."""
        return self.hashes(*self.spans(table))
