"""Weighted shingling, probability Jaccard similarity and ProbMinHash signatures.

The similarity follows Moulton and Jiang (2018) and reduces to the standard Jaccard index for texts
with no repeated shingles. The signatures follow Ertl (2020).
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from airstrata.llm.texts import (
    ALPHANUMERIC,
    GOLDEN_RATIO_64,
    HashBatch,
    TextBatch,
    sizes_to_offsets,
    mix64,
)

_MAX_MATRIX_CELLS = 1 << 20


@dataclass(frozen=True)
class Shingles:
    """The distinct shingles of each text in a batch, with weights normalized per text."""

    hashes: HashBatch
    shares: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array, size: int) -> Self:
        """Build shingles of ``size`` lowercased words, split on ASCII punctuation and whitespace.

        A shingle that occurs ``n`` times has weight ``1 + ln(n)``, so repeated lines do not
        dominate. A text with fewer than ``size`` words yields one shingle, or none if it has no words.
        """
        words = TextBatch.of(pc.utf8_lower(strings)).words(ALPHANUMERIC)
        pad_sizes = np.where(words.sizes > 0, np.maximum(size - words.sizes, 0), 0)
        padded = np.insert(words.values, np.repeat(words.bounds[1:], pad_sizes), 0)
        ngrams = HashBatch(padded, sizes_to_offsets(words.sizes + pad_sizes)).ngrams(
            size
        )
        # factorize assigns codes in order of first occurrence.
        codes, _ = pd.factorize(ngrams.keys)
        distinct = ngrams.where(np.diff(np.maximum.accumulate(codes), prepend=-1) > 0)
        weights = 1 + np.log(np.bincount(codes))
        return cls(distinct, weights / distinct.total(weights)[distinct.owners])

    def signatures(self, length: int) -> np.ndarray:
        """Compute a ProbMinHash signature of ``length`` shingle hashes for each text.

        Each shingle seeds a Poisson process whose rate is its normalized weight. Arrivals are
        assigned to random registers, and each register keeps the earliest, so two texts match in a
        register with probability equal to their similarity. A shingle is dropped once its arrival
        time exceeds that of every register of its text, giving a cost of about
        ``shingles + length * ln(length)``.
        """
        min_times = np.full((len(self.hashes.sizes), length), np.inf)
        signatures = np.zeros(min_times.shape, np.uint64)
        shingles = self.hashes.values
        text_idx = self.hashes.owners
        rates = self.shares
        last_times, n_draws = np.zeros(len(shingles)), 0
        while len(shingles):
            # Grow the batch size, since short texts need many arrivals per shingle.
            counters = (
                np.arange(n_draws, n_draws + 1 + n_draws // 3, dtype=np.uint64) + 1
            )
            random_bits = mix64(shingles + (counters * GOLDEN_RATIO_64)[:, None])
            intervals = (
                -np.log(((random_bits >> 24).view(np.int64) + 1) * 2.0**-40) / rates
            )
            times = last_times + (
                np.cumsum(intervals, axis=0) if len(counters) > 1 else intervals
            )
            registers = text_idx * length + (
                (random_bits & 0xFFFFFF).view(np.int64) * length >> 24
            )
            np.minimum.at(min_times.ravel(), registers.ravel(), times.ravel())
            min_idx = np.flatnonzero(min_times.ravel()[registers] == times)
            signatures.ravel()[registers.ravel()[min_idx]] = shingles[
                min_idx % len(shingles)
            ]

            active = np.flatnonzero(times[-1] < min_times.max(axis=1)[text_idx])
            shingles = shingles[active]
            text_idx = text_idx[active]
            rates = rates[active]
            last_times = times[-1][active]
            n_draws = n_draws + len(counters)
        return signatures

    def similarity(self, a: int, b: int) -> float:
        """Compute the exact probability Jaccard similarity of the texts at indices ``a`` and ``b``.

        This is the sum over shared shingles ``i`` of ``1 / sum_j max(x_j / x_i, y_j / y_i)``. After
        sorting by ``x / y``, the maximum is the ``y`` term for ``j <= i`` and the ``x`` term otherwise.
        """
        slice_a, slice_b = (slice(*self.hashes.bounds[idx : idx + 2]) for idx in (a, b))
        _, shared_a, shared_b = np.intersect1d(
            self.hashes.values[slice_a],
            self.hashes.values[slice_b],
            True,
            return_indices=True,
        )
        x = self.shares[slice_a][shared_a]
        y = self.shares[slice_b][shared_b]
        order = np.argsort(x / y)
        x, y = x[order], y[order]
        return float(
            np.sum(1 / ((1 - np.cumsum(x)) / x + (1 - y.sum() + np.cumsum(y)) / y))
        )

    def similarity_bounds(self) -> np.ndarray:
        """Compute pairwise upper bounds on similarity, which are tight unless shingles repeat.

        If shared shingles account for fractions ``p`` and ``q`` of two texts' weights, their
        similarity is at most ``1 / (1/p + 1/q - 1)``.
        """
        n_texts = len(self.hashes.sizes)
        codes, _ = pd.factorize(self.hashes.values)
        is_shared = np.bincount(codes) > 1
        shared_idx = np.flatnonzero(is_shared[codes])
        chunk_size = max(min(_MAX_MATRIX_CELLS // n_texts, is_shared.sum()), 1)
        chunks, columns = np.divmod(
            (np.cumsum(is_shared) - 1)[codes[shared_idx]], chunk_size
        )
        overlap = np.full((n_texts, n_texts), 1e-12)
        for chunk in range(chunks.max(initial=-1) + 1):
            idx = shared_idx[chunks == chunk]
            weights = np.zeros((n_texts, chunk_size))
            weights[self.hashes.owners[idx], columns[chunks == chunk]] = self.shares[
                idx
            ]
            overlap += weights @ np.sign(weights).T
        return 1 / (1 / overlap + 1 / overlap.T - 1)


def band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each signature band to an LSH key. Keys match only for the same band and contents."""
    n_texts, length = signatures.shape
    salted = mix64(signatures + np.arange(length, dtype=np.uint64) * GOLDEN_RATIO_64)
    return (
        salted.reshape(n_texts, n_bands, length // n_bands).sum(axis=2).view(np.int64)
    )
