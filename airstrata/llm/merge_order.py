"""Check which adjacent token pairs a BPE SentencePiece model can produce.

BPE encodes text by repeatedly merging the pair with the lowest rank, breaking ties from the left.
The result is the only segmentation in which every pair of adjacent tokens is compatible, meaning
that encoding their concatenation yields the same two tokens.
"""

from collections.abc import Iterator, Mapping
from functools import lru_cache
from itertools import pairwise
from math import inf

import numpy as np
import pandas as pd

NO_PIECE = -1


class MergeOrder:
    """The BPE merge sequence of each piece, from individual characters to a single symbol.

    Each state stores the current first and last symbols and the rank of the next merge. Two pieces
    are checked by replaying their merges in rank order and looking for a cross-boundary merge.
    """

    def __init__(self, ids: Mapping[str, int], ranks: np.ndarray) -> None:
        self._base = len(ranks) + 1
        token_ranks = {token: float(ranks[piece_id]) for token, piece_id in ids.items()}
        self._across = {
            ids[token[:split]] * self._base + ids[token[split:]]: rank
            for token, rank in token_ranks.items()
            for split in range(1, len(token))
            if token[:split] in ids and token[split:] in ids
        }
        # Byte pieces and NO_PIECE map to state 0, which never merges.
        self._states, self._first_state = [(NO_PIECE, NO_PIECE, inf)], np.zeros(
            self._base, int
        )
        self._can_form = np.ones(self._base, bool)
        for token, piece_id in ids.items():
            self._first_state[piece_id] = len(self._states)
            for symbols, rank in _merges(token, token_ranks):
                first, last = (ids.get(symbols[idx], NO_PIECE) for idx in (0, -1))
                self._states.append((first, last, rank))
            self._can_form[piece_id] = len(symbols) == 1
        self._state_columns = [
            np.array(column) for column in zip(*self._states, strict=True)
        ]
        self._pairs, self._pair_ranks = (
            pd.Index(self._across),
            np.r_[[*self._across.values()], inf],
        )
        self.stay_apart = lru_cache(1 << 15)(self._stay_apart)

    def all_stay_apart(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Vectorized ``stay_apart`` that checks each distinct pair only once."""
        codes, pairs = pd.factorize(left_ids.astype(np.int64) * self._base + right_ids)
        first_ids, last_ids, next_ranks = self._state_columns
        is_compatible = self._can_form[pairs % self._base]
        active = np.arange(len(pairs))
        left, right = (
            self._first_state[piece_ids] for piece_ids in np.divmod(pairs, self._base)
        )
        while active.size:
            boundary_idx = self._pairs.get_indexer(
                last_ids[left] * self._base + first_ids[right]
            )
            boundary_rank = self._pair_ranks[boundary_idx]
            left_rank = next_ranks[left]
            right_rank = next_ranks[right]
            is_merged = (boundary_rank < left_rank) & (boundary_rank <= right_rank)
            is_compatible[active[is_merged]] = False
            keep = np.flatnonzero(
                ~is_merged & (np.minimum(left_rank, right_rank) < inf)
            )
            step_left = left_rank[keep] <= right_rank[keep]
            active = active[keep]
            left = left[keep] + step_left
            right = right[keep] + ~step_left
        return is_compatible[codes]

    def _stay_apart(self, left_id: int, right_id: int) -> bool:
        left = self._first_state[left_id]
        right = self._first_state[right_id]
        while True:
            (_, last, left_rank), (first, _, right_rank) = (
                self._states[left],
                self._states[right],
            )
            boundary_rank = self._across.get(last * self._base + first, inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank == right_rank == inf:
                return bool(self._can_form[right_id])
            left, right = (
                (left + 1, right) if left_rank <= right_rank else (left, right + 1)
            )


def _merges(
    token: str, token_ranks: Mapping[str, float]
) -> Iterator[tuple[list[str], float]]:
    """Yield ``(symbols, rank)`` before each merge, then the final symbols with rank ``inf``."""
    symbols = list(token)
    while True:
        ranks = [token_ranks.get(a + b, inf) for a, b in pairwise(symbols)]
        yield symbols, (min_rank := min(ranks, default=inf))
        if min_rank == inf:
            return
        idx = ranks.index(min_rank)
        symbols = [*symbols[:idx], symbols[idx] + symbols[idx + 1], *symbols[idx + 2 :]]
