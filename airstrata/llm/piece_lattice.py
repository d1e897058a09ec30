"""SentencePiece segmentation lattice with Viterbi and n-best decoding.

Each edge is scored by its piece's log-probability. BPE models have no probabilities but list pieces
by frequency, so their scores are approximated with Zipf's law. A BPE edge also incurs
``DETOUR_PENALTY`` if the merge order cannot produce its piece after the best preceding piece, which
makes the best path match the model's own encoding.
"""

import heapq
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import count, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from airstrata.llm.merge_order import NO_PIECE, MergeOrder
from airstrata.llm.tasks import list_array
from airstrata.llm.texts import TextBatch

SPACE_MARKER = "▁"
# Scores are quantized to multiples of this unit so that sums and ties are exact.
SCORE_UNIT = 2.0**-16
# Much larger than any score gain from other pieces over the span that one edge affects.
DETOUR_PENALTY = round(1024 / SCORE_UNIT)
# Sentinel margin for a word with only one possible segmentation.
NO_ALTERNATIVE = 1 << 60
# Words up to this length are segmented in vectorized batches, and longer ones individually.
SHORT_WORD_BYTES = 64

# The A* queue is pruned to n_best partial paths once it exceeds n_best by more than this.
_AGENDA_SLACK = 64
_UNREACHED = -(1 << 62)
_END_SYMBOL = 256
_ALPHABET_SIZE = 257


class PieceLattice:
    """A vocabulary stored as a trie over UTF-8 bytes, with byte fallback where no piece matches."""

    def __init__(self, model_proto: bytes) -> None:
        model = SentencePieceProcessor(model_proto=model_proto)
        self.prefix = b" " if model.normalize("a").startswith(SPACE_MARKER) else b""
        self.spellings = [b""] * len(model)
        self._byte_pieces = np.full(256, -1)
        self._children = {}
        self._piece_at = [NO_PIECE]
        normal_piece_ids = {}
        for piece, token in enumerate(model.id_to_piece(list(range(len(model))))):
            if model.is_byte(piece):
                self.spellings[piece] = bytes([int(token[1:-1], 16)])
                self._byte_pieces[self.spellings[piece][0]] = piece
            elif not (
                model.is_control(piece)
                or model.is_unknown(piece)
                or model.is_unused(piece)
            ):
                self.spellings[piece] = token.replace(SPACE_MARKER, " ").encode()
                self._add_to_trie(piece)
                normal_piece_ids[token] = piece
        if self._byte_pieces.min() < 0:
            raise ValueError("the model needs byte fallback")
        self._may_cut = np.ones((256, 256), bool)
        self._may_cut[:, 0x80:0xC0] = False
        for pair in {
            pair for piece_bytes in self.spellings for pair in pairwise(piece_bytes)
        }:
            self._may_cut[pair] = False
        self._short_forward = lru_cache(1 << 11)(self._forward)
        scores = np.array(model.get_score(list(range(len(model)))))
        self._merges = None
        # Integer scores indicate a BPE model, where they are negated merge ranks.
        if (scores == np.round(scores)).all():
            self._merges = MergeOrder(normal_piece_ids, -scores)
            frequencies = 1 / np.arange(1, len(model) + 1)
            scores = np.log(frequencies / frequencies.sum())
        self.scores = np.round(scores / SCORE_UNIT).astype(np.int64)
        self.spelling_array = pa.array(self.spellings, pa.large_binary())
        # Reuse edge tuples across positions. The cache holds at most two per piece.
        self._edge = lru_cache(None)(self._make_edge)
        self._lengths = np.array([len(piece_bytes) for piece_bytes in self.spellings])
        self._trie_edges, self._trie_pieces = pd.Index(self._children), np.array(
            self._piece_at
        )

    def word_bounds(self, texts: TextBatch) -> np.ndarray:
        """Return *word* offsets, splitting between characters that are not adjacent in any piece."""
        data = np.frombuffer(texts.data, np.uint8)
        return texts.cut(self._may_cut[data[:-1], data[1:]])

    def paths(self, words: Sequence[bytes], n_best: int) -> list[tuple[int, list[int]]]:
        """Return the ``n_best`` segmentations of a word sequence as ``(score, pieces)``, best first.

        Runs A* backward from the end of the sequence. The forward Viterbi score is an exact
        heuristic for the remaining path, so no expansion is wasted and only the top ``n_best``
        partial paths need to be retained.
        """
        in_edges, forward = [[]], [0]
        for word in words:
            is_short = len(word) <= SHORT_WORD_BYTES
            edges, scores = (
                self._short_forward(word) if is_short else self._forward(word)
            )
            in_edges += edges[1:]
            forward += [forward[-1] + score for score in scores[1:]]
        tiebreaker, results = count(), []
        heap = [(-forward[-1], len(forward) - 1, next(tiebreaker), 0, None)]
        while heap and len(results) < n_best:
            if len(heap) > n_best + _AGENDA_SLACK:
                heap = sorted(heap)[:n_best]
            _, end, _, score, tail = heapq.heappop(heap)
            if end == 0:
                pieces = []
                while tail:
                    piece, tail = tail
                    pieces.append(piece)
                results.append((score, pieces))
            for length, piece, weight in in_edges[end]:
                start, new_score = end - length, score + weight
                entry = (
                    -new_score - forward[start],
                    start,
                    next(tiebreaker),
                    new_score,
                    (piece, tail),
                )
                heapq.heappush(heap, entry)
        return results

    def best_paths(self, words: TextBatch) -> tuple[pa.ListArray, np.ndarray]:
        """Run vectorized Viterbi decoding on a batch of short words.

        Returns each word's best pieces and the score margin over its second-best segmentation.
        """
        symbols = np.frombuffer(words.data, np.uint8).astype(np.int64)
        symbols = np.insert(symbols, words.bounds[1:], _END_SYMBOL)
        offsets = words.bounds + np.arange(len(words.bounds))
        best, second_best = np.full((2, len(symbols)), _UNREACHED)
        best[offsets[:-1]] = 0
        best_piece = np.full(len(symbols), NO_PIECE, np.int32)
        cursors = offsets[:-1]
        while (cursors := cursors[symbols[cursors] != _END_SYMBOL]).size:
            for starts, ends, pieces in self._edges(
                symbols, cursors[best[cursors] > _UNREACHED]
            ):
                score = best[starts] + self.scores[pieces]
                prev_best = best[ends]
                if self._merges:
                    score -= DETOUR_PENALTY * ~self._merges.all_stay_apart(
                        best_piece[starts], pieces
                    )
                second_best[ends] = np.maximum(
                    second_best[ends], np.minimum(score, prev_best)
                )
                best[ends] = np.maximum(score, prev_best)
                best_piece[ends] = np.where(score > prev_best, pieces, best_piece[ends])
            cursors = cursors + 1

        on_path = np.zeros(len(symbols), bool)
        positions = offsets[1:] - 1
        while (positions := positions[best_piece[positions] >= 0]).size:
            on_path[positions] = True
            positions = positions - self._lengths[best_piece[positions]]
        path = np.flatnonzero(on_path)
        path_offsets = np.searchsorted(path, offsets)
        margins = np.minimum.reduceat(best[path] - second_best[path], path_offsets[:-1])
        return list_array(path_offsets, best_piece[path]), np.minimum(
            margins, NO_ALTERNATIVE
        )

    def _edges(
        self, symbols: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the outgoing edges of ``starts`` as ``(starts, ends, pieces)``, grouped by length."""
        needs_fallback = np.ones(len(starts), bool)
        active = np.arange(len(starts))
        ends = starts
        nodes = np.zeros(len(starts), np.int64)
        while active.size:
            nodes = (
                self._trie_edges.get_indexer(nodes * _ALPHABET_SIZE + symbols[ends]) + 1
            )
            keep = np.flatnonzero(nodes > 0)
            active = active[keep]
            ends = ends[keep] + 1
            nodes = nodes[keep]
            pieces = self._trie_pieces[nodes]
            matches = np.flatnonzero(pieces >= 0)
            needs_fallback[active[matches]] = False
            yield starts[active[matches]], ends[matches], pieces[matches]
        fallback_starts = starts[needs_fallback]
        yield fallback_starts, fallback_starts + 1, self._byte_pieces[
            symbols[fallback_starts]
        ]

    def _forward(
        self, text: bytes
    ) -> tuple[list[list[tuple[int, int, int]]], list[int]]:
        """Return each position's incoming ``(length, piece, score)`` edges and Viterbi score."""
        in_edges = [[] for _ in range(len(text) + 1)]
        forward = [0] + [_UNREACHED] * len(text)
        best_piece = [NO_PIECE] * (len(text) + 1)
        for start, byte in enumerate(text):
            if forward[start] == _UNREACHED:
                continue
            out_edges, node, end = [], 0, start
            while end < len(text) and (
                node := self._children.get(node * _ALPHABET_SIZE + text[end])
            ):
                end += 1
                if self._piece_at[node] >= 0:
                    out_edges.append((end, self._piece_at[node]))
            for end, piece in out_edges or [(start + 1, int(self._byte_pieces[byte]))]:
                is_compatible = not self._merges or self._merges.stay_apart(
                    best_piece[start], piece
                )
                _, _, weight = edge = self._edge(piece, is_compatible)
                in_edges[end].append(edge)
                if forward[start] + weight > forward[end]:
                    forward[end], best_piece[end] = forward[start] + weight, piece
        return in_edges, forward

    def _make_edge(self, piece: int, is_compatible: bool) -> tuple[int, int, int]:
        weight = int(self.scores[piece]) - (0 if is_compatible else DETOUR_PENALTY)
        return len(self.spellings[piece]), piece, weight

    def _add_to_trie(self, piece: int) -> None:
        node = 0
        for byte in self.spellings[piece]:
            node = self._children.setdefault(
                node * _ALPHABET_SIZE + byte, len(self._piece_at)
            )
            if node == len(self._piece_at):
                self._piece_at.append(NO_PIECE)
        self._piece_at[node] = piece
