"""Exact token counts for every prefix of a text, for BPE vocabularies with an end-of-word suffix.

A token sequence is a valid BPE encoding if and only if every adjacent pair is one (Berglund and
van der Merwe, 2023). So exactly one of the tokens that end at a position can follow the last token
of the preceding prefix, and ``count[i] = count[i - len(token)] + 1``. These counts are stored per
document, so token budget checks and truncation become array lookups in plain Spark SQL.
"""

import json
import re
import unicodedata
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import accumulate, pairwise
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    element_at,
    get,
    greatest,
    least,
    lit,
    octet_length,
    size,
    transform,
    when,
)
from tokenizers import Regex, normalizers, pre_tokenizers

from airstrata.llm.tasks import (
    broadcast_vocabulary,
    list_array,
    ship_library,
    iter_slices,
)
from airstrata.llm.texts import CONTINUATION, TextBatch, sizes_to_offsets, byte_classes

# The normalisation steps and pre-tokenizer pattern of the supported tokenizers.
NORMALIZERS = ["NFC", "Replace", "Lowercase"]
PIECE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Words are deduplicated within batches of this size, so each is processed once per batch.
_DEDUP_BATCH_BYTES = 20 * 1024 * 1024
# Longer pieces are processed in chunks, retaining only the DP rows needed for token lookback.
_CHUNK_BYTES = 4096
_SPACE, _LETTER, _OTHER_ASCII = 1, 2, 3
_BYTE_CLASSES = byte_classes(rb"[\x20\x09-\x0D]", rb"[a-z]", rb"[\x00-\x7F]")
# Fast path: a word of lowercase ASCII and Latin-1 letters is already a single piece.
_PLAIN_WORD = re.compile(rb"(\s?)((?:[a-z]++|\xC3[\x9F-\xB6\xB8-\xBF])++)")
_NO_TOKEN = -1


def prefix_token_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``text`` and ``prefix_tokens`` for each row of ``docs``.

    ``prefix_tokens[i]`` is the number of tokens the ``tokenizers`` library produces for the first
    ``i`` characters of ``text`` in isolation, without adding special tokens. Positions refer to the
    returned ``text``, which is the input normalised to NFC as in the tokenizer; ``n_bytes`` is the
    input's UTF-8 size. Null text is treated as empty and has the counts ``[0]``. Each input row
    produces one output row, regardless of its id or length; other columns are dropped. No shuffle
    is required.
    """
    vocabulary = broadcast_vocabulary(docs.sparkSession, tokenizer_path)
    ship_library(docs.sparkSession)

    def count_partition(batches):
        counter = _load_token_counter(vocabulary.value)
        for batch in batches:
            for chunk in (
                batch[rows] for rows in iter_slices(batch["text"], _DEDUP_BATCH_BYTES)
            ):
                texts = pa.array(
                    map(counter.composed, chunk["text"].to_pylist()), chunk["text"].type
                )
                for rows, prefix_counts in counter.tables(texts):
                    result = chunk[rows].set_column(2, "text", texts[rows])
                    yield result.append_column("prefix_tokens", prefix_counts)

    text = coalesce("text", lit(""))
    n_bytes = octet_length(text).cast("bigint")
    input_df = docs.select(
        col("doc_id").cast("bigint"), n_bytes.alias("n_bytes"), text.alias("text")
    )
    return input_df.mapInArrow(
        count_partition,
        "doc_id long, n_bytes long, text string, prefix_tokens array<int>",
    )


def total_tokens() -> Column:
    """Return the token count of the whole text."""
    return element_at("prefix_tokens", -1).cast("bigint")


def tokens_in_prefix(n_chars: Column | int) -> Column:
    """Return the token count of the first ``n_chars`` characters, or the whole text if shorter."""
    position = least(greatest(lit(n_chars), lit(0)), size("prefix_tokens") - 1)
    return get("prefix_tokens", position.cast("int")).cast("bigint")


def max_chars_within_budget(budget: Column | int) -> Column:
    """Return the length of the longest prefix with at most ``budget`` tokens.

    Counts are not monotonic: a longer prefix can have fewer tokens. This finds the last position
    within the budget instead of stopping at the first one that exceeds it.
    """
    valid_lengths = transform(
        "prefix_tokens", lambda n, i: when(n <= budget, i).otherwise(0)
    )
    text_length = size("prefix_tokens") - 1
    return when(total_tokens() <= budget, text_length).otherwise(
        array_max(valid_lengths)
    )


def truncated_text(budget: Column | int) -> Column:
    """Return the longest prefix of the text that encodes to at most ``budget`` tokens."""
    return F.left("text", max_chars_within_budget(budget))


@dataclass(slots=True)
class _Ending:
    """An automaton state: the longest suffix of the input so far that is a prefix of some token.

    ``inner`` and ``final`` list the ``(length, token)`` matches ending here, for positions inside a
    piece and at the end of one respectively.
    """

    tail: bytes
    inner: list[tuple[int, int]]
    final: list[tuple[int, int]]
    following: dict[int, "_Ending"] = field(default_factory=dict)


class _PieceTokenCounter:
    """Counts the tokens in each byte prefix of one piece using dynamic programming (DP)."""

    def __init__(self, model: dict) -> None:
        ids = model["vocab"]
        word_suffix = model["end_of_word_suffix"]
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._rank = {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(merges)}
        self._origin = {
            ids[a + b]: (rank, ids[a], ids[b]) for rank, (a, b) in enumerate(merges)
        }
        self._inner, self._final = {}, {}
        char_to_byte = _byte_alphabet()
        for token_text, token_id in ids.items():
            stem = token_text.removesuffix(word_suffix)
            if token_id in self._origin or len(stem) == 1:
                token_lookup = self._inner if stem == token_text else self._final
                token_lookup[bytes(map(char_to_byte.get, stem))] = token_id
        tokens = [*self._inner, *self._final]
        self._beginnings = {
            token[:n] for token in tokens for n in range(len(token) + 1)
        }
        self._ending = lru_cache(None)(self._make_ending)
        self._may_follow = lru_cache(1 << 19)(self._stay_apart)
        self._longest_token = max(map(len, tokens))
        # The previous piece and its DP rows: (state, last inner token, inner count, final count).
        self._piece, self._rows = b"", [(self._ending(b""), _NO_TOKEN, 0, 0)]
        self._steps = array("b")

    def steps(self, piece: bytes) -> bytes:
        """Return per-byte token count deltas, reusing DP rows shared with the previous piece."""
        if len(piece) > _CHUNK_BYTES:
            return self._steps_in_stretches(piece)
        dp_rows = self._rows
        deltas = self._steps
        common_prefix_len = 0
        for byte, cached_byte in zip(piece, self._piece):
            if byte != cached_byte:
                break
            common_prefix_len += 1
        self._piece = piece
        del dp_rows[common_prefix_len + 1 :], deltas[common_prefix_len:]
        self._advance(dp_rows, deltas, piece[common_prefix_len:])
        return deltas.tobytes()

    def _steps_in_stretches(self, piece: bytes) -> bytes:
        dp_rows, deltas = self._rows[:1], array("b")
        for start in range(0, len(piece), _CHUNK_BYTES):
            self._advance(dp_rows, deltas, piece[start : start + _CHUNK_BYTES])
            del dp_rows[: -self._longest_token]
        return deltas.tobytes()

    def _advance(self, dp_rows: list[tuple], deltas: array, chunk: bytes) -> None:
        """Append a DP row and a token count delta for each byte of ``chunk``."""
        is_valid_pair = self._may_follow
        state, _, _, prev_count = dp_rows[-1]
        for byte in chunk:
            state = state.following.get(byte) or self._extend(state, byte)
            for length, token in state.final:
                if is_valid_pair(dp_rows[-length][1], token):
                    break
            count = dp_rows[-length][2] + 1
            for length, token in state.inner:
                if is_valid_pair(dp_rows[-length][1], token):
                    break
            dp_rows.append((state, token, dp_rows[-length][2] + 1, count))
            deltas.append(count - prev_count)
            prev_count = count

    def _extend(self, state: _Ending, byte: int) -> _Ending:
        tail = state.tail + bytes([byte])
        while tail not in self._beginnings:
            tail = tail[1:]
        return state.following.setdefault(byte, self._ending(tail))

    def _make_ending(self, tail: bytes) -> _Ending:
        suffixes = [tail[start:] for start in range(len(tail))]
        inner = [
            (len(suffix), self._inner[suffix])
            for suffix in suffixes
            if suffix in self._inner
        ]
        final = [
            (len(suffix), self._final[suffix])
            for suffix in suffixes
            if suffix in self._final
        ]
        return _Ending(tail, inner, final)

    def _stay_apart(self, left: int, right: int) -> bool:
        """Undo merges, latest first, to check that no earlier merge crosses the token boundary."""
        rank_limit = inf
        while self._rank.get((left, right), inf) >= rank_limit:
            left_rank, _, left_suffix = self._origin.get(left, (-1, None, None))
            right_rank, right_prefix, _ = self._origin.get(right, (-1, None, None))
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_suffix
            elif right_rank >= 0:
                # Equal-rank merges apply left to right, so the cross-boundary merge wins the tie.
                rank_limit, right = right_rank + 1, right_prefix
            else:
                return True
        return False


class _TextTokenCounter:
    """Splits texts into pieces as the tokenizer does and accumulates their token count deltas."""

    def __init__(self, spec: dict) -> None:
        steps = [
            step["type"] for step in (spec["normalizer"] or {}).get("normalizers", [])
        ]
        pattern_matches = json.dumps(PIECE_PATTERN) in json.dumps(spec["pre_tokenizer"])
        if not (
            steps == NORMALIZERS
            and pattern_matches
            and spec["model"]["end_of_word_suffix"]
        ):
            raise ValueError(
                "prefix counts need a lower-casing BPE tokenizer with word ends"
            )
        self._pieces = _PieceTokenCounter(spec["model"])
        special_pattern = "|".join(
            re.escape(token["content"]) for token in spec["added_tokens"]
        )
        self._special = f"({special_pattern or '(?!)'})"
        # Use the library's Unicode tables, since Python's follow a different Unicode version.
        self._compose = normalizers.NFC().normalize_str
        self._lower = lru_cache(1 << 16)(normalizers.Lowercase().normalize_str)
        self._splitter = pre_tokenizers.Split(
            Regex(PIECE_PATTERN), "removed", invert=True
        )

    def composed(self, text: str) -> str:
        """Normalise the text to NFC, leaving special tokens unchanged."""
        if unicodedata.is_normalized("NFC", text):
            return text
        return "".join(map(self._compose, re.split(self._special, text)))

    def tables(self, strings: pa.Array) -> Iterator[tuple[slice, pa.ListArray]]:
        """Yield row slices of NFC-normalised texts together with their prefix token counts."""
        chunks = [
            self._words(TextBatch.of(strings[rows])) for rows in iter_slices(strings)
        ]
        chunk_bounds = sizes_to_offsets([len(chunk) for chunk in chunks])
        words = pa.concat_arrays(chunks)
        del chunks
        words = words.dictionary_encode()
        sort_order = pc.sort_indices(words.dictionary)
        sorted_words = words.dictionary.take(sort_order)
        word_deltas = pa.concat_arrays(
            pa.array(
                map(self._word_steps, sorted_words[word_slice].to_pylist()),
                pa.large_binary(),
            )
            for word_slice in iter_slices(sorted_words)
        ).take(np.argsort(sort_order.to_numpy()))
        for rows, (start, end) in zip(
            iter_slices(strings), pairwise(chunk_bounds), strict=True
        ):
            deltas = TextBatch.of(word_deltas.take(words.indices[start:end])).data
            yield rows, self._add_up(
                TextBatch.of(strings[rows]), np.frombuffer(deltas, np.int8).copy()
            )

    def _specials(self, texts: TextBatch) -> list[tuple[int, int]]:
        """Return the byte spans of special tokens. Each counts as plain text until complete."""
        find = re.compile(self._special.encode()).finditer
        return [
            match.span()
            for a, b in pairwise(texts.bounds)
            for match in find(texts.data, a, b)
        ]

    def _words(self, texts: TextBatch) -> pa.Array:
        """Split at safe piece boundaries: before whitespace or between a letter and other ASCII."""
        lowered = TextBatch(bytearray(texts.data.lower()), texts.bounds)
        for _, end in self._specials(texts):
            lowered.data[end - 1] = ord(" ")
        classes = lowered.classes(_BYTE_CLASSES)
        is_word_end = (classes[:-1] == _LETTER) & (classes[1:] == _OTHER_ASCII)
        return TextBatch(
            lowered.data, lowered.cut(is_word_end | (classes[1:] == _SPACE))
        ).to_arrow()

    def _add_up(self, texts: TextBatch, deltas: np.ndarray) -> pa.ListArray:
        """Accumulate per-byte deltas into a token count for every character-aligned prefix."""
        for start, end in self._specials(texts):
            deltas[end - 1] = 1 - deltas[start : end - 1].sum()
        counts = sizes_to_offsets(deltas)
        char_starts = np.flatnonzero(texts.classes(CONTINUATION) == 0)
        bounds = np.searchsorted(char_starts, texts.bounds)
        prefix_ends = np.insert(char_starts, bounds[1:], texts.bounds[1:])
        sizes = np.diff(bounds) + 1
        prefix_counts = counts[prefix_ends] - np.repeat(
            counts[texts.bounds[:-1]], sizes
        )
        return list_array(sizes_to_offsets(sizes), prefix_counts.astype(np.int32))

    def _word_steps(self, word: bytes) -> bytes:
        if plain_match := _PLAIN_WORD.fullmatch(word):
            return bytes(plain_match.end(1)) + self._pieces.steps(plain_match[2])
        characters = word.decode()
        lowered = list(map(self._lower, characters))
        text = "".join(lowered)
        prev_end = 0
        deltas = array("b")
        for piece, (start, end) in self._splitter.pre_tokenize_str(text):
            deltas.frombytes(bytes(len(text[prev_end:start].encode())))
            deltas.frombytes(self._pieces.steps(piece.encode()))
            if piece in ("'re", "'ve", "'ll"):
                # When truncated, these split into an apostrophe and a letter, one token each.
                deltas[-2], deltas[-1] = 1, deltas[-2] + deltas[-1] - 1
            prev_end = end
        deltas.frombytes(bytes(len(text[prev_end:].encode())))
        if text == characters:
            return deltas.tobytes()
        # Lowercasing can change byte lengths, so put each character's total delta on its last byte.
        spans = pairwise(
            accumulate((len(char.encode()) for char in lowered), initial=0)
        )
        aligned_deltas = array("b")
        for character, (start, end) in zip(characters, spans, strict=True):
            aligned_deltas.extend(
                [0] * (len(character.encode()) - 1) + [sum(deltas[start:end])]
            )
        return aligned_deltas.tobytes()


@lru_cache(maxsize=1)
def _load_token_counter(tokenizer_bytes: bytes) -> _TextTokenCounter:
    return _TextTokenCounter(json.loads(tokenizer_bytes))


def _byte_alphabet() -> dict[str, int]:
    """Map byte-level BPE characters to bytes. Space and non-printable bytes use U+0100 onwards."""
    remapped = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    printable = {chr(byte): byte for byte in range(256) if byte not in remapped}
    return printable | {chr(256 + n): byte for n, byte in enumerate(remapped)}
