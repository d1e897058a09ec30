"""N-best SentencePiece encoding and decoding of whole documents.

No piece spans two words, so a document's lattice is a chain of word lattices. Forward Viterbi runs
once per distinct word and also gives the score margin over its second-best segmentation. Only the
``n - 1`` words with the smallest margins can differ among a document's ``n`` best segmentations, so
the backward A* search runs over only their lattices and is still exact.
"""

from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    get,
    lit,
    make_valid_utf8,
    reverse,
    size,
)
from pyspark.sql.pandas.types import from_arrow_schema

from airstrata.llm.piece_lattice import (
    NO_ALTERNATIVE,
    SCORE_UNIT,
    SHORT_WORD_BYTES,
    PieceLattice,
)
from airstrata.llm.tasks import (
    broadcast_vocabulary,
    map_slices,
    list_array,
    ship_library,
    iter_slices,
)
from airstrata.llm.texts import TextBatch, sizes_to_offsets

N_BEST = 4

_IDS_TYPE = pa.list_(pa.int32())
_EDIT_TYPE = pa.struct({"start": pa.int32(), "length": pa.int32(), "ids": _IDS_TYPE})
_ALTERNATIVES_TYPE = pa.list_(
    pa.struct({"score": pa.float64(), "edits": pa.list_(_EDIT_TYPE)})
)
_ENCODED_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "ids": _IDS_TYPE,
        "score": pa.float64(),
        "alternatives": _ALTERNATIVES_TYPE,
        "round_trip": pa.bool_(),
    }
)
# Words are deduplicated within batches of this size, so each is segmented once per batch.
_DEDUP_BATCH_BYTES = 16 * 1024 * 1024


def encode(docs: DataFrame, model_path: str, n_best: int = N_BEST) -> DataFrame:
    """Encode each row into ``doc_id``, ``ids``, ``score``, ``alternatives`` and ``round_trip``.

    ``ids`` is the segmentation of the whole text with the highest ``score`` in the lattice, which
    matches the SentencePiece library's output. ``alternatives`` holds up to ``n_best - 1``
    next-best segmentations, best first. Each is stored as its ``score`` and its ``edits`` to
    ``ids``; use ``segmentation`` to reconstruct it. Ties are broken deterministically.
    ``round_trip`` checks that ``ids`` decode to the text. To keep encoding lossless, texts are not
    normalised, and a literal U+2581, which the library would turn into a space, is encoded as byte
    pieces.

    Null and empty texts have no ids and no alternatives. Each input row produces one output row,
    regardless of its id or length; other columns are dropped. No shuffle is required.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1")
    vocabulary = broadcast_vocabulary(docs.sparkSession, model_path)
    ship_library(docs.sparkSession)

    def encode_batches(batches):
        lattice = _load_lattice(vocabulary.value)
        for batch in batches:
            for rows in iter_slices(batch["text"], _DEDUP_BATCH_BYTES):
                yield from _encode(lattice, batch[rows], n_best)

    text = coalesce("text", lit("")).cast("binary")
    input_df = docs.select(col("doc_id").cast("bigint"), text.alias("text"))
    return input_df.mapInArrow(encode_batches, from_arrow_schema(_ENCODED_SCHEMA))


def segmentation(rank: int) -> Column:
    """Return the ids of an encoded row's segmentation at 1-based ``rank``, or null if absent."""
    if rank == 1:
        return col("ids")

    def apply_edit(ids: Column, edit: Column) -> Column:
        suffix = F.slice(ids, edit["start"] + edit["length"] + 1, size(ids))
        return concat(F.slice(ids, 1, edit["start"]), edit["ids"], suffix)

    return aggregate(
        reverse(get("alternatives", rank - 2)["edits"]), col("ids"), apply_edit
    )


def decode(ids: Column | str, model_path: str) -> Column:
    """Decode an array of piece ids to text. Null input returns null.

    Control pieces, null ids and out-of-vocabulary ids are skipped. Byte pieces that do not form
    valid UTF-8 become U+FFFD.
    """
    vocabulary = broadcast_vocabulary(SparkSession.active(), model_path)
    decoded = map_slices(
        lambda batch: _decode(_load_lattice(vocabulary.value), batch), "binary", ids
    )
    return make_valid_utf8(decoded.cast("string"))


@lru_cache(maxsize=1)
def _load_lattice(model_bytes: bytes) -> PieceLattice:
    return PieceLattice(model_bytes)


def _encode(lattice: PieceLattice, batch: pa.RecordBatch, n_best: int):
    texts = batch["text"].cast(pa.binary())
    doc_words = pa.concat_arrays(
        _words(lattice, texts[rows]) for rows in iter_slices(texts)
    )
    words = doc_words.values.dictionary_encode()
    doc_words = pa.ListArray.from_arrays(doc_words.offsets, words.indices)
    # Arrow's pool would otherwise retain the freed word buffers, which the search cannot reuse.
    pa.default_memory_pool().release_unused()
    word_pieces, word_margins = _segment_words(lattice, words.dictionary)

    for rows in iter_slices(texts):
        word_indices = doc_words[rows].flatten().to_numpy()
        paths, margins = word_pieces.take(word_indices), word_margins[word_indices]
        pieces, piece_bounds = paths.values.to_numpy(), paths.offsets.to_numpy()
        word_bounds = sizes_to_offsets(doc_words[rows].value_lengths().to_numpy())
        ids = list_array(piece_bounds[word_bounds], pieces)
        scores = np.diff(
            sizes_to_offsets(lattice.scores[pieces])[piece_bounds[word_bounds]]
        )
        alternatives = [
            _alternatives(
                lattice, pieces, piece_bounds[a : b + 1], margins[a:b], score, n_best
            )
            for (a, b), score in zip(
                pairwise(word_bounds), scores.tolist(), strict=True
            )
        ]
        round_trip = pc.equal(_decode(lattice, ids), texts[rows])
        columns = [
            batch["doc_id"][rows],
            ids,
            scores * SCORE_UNIT,
            alternatives,
            round_trip,
        ]
        yield pa.record_batch(columns, schema=_ENCODED_SCHEMA)


def _words(lattice: PieceLattice, raw_texts: pa.Array) -> pa.ListArray:
    """Split each text into words, prepending the model's prefix to non-empty texts."""
    prefixed = pc.binary_replace_slice(raw_texts, 0, 0, lattice.prefix)
    texts = TextBatch.of(pc.if_else(pc.equal(raw_texts, b""), raw_texts, prefixed))
    word_bounds = lattice.word_bounds(texts)
    words = TextBatch(texts.data, word_bounds).to_arrow().cast(pa.binary())
    return list_array(np.searchsorted(word_bounds, texts.bounds), words)


def _segment_words(
    lattice: PieceLattice, words: pa.Array
) -> tuple[pa.ListArray, np.ndarray]:
    """Return each word's best segmentation and its score margin over the second best."""
    is_long = pc.binary_length(words).to_numpy() > SHORT_WORD_BYTES
    short_words = words.filter(~is_long)
    results = [
        lattice.best_paths(TextBatch.of(short_words[rows]))
        for rows in iter_slices(short_words, _DEDUP_BATCH_BYTES // 4)
    ]
    for word in words.filter(is_long).to_pylist():
        (score, pieces), *alternatives = lattice.paths([word], 2)
        margin = score - alternatives[0][0] if alternatives else NO_ALTERNATIVE
        results.append((pa.array([pieces], _IDS_TYPE), [margin]))
    ids, margins = zip(*results, strict=True)
    input_order = np.argsort(np.argsort(is_long, kind="stable"))
    return pa.concat_arrays(ids).take(input_order), np.concatenate(margins)[input_order]


def _alternatives(
    lattice: PieceLattice,
    pieces: np.ndarray,
    bounds: np.ndarray,
    margins: np.ndarray,
    best_score: int,
    n_best: int,
) -> list[tuple]:
    """Return a document's next-best paths. Word ``i`` is ``pieces[bounds[i]:bounds[i + 1]]``."""
    if n_best == 1 or not len(margins):
        return []
    kth = min(n_best - 1, len(margins)) - 1
    candidates = np.flatnonzero(margins <= np.partition(margins, kth)[kth])
    selected = np.sort(
        candidates[np.argsort(margins[candidates], kind="stable")[: n_best - 1]]
    )
    starts = (bounds[selected] - bounds[0]).tolist()
    words = [pieces[bounds[i] : bounds[i + 1]].tolist() for i in selected]
    word_texts = [
        b"".join(lattice.spellings[piece] for piece in word) for word in words
    ]

    paths = lattice.paths(word_texts, n_best)
    alternatives = []
    for path_score, path in paths:
        edits, path_iter = [], iter(path)
        for start, word, word_text in zip(starts, words, word_texts, strict=True):
            replacement, remaining_bytes = [], len(word_text)
            while remaining_bytes:
                replacement.append(next(path_iter))
                remaining_bytes -= len(lattice.spellings[replacement[-1]])
            if replacement != word:
                edits.append((start, len(word), replacement))
        if edits:
            alternatives.append(
                ((best_score + path_score - paths[0][0]) * SCORE_UNIT, edits)
            )
    return alternatives[: n_best - 1]


def _decode(lattice: PieceLattice, id_lists: pa.ListArray) -> pa.BinaryArray:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    is_unknown = (ids < 0) | (ids >= len(lattice.spellings))
    piece_texts = TextBatch.of(
        lattice.spelling_array.take(pa.array(ids, mask=is_unknown))
    )
    bounds = piece_texts.bounds[
        sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    ]
    texts = TextBatch(piece_texts.data, bounds).to_arrow().cast(pa.binary())
    unprefixed = pc.binary_replace_slice(texts, 0, len(lattice.prefix), b"")
    texts = pc.if_else(pc.starts_with(texts, lattice.prefix), unprefixed, texts)
    return pc.if_else(id_lists.is_valid(), texts, None)
