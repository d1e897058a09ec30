import os
from pathlib import Path
from random import Random

import pytest
from pyspark.sql.functions import array, array_compact
from sentencepiece import SentencePieceProcessor

from airstrata.llm.piece_lattice import (
    DETOUR_PENALTY,
    SCORE_UNIT,
    SPACE_MARKER,
    PieceLattice,
)
from airstrata.llm.sentence_pieces import decode, encode, segmentation
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    create_dataframe,
    create_edge_case_documents,
    words,
)

MODEL = "piece_bpe_32k.model"
N_BEST = 5
FIRST_BYTE_PIECE = 3
FIRST_ORDINARY_PIECE = FIRST_BYTE_PIECE + 256


@pytest.fixture(scope="module")
def lattice():
    return PieceLattice(Path(os.environ["TOKENIZER_DIR"], MODEL).read_bytes())


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(f"{os.environ['TOKENIZER_DIR']}/{MODEL}")


def compute_best_scores(text, library, lattice):
    """Compute the reference n-best scores by dynamic programming over prefixes.

    Every piece that could end a prefix is tried. All except the one SentencePiece
    chooses for that prefix incur ``DETOUR_PENALTY``.
    """
    marked_text = f" {text}".replace(" ", SPACE_MARKER)
    prefix_scores = [[0]]
    for end in range(1, len(marked_text) + 1):
        reference_piece = (
            library.encode(text[: end - 1])[-1] if end > 1 else library[SPACE_MARKER]
        )
        candidate_scores = [
            score + lattice.scores[piece] - DETOUR_PENALTY * (piece != reference_piece)
            for start in range(end)
            if (piece := library[marked_text[start:end]]) != library.unk_id()
            for score in prefix_scores[start]
        ]
        prefix_scores.append(sorted(candidate_scores, reverse=True)[:N_BEST])
    return prefix_scores[-1]


def test_best_segmentation_matches_sentencepiece(spark, library):
    rng = Random(17)
    pieces = [library.id_to_piece(n) for n in range(FIRST_ORDINARY_PIECE, len(library))]
    pieces = [piece.replace(SPACE_MARKER, " ") for piece in pieces]
    fragment_pools = [
        pieces,
        pieces[:300],
        [" ", "  ", "\n", "\t", "-", "--", "a", "aa", "🫠", "<s>"],
    ]
    texts = ["".join(rng.choices(fragment_pools[n % 3], k=n % 60)) for n in range(900)]
    encoded_df = encode(documents(spark, texts), MODEL, n_best=1)
    assert [row.ids for row in encoded_df.collect()] == library.encode(texts)


def test_n_best_segmentations_are_optimal_and_distinct(spark, library, lattice):
    rng = Random(2)
    texts = [" ".join(words(rng, count)) for count in range(1, 30)]
    texts += [
        "1",
        "a",
        "aaaaaaa aaaaaaa",
        "the the the the the the",
        "ab" * 50 + "  cd",
        "   ",
    ]
    texts += ["in1to2on3.The,the"]
    segmentation_cols = (segmentation(rank) for rank in range(1, N_BEST + 1))
    encoded_df = encode(documents(spark, texts), MODEL, N_BEST)
    for row in encoded_df.withColumn(
        "paths", array_compact(array(*segmentation_cols))
    ).collect():
        expected = compute_best_scores(texts[row.doc_id], library, lattice)
        actual = [row.score, *(alternative.score for alternative in row.alternatives)]
        assert actual == [score * SCORE_UNIT for score in expected]
        for path, score in zip(row.paths, expected, strict=True):
            assert (lattice.scores[path].sum() - score) % DETOUR_PENALTY == 0
            assert (
                library.decode(path) == texts[row.doc_id] and row.paths.count(path) == 1
            )


def test_edge_cases_round_trip_and_empty_input_returns_no_rows(spark):
    docs_df = create_edge_case_documents(spark)
    actual = encode(docs_df, MODEL).select(decode("ids", MODEL), "round_trip").collect()
    assert actual == [(text or "", True) for text in (*EDGE_CASE_TEXTS, "one", "no id")]
    assert encode(docs_df.limit(0), MODEL).isEmpty()


def test_batch_of_null_and_empty_texts_has_no_pieces(spark):
    encoded_df = encode(documents(spark, [None, ""]), MODEL).select(
        "ids", "score", "alternatives"
    )
    assert encoded_df.collect() == [([], 0.0, [])] * 2


def test_decode_skips_control_and_invalid_ids(spark):
    lone_continuation_byte = FIRST_BYTE_PIECE + 0x80
    ids_df = create_dataframe(
        spark, "ids array<int>", [(None,), ([],), ([1, 272, None, -5, 99_999, 2],)]
    )
    ids_df = ids_df.union(
        create_dataframe(spark, "ids array<int>", [([lone_continuation_byte],)])
    )
    assert [text for (text,) in ids_df.select(decode("ids", MODEL)).collect()] == [
        None,
        "",
        "the",
        "�",
    ]
