import math

import numpy as np
import pytest

from airstrata.llm.max_score import (
    competitive_scores,
    quantize_vectors,
    top_inner_products,
)
from tests.llm.samples import create_dataframe, with_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"


@pytest.mark.parametrize(("density", "size"), [(1.0, 50), (0.1, 50), (1.0, 2**28)])
def test_pruning_keeps_all_scores_above_threshold(density, size):
    random = np.random.default_rng(7)
    shape = (2, 80, 24)
    queries, candidates = random.integers(-size, size, shape) * (
        random.random(shape) < density
    )
    scores = queries @ candidates.T
    thresholds = np.sort(scores)[:, -6]
    query_idx, candidate_idx, actual_scores = competitive_scores(
        queries, candidates.T, thresholds
    )
    assert np.array_equal(
        [query_idx, candidate_idx], np.nonzero(scores > thresholds[:, None])
    )
    assert np.array_equal(actual_scores, scores[query_idx, candidate_idx])


def test_sharded_blockwise_top_k_matches_brute_force(spark):
    vectors = np.random.default_rng(8).integers(-2, 3, (300, 6))
    vectors[100:200] = vectors[0]
    df = create_dataframe(
        spark, "vec_id long, vector array<long>", enumerate(vectors.tolist())
    )
    actual = top_inner_products(df.where("vec_id % 10 = 0"), df, 5, 70, 8)
    expected = []
    for query in range(0, 300, 10):
        neighbors = sorted(
            (-int(vectors[query] @ vectors[n]), n) for n in range(300) if n != query
        )
        expected += [
            (query, rank, n, -score) for rank, (score, n) in enumerate(neighbors[:5], 1)
        ]
    assert sorted(actual.collect()) == expected


def test_excludes_invalid_vectors_and_pads_short_vectors(spark):
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan, 1.0]),
        (8, [-math.inf]),
        (None, [1.0]),
    ]
    valid_rows = [
        (0, [1.0, -0.001]),
        (1, [0.5, 1.0, 9.0]),
        (1, [0.5, 1.0, 9.0]),
        (2, [-1.0]),
        (3, []),
    ]
    df = with_conflicting_columns(
        quantize_vectors(
            with_conflicting_columns(
                create_dataframe(spark, EMBEDDINGS_SCHEMA, invalid_rows + valid_rows)
            )
        )
    )
    actual = top_inner_products(df.where("vec_id = 0"), df, 5)
    assert sorted(actual.collect()) == [
        (0, 1, 1, 256 * 127),
        (0, 2, 3, 0),
        (0, 3, 2, -(256**2)),
    ]
    assert top_inner_products(df, df.limit(0), 5).isEmpty()
    assert top_inner_products(df.limit(0), df, 5).isEmpty()
