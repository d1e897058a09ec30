import math
import re
from collections import Counter
from itertools import combinations
from random import Random

import pyarrow as pa
import pytest

from airstrata.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from airstrata.llm.prob_minhash import Shingles
from tests.llm.samples import (
    DOCUMENTS,
    EDGE_CASE_TEXTS,
    documents,
    create_dataframe,
    with_conflicting_columns,
    words,
)


def weights(text):
    tokens = re.findall(r"\w+", text.lower())
    counts = Counter(zip(*(tokens[n:] for n in range(5))))
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def similarity(x, y):
    union = x.keys() | y.keys()
    intersection = x.keys() & y.keys()
    return sum(
        1 / sum(max(x.get(j, 0) / x[i], y.get(j, 0) / y[i]) for j in union)
        for i in intersection
    )


def replace_random_tokens(random, tokens, num_replacements):
    positions = random.sample(range(len(tokens)), num_replacements)
    return [
        f"w{random.getrandbits(30)}" if n in positions else token
        for n, token in enumerate(tokens)
    ]


def test_similarity_upper_bound_and_minhash_estimate_agree_with_reference():
    random = Random(3)
    base = words(random, 40)
    texts = [
        " ".join(replace_random_tokens(random, base, n) + base[:8] * n)
        for n in range(6)
    ]
    shingles = Shingles.of(pa.array(texts), 5)
    bounds = shingles.similarity_bounds()
    signatures = shingles.signatures(4000)
    for a, b in combinations(range(len(texts)), 2):
        expected = similarity(weights(texts[a]), weights(texts[b]))
        assert shingles.similarity(a, b) == pytest.approx(expected)
        assert bounds[a, b] >= expected - 1e-9
        assert (signatures[a] == signatures[b]).mean() == pytest.approx(
            expected, abs=0.03
        )


def test_signature_is_independent_of_other_texts_in_batch():
    texts = ["short one", " ".join(words(Random(4), 3000))]
    batch_signatures = Shingles.of(pa.array([*texts, None]), 5).signatures(125)
    for signature, text in zip(batch_signatures, texts):
        assert (Shingles.of(pa.array([text]), 5).signatures(125) == signature).all()


@pytest.mark.parametrize(
    "likeness", [SimilarityConfig(), SimilarityConfig(block_docs=3, task_links=20)]
)
def test_clusters_match_all_pairs_comparison(spark, likeness):
    random = Random(5)
    base = words(random, 60)
    shared_prefix = words(random, 40)
    chain = [words(random, 60)]
    for _ in range(8):
        chain.append(replace_random_tokens(random, chain[-1], 1))
    variants = [
        replace_random_tokens(random, base, random.choice([1, 1, 2, 3]))
        for _ in range(20)
    ]
    near_duplicates = [
        replace_random_tokens(random, tokens, 1) for tokens in variants[::2]
    ]
    partial_overlaps = [shared_prefix + words(random, 12) for _ in range(15)]
    texts = [
        " ".join(tokens)
        for tokens in (
            *chain,
            *variants,
            *near_duplicates,
            *partial_overlaps,
            base,
            base,
        )
    ]
    random.shuffle(texts)

    expected, shingle_weights = list(range(len(texts))), list(map(weights, texts))
    for a, b in combinations(range(len(texts)), 2):
        if similarity(shingle_weights[a], shingle_weights[b]) >= 0.8 - 1e-9:
            low, high = sorted((expected[a], expected[b]))
            expected = [low if label == high else label for label in expected]
    actual = cluster_near_duplicates(documents(spark, texts), likeness)
    assert sorted(actual.collect()) == [
        (n, c, n == c, 1) for n, c in enumerate(expected)
    ]
    assert 15 < len(set(expected)) < 40


def test_deduplicates_edge_case_rows_and_preserves_columns(spark):
    threshold_tokens = words(Random(6), 14)
    extra_rows = [(4, "one"), (8, "ONE."), (9, "?!"), (None, "one"), (None, "one")]
    extra_rows += [
        (n, " ".join(threshold_tokens[:count]))
        for n, count in ((10, 14), (11, 12), (12, 10))
    ]
    docs = with_conflicting_columns(
        create_dataframe(spark, DOCUMENTS, [*enumerate(EDGE_CASE_TEXTS), *extra_rows])
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    actual = Counter(row.doc_id for row in deduplicated.select("doc_id").collect())
    assert actual == Counter([0, 2, 3, 4, 5, 6, 7, 10, 12, None, None])


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
