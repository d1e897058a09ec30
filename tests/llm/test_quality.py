import re
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from airstrata.llm.quality_classifier import (
    document_statistics,
    drop_low_quality,
    fit_quality_model,
)
from airstrata.llm.quality_rules import filter_by_quality_rules, fit_quality_rules
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    create_dataframe,
    junk,
    create_edge_case_documents,
    prose,
)

LABELS_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def texts():
    """Generate 400 texts, where every fourth one is junk."""
    random = Random(13)
    return [
        (prose if n % 4 else junk)(random, random.randint(40, 400)) for n in range(400)
    ]


@pytest.fixture(scope="module")
def labels(spark):
    return create_dataframe(
        spark,
        LABELS_SCHEMA,
        [(n, int(n % 4 > 0)) for n in range(200)] + [(300, None), (None, 0)],
    )


def test_classifier_drops_only_junk_from_labeled_and_unlabeled_documents(
    spark, texts, labels
):
    filtered = drop_low_quality(documents(spark, texts), labels)
    assert [row.doc_id for row in filtered.collect()] == [
        n for n in range(400) if n % 4
    ]


def test_log_densities_match_shrunk_covariance_reference(spark, texts, labels):
    model = fit_quality_model(
        documents(spark, texts), labels, pooling=0.2, shrinkage=0.3
    )
    features = document_statistics(pa.array(texts[:200]))
    class_features = [features[::4], np.delete(features, np.s_[::4], axis=0)]
    class_covariances = [np.cov(samples.T, bias=True) for samples in class_features]
    for density, samples, covariance in zip(
        (model.bad, model.good), class_features, class_covariances
    ):
        blended = 0.8 * covariance + 0.2 * (
            0.25 * class_covariances[0] + 0.75 * class_covariances[1]
        )
        shrunk = 0.7 * blended + 0.3 * np.diag(features.var(axis=0) + 1e-3)
        centered = features - samples.mean(axis=0)
        distances = (centered @ np.linalg.inv(shrunk) * centered).sum(axis=1)
        expected = (
            np.log((len(samples) + 1) / 202)
            - (np.linalg.slogdet(shrunk)[1] + distances) / 2
        )
        assert density.log_density(features) == pytest.approx(
            expected, rel=1e-6, abs=1e-6
        )


def test_edge_case_scores_are_valid_and_constant_when_a_class_is_missing(
    spark, texts, labels
):
    edge_case_docs = create_edge_case_documents(spark)

    def fit_and_score(train_docs, train_labels):
        return [
            score
            for (score,) in edge_case_docs.select(
                fit_quality_model(train_docs, train_labels).score("text")
            ).collect()
        ]

    scores = fit_and_score(documents(spark, texts), labels)
    assert (
        all(0 <= score <= 1 for score in scores)
        and scores[0] == scores[1]
        and scores[4] == scores[8]
    )
    assert fit_and_score(edge_case_docs.limit(0), labels) == pytest.approx([0.5] * 10)
    assert fit_and_score(
        edge_case_docs, labels.where("doc_id IN (1, 2)")
    ) == pytest.approx([0.75] * 10)


def compute_quality_metrics(text):
    tokens = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    ngrams = list(zip(*(tokens[n:] for n in range(8))))
    counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for n in range(8)
    }
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    failed = len(tokens) < 20 or 100 * len(repeated_positions) > 30 * len(tokens)
    duplicate_lines = len(lines) - len(set(lines))
    return (
        len(tokens),
        len("".join(tokens)),
        symbols,
        duplicate_lines,
        len(repeated_positions),
        failed,
    )


def test_base_metrics_match_reference_implementation(spark):
    random = Random(14)
    parts = [
        "a ",
        "a ",
        "a ",
        "é#\n",
        "\n",
        "\r\n",
        "\x0b",
        "\xa0",
        "0123456789abcdef<> ",
        "\x00",
    ]
    texts = [
        "".join(random.choices(parts, k=random.randint(0, 120))) for _ in range(300)
    ]
    threshold_text = " ".join(map(str, [*range(51), *range(9)]))
    texts += [*EDGE_CASE_TEXTS, threshold_text, threshold_text.replace(" 50 ", " ")]
    docs = documents(spark, texts)
    results = docs.select(
        fit_quality_rules(docs, docs.limit(0)).judge("text")
    ).collect()
    assert [result[:6] for (result,) in results] == [
        compute_quality_metrics(text or "") for text in texts
    ]
    assert [result.kept for (result,) in results[-2:]] == [True, False]


def test_likelihood_ratio_rejects_junk_that_passes_base_thresholds(spark, texts):
    docs = documents(spark, texts)
    filtered = filter_by_quality_rules(
        docs, docs.where("doc_id < 200 AND doc_id % 4 > 0")
    )
    assert [row.doc_id for row in filtered.collect()] == [
        n for n in range(400) if n % 4
    ]
    assert filter_by_quality_rules(docs, docs).count() == 400


def test_both_filters_handle_edge_case_rows_and_empty_input(spark, labels):
    edge_case_docs = create_edge_case_documents(spark)
    assert (
        filter_by_quality_rules(edge_case_docs, edge_case_docs).columns
        == edge_case_docs.columns
    )
    assert drop_low_quality(edge_case_docs, labels).columns == edge_case_docs.columns
    assert filter_by_quality_rules(edge_case_docs, edge_case_docs).isEmpty()
    assert filter_by_quality_rules(edge_case_docs.limit(0), edge_case_docs).isEmpty()
    assert drop_low_quality(edge_case_docs.limit(0), labels).isEmpty()
