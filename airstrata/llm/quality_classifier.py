"""Document quality classifier using regularized quadratic discriminant analysis (QDA).

Each class is modeled as a Gaussian over 12 transformed document-level features. Spark aggregates
the per-class moments, and the covariances are regularized (Friedman, 1989) and factorized once.
Scoring then takes a single pass over the texts with no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from airstrata.llm.tasks import map_slices, ship_library, iter_slices
from airstrata.llm.texts import NON_SPACE, TextBatch, byte_classes

MIN_SCORE = 0.3
MAX_LABELS = 200_000

_CHARACTER_CLASSES = {
    "capitals": byte_classes(rb"[A-Z]"),
    "digits": byte_classes(rb"[0-9]"),
    "stops": byte_classes(rb"[.,;:]"),
    "exclamations": byte_classes(rb"[!?]"),
    "symbols": byte_classes(rb"[#$%&*<=>\\^`{|}~]"),
    "line_breaks": byte_classes(rb"\n"),
}
STATISTICS = (
    "words",
    "word_length",
    *_CHARACTER_CLASSES,
    "short_words",
    "stuttered_words",
    "repeated_words",
    "repeated_trigrams",
)
# Pseudocount added to ratio denominators so that very short texts do not produce extreme values.
_SMOOTHING_WORDS = 10
_SMOOTHING_BYTES = 6 * _SMOOTHING_WORDS


def document_statistics(strings: pa.Array) -> np.ndarray:
    """Compute the ``STATISTICS`` features per text: log sizes and arcsine square root ratios."""
    texts = TextBatch.of(strings)
    starts, ends = texts.spans(NON_SPACE)
    words = texts.hashes(starts, ends)
    lengths = ends - starts
    trigrams = words.ngrams(3)
    word_counts = [
        words.total((lengths >= 2) & (lengths <= 4)),
        words.total(np.diff(words.keys, prepend=np.uint64(0)) == 0),
        words.total(words.is_repeat()),
        trigrams.total(trigrams.is_repeat()),
    ]
    n_bytes = np.diff(texts.bounds) + _SMOOTHING_BYTES
    n_words = words.sizes + _SMOOTHING_WORDS
    ratios = [
        texts.count(char_class) / n_bytes for char_class in _CHARACTER_CLASSES.values()
    ]
    ratios += [count / n_words for count in word_counts]
    return np.column_stack(
        [*np.log([n_words, n_bytes / n_words]), *np.arcsin(np.sqrt(ratios))]
    )


@dataclass(frozen=True)
class ClassDensity:
    """A prior-weighted Gaussian; ``whitening`` is the inverse Cholesky factor of its covariance."""

    log_prior: float
    mean: np.ndarray
    whitening: np.ndarray

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the prior-weighted log density, up to a constant shared by all classes."""
        sq_mahalanobis = np.square((features - self.mean) @ self.whitening.T).sum(
            axis=1
        )
        return (
            self.log_prior + np.log(np.diag(self.whitening)).sum() - sq_mahalanobis / 2
        )


@dataclass(frozen=True)
class QualityModel:
    """A binary classifier defined by the class densities of low- and high-quality documents."""

    bad: ClassDensity
    good: ClassDensity

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the high-quality class for each feature row."""
        log_odds = self.good.log_density(features) - self.bad.log_density(features)
        return np.exp(-np.logaddexp(0, -log_odds))

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is high quality. Null is scored as an empty string."""
        return map_slices(
            lambda texts: pa.array(self.probabilities(document_statistics(texts))),
            "double",
            text,
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    pooling: float = 0.1,
    shrinkage: float = 0.1,
    max_labels: int = MAX_LABELS,
) -> QualityModel:
    """Fit a model on ``docs`` (``doc_id``, ``text``) joined to ``labels`` (``doc_id``, ``quality``).

    Each class covariance is shrunk toward the pooled covariance by ``pooling``, then toward the
    diagonal of overall variances by ``shrinkage``. At most ``max_labels`` labels are sampled by hash
    to bound the broadcast size. Labels other than 0 and 1, null ids and other columns are ignored.
    Labels are deduplicated, but documents are not. If either class is missing, every text gets the
    same score: the smoothed fraction of positive labels, or 0.5 if there are no labels.
    """
    label_sample = (
        labels.where(col("quality").isin(0, 1))
        .select("doc_id", col("quality").cast("int"))
        .distinct()
        .orderBy(xxhash64("doc_id"), "doc_id", "quality")
        .limit(max_labels)
    )
    moments = _class_moments(
        docs.select("doc_id", "text").join(broadcast(label_sample), "doc_id")
    )
    counts = moments[:, 0, 0]
    log_priors = np.log((counts + 1) / (counts.sum() + 2))
    if not counts.all():
        zero_mean = np.zeros(len(STATISTICS))
        identity = np.eye(len(STATISTICS))
        return QualityModel(
            *(ClassDensity(log_prior, zero_mean, identity) for log_prior in log_priors)
        )

    means, covariances = zip(*map(_mean_and_covariance, moments), strict=True)
    pooled_cov = np.average(covariances, axis=0, weights=counts)
    # The variance floor prevents a feature that was constant in training from dominating the score.
    variances = np.diag(np.diag(_mean_and_covariance(moments.sum(axis=0))[1]) + 1e-3)

    def build_density(
        log_prior: float, mean: np.ndarray, covariance: np.ndarray
    ) -> ClassDensity:
        blended_cov = (1 - pooling) * covariance + pooling * pooled_cov
        cholesky_factor = np.linalg.cholesky(
            (1 - shrinkage) * blended_cov + shrinkage * variances
        )
        return ClassDensity(log_prior, mean, np.linalg.inv(cholesky_factor))

    return QualityModel(*map(build_density, log_priors, means, covariances))


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, min_score: float = MIN_SCORE
) -> DataFrame:
    """Fit a model on ``labels`` and keep rows scoring at least ``min_score``, with all columns.

    Scores depend only on the text, so duplicate rows get the same result and ids may be null.
    """
    return docs.where(fit_quality_model(docs, labels).score("text") >= min_score)


def _class_moments(labeled_docs: DataFrame) -> np.ndarray:
    """Sum ``outer(v, v)`` over the texts of each class, where ``v = (1, *features)``."""
    shape = (2, len(STATISTICS) + 1, len(STATISTICS) + 1)

    def sum_partition(batches):
        sums = np.zeros(shape)
        for chunk in (
            batch[rows] for batch in batches for rows in iter_slices(batch["text"])
        ):
            vectors = np.insert(document_statistics(chunk["text"]), 0, 1, axis=1)
            for label in (0, 1):
                class_vectors = vectors[chunk["quality"].to_numpy() == label]
                sums[label] += class_vectors.T @ class_vectors
        yield pa.record_batch({"cell": np.arange(sums.size), "amount": sums.ravel()})

    ship_library(labeled_docs.sparkSession)
    sums = labeled_docs.select("text", "quality").mapInArrow(
        sum_partition, "cell long, amount double"
    )
    moments = np.zeros(shape)
    for flat_idx, total in sums.groupBy("cell").sum("amount").collect():
        moments.flat[flat_idx] = total
    return moments


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    normalized = moments / moments[0, 0]
    mean = normalized[0, 1:]
    return mean, normalized[1:, 1:] - np.outer(mean, mean)
