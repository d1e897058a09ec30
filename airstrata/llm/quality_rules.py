"""Quality filtering by length and repetition thresholds and by similarity to trusted text.

Similarity is the log-likelihood ratio of a text's hashed unigrams and bigrams under two
multinomials, one fitted on trusted documents and one on the raw corpus (Xie et al., 2023),
normalised by the n-gram count. Text similar to the trusted set scores around zero or above; text
whose n-grams are common in the corpus but rare in the trusted set scores far below zero. Both
multinomials are fitted without sampling.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from airstrata.llm.tasks import map_slices, ship_library, iter_slices
from airstrata.llm.texts import (
    CONTINUATION,
    NON_SPACE,
    HashBatch,
    TextBatch,
    byte_classes,
)
from airstrata.operators.joins import broadcast_if_small

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
MIN_LOG_RATIO = -0.5
BUCKET_BITS = 16

METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOLS = byte_classes(rb"[#*$%&|<>]")
_LINES = byte_classes(rb"[^\n]")
_WORDS_AND_PUNCTUATION = byte_classes(rb"[0-9A-Za-z\x80-\xFF]", rb"[^\x20\x09-\x0D]")


@dataclass(frozen=True)
class QualityRules:
    """Fitted quality rules. ``log_ratios`` holds ``log(p_trusted / p_raw)`` per hash bucket."""

    log_ratios: np.ndarray
    min_log_ratio: float = MIN_LOG_RATIO

    def judge(self, text: Column | str) -> Column:
        """Return a struct of the ``METRICS``, ``base_failed``, ``kept`` and ``log_ratio`` per text.

        Words are separated by ASCII whitespace. ``word_chars`` counts their code points,
        ``n_symbols`` the characters ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that
        duplicate an earlier line, and ``n_repeat_words`` the words in 8-word windows that occur
        more than once. A text fails the base rules if it has under 20 words or over 30% of them
        are repeated. It is kept if it passes those rules and its log ratio is at least
        ``min_log_ratio``. Null and empty texts get zero for every metric and fail.
        """
        fields = [f"{name} long" for name in METRICS]
        fields += ["base_failed boolean", "kept boolean", "log_ratio double"]
        return map_slices(self._judge, ", ".join(fields), text)

    def _judge(self, strings: pa.Array) -> pa.StructArray:
        texts = TextBatch.of(strings)
        metrics = _compute_metrics(texts)
        n_words = metrics["n_words"]
        n_repeated = metrics["n_repeat_words"]
        base_failed = (n_words < MIN_WORDS) | (
            100 * n_repeated > MAX_REPEAT_PERCENT * n_words
        )
        ngrams = _ngrams(texts)
        log_ratio_sum = sum(
            batch.total(self.log_ratios[_hash_buckets(batch)]) for batch in ngrams
        )
        log_ratio = log_ratio_sum / np.maximum(sum(batch.sizes for batch in ngrams), 1)
        passed = ~base_failed & (log_ratio >= self.min_log_ratio)
        metrics |= {"base_failed": base_failed, "kept": passed, "log_ratio": log_ratio}
        return pa.record_batch(metrics).to_struct_array()


def fit_quality_rules(
    raw: DataFrame,
    trusted: DataFrame,
    min_log_ratio: float = MIN_LOG_RATIO,
    pseudo_count: float = 10.0,
) -> QualityRules:
    """Fit the log ratios from n-gram counts over the ``text`` column of ``raw`` and ``trusted``.

    Both multinomials are smoothed towards the uniform distribution with the same weight,
    equivalent to ``pseudo_count`` trusted n-grams per bucket, so rare buckets have a log ratio near
    zero. Every row is counted, including duplicates, and other columns are ignored. If either input
    has no words, all log ratios are zero and only the base rules apply.
    """
    raw_counts = _bucket_counts(raw)
    trusted_counts = _bucket_counts(trusted)
    if not (raw_counts.any() and trusted_counts.any()):
        return QualityRules(np.zeros(len(raw_counts)), min_log_ratio)
    expected_counts = raw_counts * (trusted_counts.sum() / raw_counts.sum())
    log_ratios = np.log(
        (trusted_counts + pseudo_count) / (expected_counts + pseudo_count)
    )
    return QualityRules(log_ratios, min_log_ratio)


def select_trusted_docs(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` has ``quality`` 1 in ``labels``."""
    trusted_ids = labels.where(col("quality") == 1).select("doc_id")
    return docs.join(broadcast_if_small(trusted_ids), "doc_id", "left_semi")


def filter_by_quality_rules(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Return the rows whose ``text`` passes the quality rules, preserving all columns."""
    return docs.where(fit_quality_rules(docs, trusted).judge("text")["kept"])


def _compute_metrics(texts: TextBatch) -> dict[str, np.ndarray]:
    starts, ends = texts.spans(NON_SPACE)
    words = texts.hashes(starts, ends)

    line_starts, line_ends = texts.spans(_LINES)
    has_word = np.searchsorted(starts, line_starts) < np.searchsorted(starts, line_ends)
    lines = texts.hashes(line_starts[has_word], line_ends[has_word])

    window_starts = np.flatnonzero(words.starts_ngram(REPEAT_WINDOW))
    repeat_starts = window_starts[words.ngrams(REPEAT_WINDOW).is_repeat(first_too=True)]
    in_repeated_window = np.zeros(len(starts), bool)
    for offset in range(REPEAT_WINDOW):
        in_repeated_window[repeat_starts + offset] = True

    return {
        "n_words": words.sizes,
        "word_chars": words.total(ends - starts).astype(np.int64)
        - texts.count(CONTINUATION),
        "n_symbols": texts.count(_SYMBOLS),
        "n_dup_lines": lines.where(lines.is_repeat()).sizes,
        "n_repeat_words": words.where(in_repeated_window).sizes,
    }


def _ngrams(texts: TextBatch) -> tuple[HashBatch, HashBatch]:
    tokens = texts.words(_WORDS_AND_PUNCTUATION)
    return tokens, tokens.ngrams(2)


def _hash_buckets(ngrams: HashBatch) -> np.ndarray:
    return (ngrams.values >> (64 - BUCKET_BITS)).view(np.int64)


def _bucket_counts(docs: DataFrame) -> np.ndarray:
    """Count n-grams per bucket, pre-aggregating in each task to avoid skew from frequent words."""

    def count_partition(batches):
        counts = np.zeros(1 << BUCKET_BITS, np.int64)
        for chunk in (
            batch["text"][rows]
            for batch in batches
            for rows in iter_slices(batch["text"])
        ):
            for ngrams in _ngrams(TextBatch.of(chunk)):
                counts += np.bincount(_hash_buckets(ngrams), minlength=len(counts))
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    ship_library(docs.sparkSession)
    partial_counts = docs.select("text").mapInArrow(
        count_partition, "bucket long, n long"
    )
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << BUCKET_BITS, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    return counts
