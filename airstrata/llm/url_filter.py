"""URL filtering with explicit rules, falling back to gradient-boosted trees for unmatched URLs.

Parsing, rules, features and trees are all SQL expressions, so classifying a crawl takes a single
scan of its URL column in the JVM, without a shuffle.
"""

import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_overlap,
    avg,
    coalesce,
    col,
    concat,
    count,
    create_map,
    greatest,
    lit,
    log2,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substring_index,
    transform,
    translate,
    try_element_at,
    when,
    xxhash64,
)

from airstrata.llm.boosted_trees import BoostingConfig, Split, probability
from airstrata.storage.scratch import materialize

MAX_EXAMPLES = 20_000
# Words that mark a host as gambling, adult, pharmaceutical or advertising spam.
SEED_WORDS = (
    "ads",
    "adult",
    "bet",
    "bets",
    "betting",
    "casino",
    "escort",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "warez",
    "xxx",
)

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# Minimum number of training examples required to keep statistics for a suffix.
_MIN_SUFFIX_EXAMPLES = 20


@dataclass(frozen=True)
class UrlRule:
    """A rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        """The rule as it is written, such as ``example.net/en/``."""
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """Boosted trees, plus each top-level suffix's share of the training set and its block rate."""

    forest: Sequence[Split | float]
    suffixes: Mapping[str, tuple[float, float]]


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], model: UrlModel, max_score: float = 0.5
) -> DataFrame:
    """Classify each page's URL by the rules, falling back to the model.

    Returns one row per input row, with ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and
    ``block_score``. Input columns other than ``page_id`` and ``url`` are ignored.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters
    lowercased; the path continues up to ``?`` or ``#``. Both are empty if the URL is null or has no
    ``://``. The longest matching rule applies, with ties broken by rule order. If none matches,
    ``rule`` is null and the verdict is ``block`` if the model's score exceeds ``max_score``,
    otherwise ``allow``.
    """
    df = _with_features(pages.select("page_id", "url"), model.suffixes)
    dotted_host = concat(lit("."), "host")
    rule_matches = (
        when(
            dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            array(lit(rule.name), lit(rule.verdict)),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    )
    best_match = coalesce(*rule_matches, lit(None).cast("array<string>"))
    df = df.withColumns({"fit": best_match, "block_score": probability(model.forest)})
    model_verdict = when(col("block_score") > max_score, "block").otherwise("allow")
    rule = col("fit")[0]
    verdict = coalesce(col("fit")[1], model_verdict)
    return df.select(
        "page_id",
        "host",
        "path",
        rule.alias("rule"),
        verdict.alias("verdict"),
        "block_score",
    )


def fit_url_model(
    labelled: DataFrame,
    boosting: BoostingConfig = BoostingConfig(),
    max_examples: int = MAX_EXAMPLES,
) -> UrlModel:
    """Fit a model on at most ``max_examples`` rows of ``url`` and ``blocked``, sampled by hash.

    Duplicates and rows with a null URL or label are dropped. With no training examples, every URL
    scores 0.5 and is allowed at the default threshold.
    """
    examples = labelled.select("url", col("blocked").cast("double")).dropna().distinct()
    sort_keys = [xxhash64("url"), "url", "blocked"]
    examples = materialize(
        examples.orderBy(*sort_keys).limit(max_examples), "url-examples"
    )

    by_suffix = (
        _parse_urls(examples)
        .groupBy(_suffix())
        .agg(count("*"), avg("blocked"))
        .collect()
    )
    total = sum(n for _, n, _ in by_suffix)
    suffix_stats = {
        s: (n / total, rate) for s, n, rate in by_suffix if n >= _MIN_SUFFIX_EXAMPLES
    }

    feature_names = list(lexical_features(suffix_stats))
    rows = sorted(
        _with_features(examples, suffix_stats)
        .select("blocked", *feature_names)
        .collect()
    )
    matrix = np.array(rows, float).reshape(len(rows), 1 + len(feature_names))
    return UrlModel(
        boosting.fit(feature_names, matrix[:, 1:], matrix[:, 0]), suffix_stats
    )


def seed_labels(pages: DataFrame, words: Sequence[str] = SEED_WORDS) -> DataFrame:
    """Weakly label a crawl: a ``url`` is ``blocked`` if any token of its host is in ``words``."""
    has_seed_word = arrays_overlap(split("host", "[^a-z]+"), lit(list(words)))
    return _parse_urls(pages.select("url").dropna()).select(
        "url", has_seed_word.alias("blocked")
    )


def lexical_features(
    suffix_stats: Mapping[str, tuple[float, float]],
) -> dict[str, Column]:
    """Return the model's feature expressions by name, built on ``url``, ``host`` and ``path``."""
    query = regexp_extract("url", r"^[^?#]*\?([^#]*)", 1)
    entries = (
        lit(x) for suffix, stats in suffix_stats.items() for x in (suffix, list(stats))
    )
    suffix_lookup = create_map(*entries).cast("map<string, array<double>>")
    statistics = coalesce(try_element_at(suffix_lookup, _suffix()), lit([0.0, 0.0]))

    def count_matches(column: Column | str, pattern: str) -> Column:
        return regexp_count(column, lit(pattern))

    def match_ratio(column: str, pattern: str) -> Column:
        return count_matches(column, pattern) / greatest(F.length(column), lit(1))

    return {
        "url_length": F.length("url"),
        "host_length": F.length("host"),
        "path_length": F.length("path"),
        "host_depth": count_matches("host", r"[^.]+"),
        "path_depth": count_matches("path", r"[^/]+"),
        "digit_ratio": match_ratio("url", r"[0-9]"),
        "host_digit_ratio": match_ratio("host", r"[0-9]"),
        "host_hyphens": count_matches("host", "-"),
        "url_entropy": _entropy("url"),
        "host_entropy": _entropy("host"),
        "parameters": count_matches(query, r"[^&]+"),
        "query_length": F.length(query),
        "extension_length": F.length(regexp_extract("path", r"\.([^./]*+)$", 1)),
        "suffix_length": F.length(_suffix()),
        "suffix_share": statistics[0],
        "suffix_block_rate": statistics[1],
    }


def _parse_urls(df: DataFrame) -> DataFrame:
    url = coalesce("url", lit(""))
    host = regexp_extract(url, _HOST_AND_PATH, 1)
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    path = regexp_extract(url, _HOST_AND_PATH, 2)
    return df.withColumns({"url": url, "host": host, "path": path})


def _with_features(
    df: DataFrame, suffix_stats: Mapping[str, tuple[float, float]]
) -> DataFrame:
    return _parse_urls(df).withColumns(lexical_features(suffix_stats))


def _suffix() -> Column:
    return substring_index(substring_index("host", ".", -1), ":", 1)


def _entropy(column: str) -> Column:
    """Return the character-level Shannon entropy, in bits."""
    length = F.length(column)
    characters = array_distinct(regexp_extract_all(column, lit("(?s)."), 0))
    frequencies = transform(
        characters, lambda c: 1 - F.length(replace(column, c)) / length
    )
    return aggregate(frequencies, lit(0.0), lambda acc, p: acc - p * log2(p))
