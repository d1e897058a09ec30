from random import Random

import pytest

from airstrata.llm.queries import URL_RULES
from airstrata.llm.url_filter import (
    fit_url_model,
    classify_urls,
    lexical_features,
    seed_labels,
)
from tests.llm.samples import create_dataframe, with_conflicting_columns, words

LABELLED_PAGES_SCHEMA = "page_id long, url string, blocked boolean"


def test_longest_matching_rule_applies_and_malformed_urls_have_empty_parts(spark):
    cases = [
        (
            "x://A.Example.NET/en/x?q=/de/#f",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://example.com/de/", "example.com", "/de/", "example.com/de/", "block"),
        ("http://example.com/DE/", "example.com", "/DE/", None, "allow"),
        ("http://example.net?x=http://org/fr/", "example.net", "", None, "allow"),
        (
            "a\nb://É.org/fr/\n" + "é" * 50_000,
            "É.org",
            "/fr/\n" + "é" * 50_000,
            "org/fr/",
            "allow",
        ),
        *[
            (url, "", "", None, "allow")
            for url in (None, None, "", "example.net/en/", "://")
        ],
    ]
    pages_df = with_conflicting_columns(
        create_dataframe(
            spark, LABELLED_PAGES_SCHEMA, [(None, case[0]) for case in cases]
        )
    )
    untrained_model = fit_url_model(pages_df)
    classified_df = classify_urls(pages_df, URL_RULES, untrained_model)
    assert classified_df.collect() == [(None, *case[1:], 0.5) for case in cases]
    assert classify_urls(pages_df.limit(0), [], untrained_model).isEmpty()


def test_model_learns_feature_interaction_from_bounded_sample(spark):
    rng, rows = Random(10), []
    for page_id in range(3000):
        suffix = rng.choice(["test", "example", "invalid"])
        depth = rng.randint(1, 6)
        digits = rng.choice(["", "", "", str(rng.getrandbits(40))])
        host, *path = words(rng, 1 + depth)
        is_spam = bool(digits) or (suffix == "invalid" and depth > 3)
        rows.append(
            (page_id, f"http://{host}{digits}.{suffix}/{'/'.join(path)}", is_spam)
        )
    pages_df = create_dataframe(spark, LABELLED_PAGES_SCHEMA, rows)
    model = fit_url_model(pages_df.where("page_id < 2000"), max_examples=1000)
    predictions = classify_urls(pages_df.where("page_id >= 2000"), [], model).collect()
    assert (
        sum((row.verdict == "block") == rows[row.page_id][2] for row in predictions)
        >= 990
    )


def test_lexical_features_match_hand_computed_values(spark):
    rows = [("x://a-1.bb/c/d.html?e=1&f#g&h", "aabb.b.b", "/c/d.html")]
    features = lexical_features({"b": (0.25, 0.75)})
    parsed_df = create_dataframe(spark, "url string, host string, path string", rows)
    actual = parsed_df.withColumns(features).first()
    expected = {
        "host_depth": 3,
        "path_depth": 2,
        "parameters": 2,
        "digit_ratio": 2 / 29,
    }
    expected |= {"host_entropy": 1.5, "extension_length": 4, "suffix_block_rate": 0.75}
    assert {name: actual[name] for name in expected} == pytest.approx(expected)


def test_seed_labels_match_only_whole_words_in_host(spark):
    urls = ["http://big-Casino.test/", "http://alphabet.test/casino", None]
    labels_df = seed_labels(
        create_dataframe(spark, LABELLED_PAGES_SCHEMA, enumerate(urls))
    )
    assert [row.blocked for row in labels_df.collect()] == [True, False]
