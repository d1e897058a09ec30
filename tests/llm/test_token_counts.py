import os
from random import Random

import pytest
from tokenizers import Tokenizer

from airstrata.llm.token_counts import (
    prefix_token_counts,
    tokens_in_prefix,
    total_tokens,
    truncated_text,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    create_edge_case_documents,
    prose,
    words,
)

TOKENIZER = "word_bpe_49k.json"
FRAGMENTS = [
    *(
        "'",
        "re",
        "ll",
        "s",
        " ",
        "\n",
        "!",
        "12",
        "the",
        "aaaa",
        "A",
        "<|endoftext|>",
        "\x00",
    ),
    *(
        "İ",
        "ß",
        "Σ",
        "é",
        "e\u0301",
        "漢",
        "😀",
        "\xa0",
        "\x1c",
        "\u212a",
        "Ⱥ",
        "’",
        "\u0338",
        "×",
    ),
]


@pytest.fixture(scope="module")
def count():
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER}")
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def test_prefix_counts_match_reference_tokenizer(spark, count):
    rng = Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=10)) for _ in range(400)] + [
        prose(rng, 80)
    ]
    for row in prefix_token_counts(documents(spark, texts), TOKENIZER).collect():
        assert row.prefix_tokens == [
            count(row.text[:n]) for n in range(len(row.text) + 1)
        ]
        assert row.prefix_tokens[-1] == count(texts[row.doc_id])


def test_prefix_counts_match_reference_for_very_long_word(spark, count):
    long_word = "".join(words(Random(2), 2000))
    text = f"{long_word[:9]} {long_word} {long_word[:12]}z"
    prefix_counts = (
        prefix_token_counts(documents(spark, [text]), TOKENIZER).first().prefix_tokens
    )
    end_offsets = [
        *range(0, len(text), 997),
        *range(4090, 4140),
        *range(8190, 8240),
        len(text),
    ]
    assert [prefix_counts[end] for end in end_offsets] == [
        count(text[:end]) for end in end_offsets
    ]


@pytest.mark.parametrize("budget", [0, 2, 5, 99])
def test_truncation_returns_longest_prefix_within_budget(spark, count, budget):
    text = "An international photographer's masterpiece"
    counts_df = prefix_token_counts(documents(spark, [text]), TOKENIZER)
    columns = truncated_text(budget), tokens_in_prefix(10), tokens_in_prefix(999)
    actual = counts_df.select(*columns).first()
    max_length = max(n for n in range(len(text) + 1) if count(text[:n]) <= budget)
    assert tuple(actual) == (text[:max_length], count(text[:10]), count(text))


def test_token_counts_handle_edge_cases_and_empty_input(spark, count):
    docs_df = create_edge_case_documents(spark)
    counts_df = prefix_token_counts(docs_df, TOKENIZER).select(
        "doc_id", "n_bytes", total_tokens()
    )
    rows = [*enumerate(EDGE_CASE_TEXTS), (4, "one"), (None, "no id")]
    assert counts_df.collect() == [
        (n, len((text or "").encode()), count(text)) for n, text in rows
    ]
    assert prefix_token_counts(
        documents(spark, [None]), TOKENIZER
    ).first().prefix_tokens == [0]
    assert prefix_token_counts(docs_df.limit(0), TOKENIZER).isEmpty()
