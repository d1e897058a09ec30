from random import Random
from unittest.mock import patch

import pytest

from airstrata.llm import mixing
from airstrata.llm.mixing import (
    BALANCED,
    MixtureConfig,
    TargetMarginal,
    calibrate_sampling_rates,
    sample_mixture,
    with_tokens_and_topic,
)
from tests.llm.samples import create_dataframe, create_edge_case_documents

PROFILES_SCHEMA = "doc_id long, source string, lang string, topic int, n_tokens long"
SHARES = {
    "source": {"web": 0.4, "books": 0.35, "code": 0.25},
    "lang": {"en": 0.6, "de": 0.4},
    "topic": {0: 0.5, 1: 0.5},
}
TARGETS = [TargetMarginal(column, shares) for column, shares in SHARES.items()]


@pytest.fixture(scope="module")
def profiles(spark):
    random, rows = Random(9), []
    for doc_id in range(30_000):
        (source,) = random.choices(list(SHARES["source"]), [7, 2, 1])
        lang = "de" if random.random() < (0.5 if source == "books" else 0.2) else "en"
        rows.append(
            (doc_id, source, lang, int(random.random() < 0.3), random.randint(1, 200))
        )
    return create_dataframe(spark, PROFILES_SCHEMA, rows)


def test_expected_and_sampled_marginals_match_targets_within_tolerance(profiles):
    config = MixtureConfig(TARGETS, token_share=0.3)
    cells = calibrate_sampling_rates(profiles, config).toPandas()
    sample = sample_mixture(profiles, config).toPandas()
    token_budget = 0.3 * cells.tokens.sum()
    assert cells.probability.max() == 1
    for column, shares in SHARES.items():
        expected = (cells.tokens * cells.probability).groupby(
            cells[column]
        ).sum() / token_budget
        assert dict(expected) == pytest.approx(shares, abs=1e-5)
        assert dict(
            sample.groupby(column).n_tokens.sum() / token_budget
        ) == pytest.approx(shares, abs=0.02)
    repartitioned_sample = sample_mixture(profiles.repartition(5), config).toPandas()
    assert set(repartitioned_sample.doc_id) == set(sample.doc_id)


def test_distributed_raking_matches_in_memory_raking(profiles):
    config = MixtureConfig(TARGETS, token_share=0.3, max_sweeps=2)
    local, distributed = (
        sorted(calibrate_sampling_rates(profiles, config, max_cells).collect())
        for max_cells in (99, 0)
    )
    assert [cell.probability for cell in distributed] == pytest.approx(
        [c.probability for c in local]
    )


def test_rare_source_is_fully_sampled_and_zero_weight_source_is_excluded(spark):
    token_counts = {"rare": 10, "web": 500, "banned": 490}
    docs = create_dataframe(
        spark,
        PROFILES_SCHEMA,
        [
            (0, source, None, None, n_tokens)
            for source, n_tokens in token_counts.items()
        ],
    )
    cells = calibrate_sampling_rates(
        docs, MixtureConfig([TargetMarginal("source", {"banned": 0})], token_share=0.2)
    )
    rates = dict(cells.select("source", "probability").collect())
    assert rates == pytest.approx({"rare": 1, "web": 0.2, "banned": 0})


def test_raking_terminates_when_rare_source_cannot_meet_target(spark):
    docs = create_dataframe(
        spark,
        PROFILES_SCHEMA,
        [(0, "rare", None, None, 10), (1, "web", None, None, 990)],
    )
    with patch.object(
        mixing, "materialize", wraps=mixing.materialize
    ) as materialize_spy:
        cells = calibrate_sampling_rates(
            docs,
            MixtureConfig([TargetMarginal("source")], token_share=0.4),
            max_local_cells=0,
        )
    rates = dict(cells.select("source", "probability").collect())
    assert rates == pytest.approx({"rare": 1, "web": 200 / 990})
    assert materialize_spy.call_count < 10


def test_edge_case_rows_are_sampled_unless_they_have_no_tokens(spark):
    docs = with_tokens_and_topic(create_edge_case_documents(spark))
    keep_all_config = MixtureConfig(
        [TargetMarginal(t.column, exponent=1) for t in BALANCED.targets], token_share=1
    )
    sampled_rows = (
        sample_mixture(docs, keep_all_config)
        .select("doc_id", "n_tokens", "rate")
        .collect()
    )
    token_counts = [(4, 1), (5, 7), (6, 1), (7, 40_000), (4, 1), (None, 2)]
    assert sampled_rows == [(*row, "extra") for row in token_counts]
    assert sample_mixture(docs.limit(0), BALANCED).isEmpty()
