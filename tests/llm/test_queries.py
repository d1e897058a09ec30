"""Validate corpus queries on sample data against SQL, tokenizer libraries and held-out labels."""

import os

import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from airstrata.cross_checks import load_cross_check_sql
from airstrata.llm import queries
from tests.comparing import assert_same_rows, run_sql


def table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pandas()


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.nearest_vectors, "nearest_vectors"),
        (queries.url_verdicts, "url_rule_matches"),
        (queries.archived_captures, "record_types"),
        (queries.license_findings, "key_phrase_places"),
    ],
)
def test_query_matches_cross_check_sql(spark, sample_dir, query, statement):
    expected = run_sql(load_cross_check_sql(statement), sample_dir)
    assert_same_rows(
        query(spark, sample_dir).select(*expected.column_names).toArrow(), expected
    )


def test_token_counts_match_reference_tokenizer(spark, tiny_dir):
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{queries.WORD_TOKENIZER}"
    )
    actual = (
        queries.token_counts(spark, tiny_dir)
        .toPandas()
        .merge(table(tiny_dir, "documents"))
    )
    expected = [
        len(tokenizer.encode(text, add_special_tokens=False)) for text in actual.text
    ]
    assert list(actual.n_tokens) == expected and len(expected) == 200
    assert list(actual.n_bytes) == [len(text.encode()) for text in actual.text]
    assert list(actual.over_limit) == [count > 2048 for count in expected]


def test_piece_ids_match_sentencepiece_and_round_trip(spark, tiny_dir):
    tokenizer = SentencePieceProcessor(
        f"{os.environ['TOKENIZER_DIR']}/{queries.PIECE_MODEL}"
    )
    actual = (
        queries.piece_segmentations(spark, tiny_dir)
        .toArrow()
        .sort_by("doc_id")
        .to_pydict()
    )
    texts = list(table(tiny_dir, "documents").sort_values("doc_id").text)
    assert (
        actual["ids"] == tokenizer.encode(texts)
        and tokenizer.decode(actual["ids"]) == texts
    )
    assert all(actual["round_trip"])


def test_classifier_is_accurate_on_held_out_documents(spark, sample_dir):
    scored = (
        queries.quality_scores(spark, sample_dir)
        .toPandas()
        .merge(table(sample_dir, "labels"))
    )
    held_out = scored[scored.held_out]
    assert (held_out.predicted == held_out.quality).mean() > 0.97


def test_quality_rules_keep_good_documents_and_reject_junk(spark, sample_dir):
    results = (
        queries.quality_verdicts(spark, sample_dir)
        .toPandas()
        .merge(table(sample_dir, "labels"))
    )
    assert not results[results.base_failed].kept.any()
    base_passed = results[~results.base_failed]
    assert base_passed[base_passed.quality == 1].kept.all()
    assert base_passed[base_passed.quality == 0].kept.mean() < 0.1


def test_url_filter_plan_has_no_python_udf_shuffle_or_html_column(
    spark, tiny_dir, capsys
):
    queries.url_verdicts(spark, tiny_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert not any(word in plan for word in ("Python", "Arrow", "Exchange", "html"))
