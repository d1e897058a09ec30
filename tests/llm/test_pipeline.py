from random import Random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from airstrata.llm.corpus import Corpus
from airstrata.storage.scratch import materialize
from tests.llm.samples import (
    DOCUMENTS,
    create_dataframe,
    create_edge_case_documents,
    prose,
    with_conflicting_columns,
)


def test_each_stage_transforms_previous_stage_output(spark, sample_dir):
    docs = Corpus(spark, sample_dir).documents
    results = [docs.toPandas()]
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, sample_dir), name)
        results.append(docs.toArrow().to_pandas())
    raw, classified, rule_filtered, deduplicated, sampled, encoded = results
    for before, after in zip(results, results[1:-1]):
        assert list(after.columns) == list(raw.columns)
        assert set(after.doc_id) < set(before.doc_id)

    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pandas()
    assert (labels.doc_id.isin(classified.doc_id) == labels.quality).mean() > 0.98
    assert (
        len(rule_filtered) > 0.85 * len(classified)
        and rule_filtered.text.str.split().str.len().min() >= 20
    )
    assert (
        deduplicated.text.is_unique
        and len(deduplicated) > 0.95 * rule_filtered.text.nunique()
    )
    assert sampled.n_chars.sum() == pytest.approx(
        deduplicated.n_chars.sum() / 2, rel=0.15
    )
    assert sorted(encoded.doc_id) == sorted(sampled.doc_id) and encoded.round_trip.all()


def test_stages_handle_edge_case_rows_and_filters_preserve_extra_columns(
    spark, tiny_dir
):
    random = Random(16)
    valid_docs = create_dataframe(
        spark, DOCUMENTS, [(1000 + n, prose(random, 50)) for n in range(20)]
    )
    docs = materialize(
        create_edge_case_documents(spark).union(with_conflicting_columns(valid_docs)),
        "odd",
    )
    *filters, (_, encode) = corpus_pipeline.STAGES
    input_rows = set(docs.collect())
    for _, stage in filters:
        filtered = stage(spark, docs, tiny_dir)
        assert (
            filtered.columns == docs.columns and set(filtered.collect()) <= input_rows
        )
    assert encode(spark, docs, tiny_dir).count() == docs.count()


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    create_dataframe(spark, DOCUMENTS, []).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    create_dataframe(spark, "doc_id long, quality int", []).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
