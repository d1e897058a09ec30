"""Convert raw documents to token IDs for training: filter, deduplicate, mix and tokenize.

Each stage takes the Spark session, the previous stage's output and the corpus directory. All but
the last return rows from their input with every column preserved, including extra ones. Null and
empty texts are dropped no later than the quality rules stage, null sources and languages are
treated as separate categories when mixing, and every stage accepts empty input.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from airstrata.llm import mixing, sentence_pieces
from airstrata.llm.corpus import Corpus
from airstrata.llm.near_duplicates import drop_near_duplicates
from airstrata.llm.quality_classifier import drop_low_quality
from airstrata.llm.quality_rules import filter_by_quality_rules, select_trusted_docs
from airstrata.llm.queries import PIECE_MODEL
from airstrata.session import build_session
from airstrata.storage.scratch import materialize


def classify_quality(
    spark: SparkSession, docs_df: DataFrame, corpus_dir: str
) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the labelled ones."""
    return drop_low_quality(docs_df, Corpus(spark, corpus_dir).training_labels)


def apply_quality_rules(
    spark: SparkSession, docs_df: DataFrame, corpus_dir: str
) -> DataFrame:
    """Drop documents that are too short, too repetitive, or dissimilar to those labelled good."""
    return filter_by_quality_rules(
        docs_df, select_trusted_docs(docs_df, Corpus(spark, corpus_dir).training_labels)
    )


def remove_near_duplicates(
    spark: SparkSession, docs_df: DataFrame, corpus_dir: str
) -> DataFrame:
    """Keep the lowest-ID document in each near-duplicate cluster, plus any with a null ID."""
    return drop_near_duplicates(docs_df)


def mix_sources(spark: SparkSession, docs_df: DataFrame, corpus_dir: str) -> DataFrame:
    """Draw a sample balanced by source, language and topic, dropping texts with no words."""
    nested_df = docs_df.select(
        "doc_id", "text", "source", "lang", struct("*").alias("document")
    )
    sampled_df = mixing.sample_mixture(
        mixing.with_tokens_and_topic(nested_df), mixing.BALANCED
    )
    return sampled_df.select("document.*")


def encode_pieces(
    spark: SparkSession, docs_df: DataFrame, corpus_dir: str
) -> DataFrame:
    """Encode texts as SentencePiece IDs with n-best alternatives; null or empty texts get none."""
    return sentence_pieces.encode(docs_df, PIECE_MODEL)


STAGES = [
    ("quality_classifier", classify_quality),
    ("quality_rules", apply_quality_rules),
    ("near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to shared storage."""
    docs_df = Corpus(spark, corpus_dir).documents
    for name, stage in STAGES:
        docs_df = materialize(stage(spark, docs_df, corpus_dir), name)
    return docs_df


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    options = parser.parse_args()
    run(build_session(), options.corpus).write.parquet(options.output)
