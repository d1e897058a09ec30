"""Queries that run each corpus operator on its full table, given a session and a corpus folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    lit,
    size,
    sort_array,
)

from airstrata.llm import mixing, quality_classifier, sentence_pieces
from airstrata.llm.capture_index import build_capture_index
from airstrata.llm.corpus import Corpus, is_held_out
from airstrata.llm.license_scan import find_licenses
from airstrata.llm.license_templates import KEY_PHRASES, NOTICES
from airstrata.llm.max_score import quantize_vectors, top_inner_products
from airstrata.llm.near_duplicates import cluster_near_duplicates
from airstrata.llm.quality_rules import fit_quality_rules, select_trusted_docs
from airstrata.llm.token_counts import (
    max_chars_within_budget,
    prefix_token_counts,
    total_tokens,
)
from airstrata.llm.url_filter import UrlRule, fit_url_model, classify_urls, seed_labels
from airstrata.llm.warc import read_archives, write_archives
from airstrata.storage.scratch import materialize, scratch_folder

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
CONTEXT_TOKENS = 2048
QUERY_STRIDE = 50
NEIGHBOURS = 5
URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Sample a document mixture that is balanced across sources, languages and topics."""
    profiled = mixing.with_tokens_and_topic(Corpus(spark, folder).documents)
    profiles = profiled.select("doc_id", "source", "lang", "topic", "n_tokens")
    return mixing.sample_mixture(materialize(profiles, "profiles"), mixing.BALANCED)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and how many characters fit in the context window."""
    return prefix_token_counts(Corpus(spark, folder).documents, WORD_TOKENIZER).select(
        "doc_id",
        "n_bytes",
        total_tokens().alias("n_tokens"),
        (total_tokens() > CONTEXT_TOKENS).alias("over_limit"),
        max_chars_within_budget(CONTEXT_TOKENS)
        .cast("bigint")
        .alias("chars_within_limit"),
    )


def piece_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's n-best SentencePiece segmentations and a round-trip check."""
    return sentence_pieces.encode(Corpus(spark, folder).documents, PIECE_MODEL)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster exact and near-duplicate documents and flag the one to keep in each cluster."""
    return cluster_near_duplicates(Corpus(spark, folder).documents).drop("n_rows")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five neighbours of every fiftieth embedding by quantised inner product."""
    vectors = quantize_vectors(Corpus(spark, folder).embeddings)
    return top_inner_products(
        vectors.where(col("vec_id") % QUERY_STRIDE == 0), vectors, NEIGHBOURS
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page's URL using the rules, falling back to a spam host model."""
    pages = Corpus(spark, folder).pages
    return classify_urls(pages, URL_RULES, fit_url_model(seed_labels(pages)))


def archived_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the pages in a scratch folder, read them back, and list them in index order."""
    archive_folder = scratch_folder(spark, "archives")
    # The pages table has no fetch timestamp.
    manifest = write_archives(
        Corpus(spark, folder).pages, archive_folder.path, lit(None)
    )
    archive_folder.remove_at_exit()
    return build_capture_index(read_archives(manifest, with_payload=False)).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "timestamp",
        "position",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of high quality, training without held-out labels."""
    corpus = Corpus(spark, folder)
    model = quality_classifier.fit_quality_model(
        corpus.documents, corpus.training_labels
    )
    scored = corpus.documents.select(
        "doc_id",
        is_held_out("doc_id").alias("held_out"),
        model.score("text").alias("score"),
    )
    is_high_quality = col("score") >= quality_classifier.MIN_SCORE
    return scored.withColumn("predicted", is_high_quality.cast("int"))


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's license labels, key phrase positions and maximum span coverage."""
    matches = find_licenses(Corpus(spark, folder).documents, KEY_PHRASES + NOTICES)
    phrase_spans = F.filter("spans", lambda span: span["template"] < len(KEY_PHRASES))

    def format_labels(spans: Column) -> Column:
        return array_join(sort_array(array_distinct(spans["label"])), ",")

    return matches.select(
        "doc_id",
        "n_words",
        size(phrase_spans).cast("bigint").alias("n_base"),
        array_min(phrase_spans["first_word"]).alias("first_word"),
        array_max(phrase_spans["first_word"]).alias("last_word"),
        format_labels(phrase_spans).alias("base_labels"),
        format_labels(col("spans")).alias("labels"),
        coalesce(array_max("spans.coverage"), lit(0.0)).alias("score"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's metrics and pass/fail flags; positive labels give the trusted set."""
    corpus = Corpus(spark, folder)
    docs = corpus.documents
    rules = fit_quality_rules(docs, select_trusted_docs(docs, corpus.training_labels))
    return docs.select("doc_id", rules.judge("text").alias("found")).select(
        "doc_id", "found.*"
    )
