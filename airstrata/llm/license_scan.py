"""License notice detection using n-gram matching and diagonal voting.

Each document's word n-grams are joined to the template n-grams on their hash. Each hit votes for a
diagonal: its position in the text minus its position in the template. A verbatim notice lies on one
diagonal, and each inserted or deleted word shifts later hits to an adjacent one, so nearby
diagonals are merged into a span. A span is verified by scanning its hits in order and counting the
template words they cover.

The texts are scanned once, in the JVM. Only the hits and one row per document are shuffled.
"""

import re
import string
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count_if,
    element_at,
    explode,
    flatten,
    get,
    lag,
    least,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    translate,
    when,
    xxhash64,
)

from airstrata.llm.license_templates import KEY_PHRASES, NOTICES, LicenseTemplate
from airstrata.operators.joins import broadcast_if_small

# After ASCII lowercasing, a word is a run of digits, lowercase letters and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
NGRAM_SIZE = 3
MAX_DRIFT = 4

# ``row_no`` distinguishes duplicate rows. It can change on retry, so it must not be a shuffle key.
_DOCUMENT_COLUMNS = ["doc_id", "text_hash", "row_no", "n_words"]


def find_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = KEY_PHRASES + NOTICES,
    ngram_size: int = NGRAM_SIZE,
    max_drift: int = MAX_DRIFT,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_words`` and verified ``spans``, sorted by position.

    A span has ``first_word`` and ``last_word`` (zero-based), ``template`` (its index in
    ``templates``), ``label``, ``votes`` and ``coverage``, the fraction of template words matched.
    Diagonals up to ``max_drift`` words apart are merged, except for exact phrases, where each
    occurrence is a separate span. A template shorter than ``ngram_size`` is a single n-gram. Null
    and empty texts have no words and no spans. Each input row produces one output row, even if it
    is a duplicate or has a null id. Other columns are ignored.
    """
    ngrams = _template_ngrams(templates, ngram_size)
    hits = _match_ngrams(docs, ngrams).repartition("doc_id", "text_hash")

    match_key = [*_DOCUMENT_COLUMNS, "template"]
    diagonals = hits.groupBy(
        *match_key, (col("word") - col("place")).alias("diagonal")
    ).agg(collect_set(struct("word", "place")).alias("hits"))
    diagonal_window = Window.partitionBy(*match_key).orderBy("diagonal")
    allowed_drift = when(col("template.min_coverage") < 1, max_drift).otherwise(0)
    is_new_span = (
        col("diagonal") - lag("diagonal").over(diagonal_window) > allowed_drift
    )
    spans = (
        diagonals.withColumn("is_apart", is_new_span)
        .withColumn("span", count_if("is_apart").over(diagonal_window))
        .groupBy(*match_key, "span")
        .agg(sort_array(flatten(collect_list("hits"))).alias("hits"))
        .withColumn("coverage", _count_words_in_order() / col("template.length"))
    )
    span = struct(
        get("hits", 0)["word"].cast("bigint").alias("first_word"),
        (element_at("hits", -1)["word"] + col("template.k") - 1).alias("last_word"),
        col("template.index").alias("template"),
        col("template.label").alias("label"),
        size("hits").alias("votes"),
        "coverage",
    )
    verified = when(col("coverage") >= col("template.min_coverage"), span)
    doc_spans = spans.groupBy(*_DOCUMENT_COLUMNS).agg(
        sort_array(collect_list(verified)).alias("spans")
    )
    return doc_spans.drop("text_hash", "row_no")


def _template_ngrams(
    templates: Sequence[LicenseTemplate], ngram_size: int
) -> list[dict]:
    """Return the n-grams of all templates, each with its word offset in ``place``."""
    ngrams = []
    for index, template in enumerate(templates):
        words = re.findall(WORD_PATTERN, template.text.encode().lower().decode())
        if not words:
            raise ValueError(f"the template for {template.label} has no words")
        k = min(ngram_size, len(words))
        metadata = {
            "index": index,
            "label": template.label,
            "length": len(words),
            "k": k,
            "min_coverage": float(template.min_coverage),
        }
        offsets = range(len(words) - k + 1)
        ngrams += [
            {"template": metadata, "place": i, "gram": words[i : i + k]}
            for i in offsets
        ]
    if not ngrams:
        raise ValueError("there are no templates to look for")
    return ngrams


def _match_ngrams(docs: DataFrame, ngrams: list[dict]) -> DataFrame:
    """Return template matches, plus each document's first n-gram so no document is dropped."""
    sizes = sorted({len(ngram["gram"]) for ngram in ngrams})
    text = coalesce("text", lit(""))
    lowercased = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    tokenized = docs.select(
        "doc_id",
        xxhash64(text).alias("text_hash"),
        monotonically_increasing_id().alias("row_no"),
        regexp_extract_all(lowercased, lit(WORD_PATTERN), 0).alias("words"),
    )
    n_words = size("words")
    shifted = [
        F.slice("words", n + 1, n_words).alias(f"w{n}") for n in range(sizes[-1])
    ]
    windows = tokenized.withColumn("n_words", n_words.cast("bigint")).select(
        *_DOCUMENT_COLUMNS,
        posexplode_outer(arrays_zip(*shifted)).alias("word", "window"),
    )
    words = [col("window")[f"w{n}"] for n in range(sizes[-1])]
    hashes = array(*(xxhash64(lit(k), *words[:k]) for k in sizes))
    doc_ngrams = windows.withColumn("hash", explode(hashes))

    joined = doc_ngrams.join(
        _build_ngram_table(docs.sparkSession, ngrams), "hash", "left"
    )
    is_hit = col("gram") == F.slice(array(*words), 1, array_size("gram"))
    return joined.where(
        col("gram").isNotNull() | (coalesce("word", lit(0)) == 0)
    ).select(
        *_DOCUMENT_COLUMNS,
        when(is_hit, col("template")).alias("template"),
        "word",
        "place",
    )


def _build_ngram_table(spark: SparkSession, ngrams: list[dict]) -> DataFrame:
    table = spark.createDataFrame(pa.Table.from_pylist(ngrams))
    table = table.withColumn("hash", xxhash64(size("gram"), "gram"))
    return broadcast_if_small(table, concat_ws(" ", "gram", "template.label"))


def _count_words_in_order() -> Column:
    """Count the words a span's hits cover, skipping hits out of order in the text or template."""
    k = col("template.k")

    def make_state(text_pos: Column, template_pos: Column, n_covered: Column) -> Column:
        return array(
            text_pos.cast("bigint"),
            template_pos.cast("bigint"),
            n_covered.cast("bigint"),
        )

    def accumulate_hit(acc: Column, hit: Column) -> Column:
        new_words = least(k, hit["word"] - acc[0], hit["place"] - acc[1])
        next_state = make_state(hit["word"], hit["place"], acc[2] + new_words)
        return when(new_words > 0, next_state).otherwise(acc)

    return aggregate("hits", make_state(-k, -k, lit(0)), accumulate_hit)[2]
