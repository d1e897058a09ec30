"""Builders for small test corpora. All texts, hosts and labels are synthetic."""

from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "?!",
    "one",
    "\x00 İstanbul ΟΔΟΣ straße e\u0301 漢字😀\u00a0\u2581\r\n  two  spaces ",
    "x" * 30_000,
    "very long " * 20_000,
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "score n_words n_tokens topic probability kept class_id digest load ids rule host payload "
    "content original hash word quality rank shard line position tokens rate"
).split()


def create_dataframe(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of ``texts`` with sequential IDs from 0 and nulls in the other columns."""
    return create_dataframe(spark, DOCUMENTS, enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def create_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Return ``EDGE_CASE_TEXTS`` plus a duplicate of row 4, a null ID and conflicting columns."""
    rows = [*enumerate(EDGE_CASE_TEXTS), (4, EDGE_CASE_TEXTS[4]), (None, "no id")]
    return with_conflicting_columns(create_dataframe(spark, DOCUMENTS, rows))


def words(random: Random, count: int) -> list[str]:
    syllables = [
        "ba",
        "ne",
        "ti",
        "lor",
        "ku",
        "sem",
        "a",
        "dre",
        "wo",
        "fin",
        "é",
        "ph",
    ]
    return [
        "".join(random.choices(syllables, k=random.randint(1, 4))) for _ in range(count)
    ]


def prose(random: Random, count: int) -> str:
    separators = random.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1], k=count)
    return "".join(
        word + sep for word, sep in zip(words(random, count), separators)
    ).capitalize()


def junk(random: Random, count: int) -> str:
    tokens = words(random, count)
    return random.choice(
        ["$$$ ".join(tokens), "!! ".join(tokens).upper(), " | ".join(tokens)]
    )


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    return {row[key]: row for row in df.collect()}
