"""Corpus table readers and the train/holdout split of the labels."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from airstrata.sources.small_files import repartition_if_small_file

FOLDS = 5


@dataclass(frozen=True)
class Corpus:
    """Reader for a directory with one Parquet file or dataset ``<table>.parquet`` per table."""

    spark: SparkSession
    folder: str

    @property
    def documents(self) -> DataFrame:
        """Text documents: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
        return repartition_if_small_file(
            self._read("documents"), self._path("documents"), "doc_id"
        )

    @property
    def pages(self) -> DataFrame:
        """Raw web pages: ``page_id``, ``url`` and ``html``."""
        return self._read("pages")

    @property
    def embeddings(self) -> DataFrame:
        """Embedding vectors: ``vec_id`` and ``embedding``."""
        return self._read("embeddings")

    @property
    def training_labels(self) -> DataFrame:
        """Labels excluding the holdout set: ``doc_id`` and ``quality`` (1 is high quality)."""
        return (
            self._read("labels")
            .where(~is_held_out("doc_id"))
            .select("doc_id", "quality")
        )

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self._path(table))

    def _path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"


def is_held_out(id_column: str) -> Column:
    """Return whether a document is in the 20% holdout set, whose labels must not be trained on."""
    return crc32(col(id_column).cast("string").cast("binary")) % FOLDS == 0
