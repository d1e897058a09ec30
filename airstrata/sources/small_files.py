"""Repartitioning of small single-file tables so that expensive transformations use all cores."""

from pyspark.sql import DataFrame

from airstrata.storage import files

MAX_SPREAD_BYTES = 64 * 1024 * 1024


def repartition_if_small_file(df: DataFrame, path: str, key: str) -> DataFrame:
    """Repartition ``df`` by ``key`` across all cores if its source ``path`` is a single small file.

    Each Parquet row group is read by one task, and a small file has few row groups. Directories
    and larger files already provide enough parallelism, so they are not shuffled.
    """
    spark = df.sparkSession
    if not files.is_small_file(spark, path, MAX_SPREAD_BYTES):
        return df
    return df.repartition(spark.sparkContext.defaultParallelism, key)
