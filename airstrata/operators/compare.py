"""Checksum-based DataFrame comparison, used to verify reruns and partial runs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, shiftright, xxhash64


def checksum(df: DataFrame) -> tuple:
    """Compute an order-independent checksum from the row count and summed 64-bit row hashes."""
    return tuple(df.agg(*map(F.sum, _checksum_terms(df))).first())


def checksums_match(left: DataFrame, right: DataFrame) -> bool:
    """Check whether both sides have the same ``checksum``, avoiding an ``exceptAll`` shuffle."""
    signed = left.withColumn("_sign", lit(1)).unionByName(
        right.withColumn("_sign", lit(-1))
    )
    return not any(
        signed.agg(
            *(F.sum(col("_sign") * term) for term in _checksum_terms(left))
        ).first()
    )


def find_matching_groups(
    left: DataFrame, right: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the values of ``key`` whose rows have the same ``checksum`` on both sides."""
    signed = left.withColumn("_sign", lit(1)).unionByName(
        right.withColumn("_sign", lit(-1))
    )
    diffs = (F.abs(F.sum(col("_sign") * term)) for term in _checksum_terms(left))
    return (
        signed.groupBy(*key)
        .agg(greatest(*diffs).alias("_gap"))
        .where("_gap = 0")
        .select(*key)
    )


def _checksum_terms(df: DataFrame) -> list[Column]:
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(
        *df.columns, *(col(col_name).isNull() for col_name in df.columns)
    )
    # Split the hash into 16-bit chunks so the sums do not overflow on large inputs.
    chunks = [
        shiftright(row_hash, shift).bitwiseAND(0xFFFF) for shift in range(0, 64, 16)
    ]
    return [lit(1), *chunks]
