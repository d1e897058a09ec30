"""Helpers for broadcast, skewed and null-safe joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, octet_length

from airstrata.storage.scratch import materialize

MAX_BROADCAST_BYTES = 64 * 1024 * 1024
BYTES_PER_FIELD = 16


def broadcast_if_small(df: DataFrame, *string_cols: Column | str) -> DataFrame:
    """Add a broadcast hint if ``df`` is small enough; otherwise leave it to a shuffle join.

    ``string_cols`` are the variable-length columns. Estimating the size executes the plan, so pass
    a materialized DataFrame.
    """
    return broadcast(df) if is_broadcastable(df, *string_cols) else df


def is_broadcastable(df: DataFrame, *string_cols: Column | str) -> bool:
    """Return whether the estimated size of ``df`` is at most ``MAX_BROADCAST_BYTES``."""
    lengths = (coalesce(octet_length(column), lit(0)) for column in string_cols)
    row_bytes = sum(lengths, lit(BYTES_PER_FIELD * len(df.columns)).cast("bigint"))
    total_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    return total_bytes <= MAX_BROADCAST_BYTES


def materialize_lookup(
    df: DataFrame, label: str, *string_cols: Column | str
) -> DataFrame:
    """Materialize ``df`` for reuse in later joins, with a broadcast hint if it is small."""
    return broadcast_if_small(materialize(df, label), *string_cols)


def aggregate_for_skew_join(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Aggregate by ``key`` for a join back to a DataFrame that may be skewed on that key.

    Adaptive query execution (AQE) splits a hot key only if both sides are shuffled for the join
    itself. Emitting the key as an aggregate hides from the planner that the result is already
    partitioned by it, which forces that shuffle.
    """
    grouped = df.groupBy(col(key).alias("_key"))
    return grouped.agg(F.max(key).alias(key), *aggregates).drop("_key")


def join_null_safe(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``key`` using null-safe equality, keeping the left side's key columns."""
    aliases = {name: f"_right_{name}" for name in key}
    conditions = [col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )
