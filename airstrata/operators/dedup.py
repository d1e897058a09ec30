"""Deduplication operators that return one row per key.

These use aggregations rather than ranking windows, so no task holds all rows of a key at once.
Unless the input is repartitioned by day, map-side partial aggregation means that a hot key
shuffles only one row per task.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import first, lit, struct

from airstrata.operators.day_ranges import RANGE, repartition_by_day_range


def keep_max_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str], carry: Sequence[str] = ()
) -> DataFrame:
    """Return the row with the greatest ``order`` values per ``key``, with its ``carry`` columns.

    Rows are sorted by the key, which is fastest if its highest-cardinality column comes first.
    """
    max_struct = F.max(struct(*order, *carry)).alias("_greatest")
    return df.groupBy(*key).agg(max_struct).select(*key, "_greatest.*")


def deduplicate(df: DataFrame, id_col: str, *select_cols: str) -> DataFrame:
    """Return one row per ``id_col``, assuming that rows with the same ID are exact duplicates.

    Only ``id_col`` and ``select_cols`` are kept, so no other column is read or shuffled.
    """
    return df.select(id_col, *select_cols).distinct()


def deduplicate_and_sum(
    df: DataFrame, id_cols: Sequence[str], *sum_cols: str
) -> DataFrame:
    """Remove duplicates like ``deduplicate``, but keep all columns and sum ``sum_cols``.

    The result is partitioned by ``id_cols`` alone, so a join on them needs no further shuffle.
    """
    payload = first(struct(*df.drop(*id_cols, *sum_cols).columns)).alias("_content")
    totals = [F.sum(name).alias(name) for name in sum_cols]
    return (
        df.groupBy(*id_cols)
        .agg(payload, *totals)
        .select(*id_cols, "_content.*", *sum_cols)
    )


def deduplicate_new_rows(
    df: DataFrame,
    existing_df: DataFrame,
    id_cols: Sequence[str],
    ts_col: str,
    *sum_cols: str,
    sizes: Mapping[date, int] | None = None,
) -> DataFrame:
    """Apply ``deduplicate_and_sum`` to the rows whose ``id_cols`` are not in ``existing_df``.

    Duplicates share the same ``ts_col``, so a single shuffle by day both deduplicates and excludes
    existing rows, and leaves the result ready for a time-partitioned write. ``sizes`` is passed to
    ``repartition_by_day_range`` and covers ``df`` and ``existing_df`` combined.
    """
    existing_keys = existing_df.select(*id_cols, ts_col, lit(1).alias("_known"))
    combined = df.unionByName(existing_keys, allowMissingColumns=True)
    partitioned = repartition_by_day_range(combined, ts_col, id_cols, sizes)
    deduplicated = deduplicate_and_sum(
        partitioned, [*id_cols, RANGE], *sum_cols, "_known"
    )
    return deduplicated.where("_known IS NULL").select(*df.columns)
