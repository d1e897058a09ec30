"""Gaps-and-islands operators for grouping rows that are consecutive in time."""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, row_number

from airstrata.functions.clock import EPOCH, at, elapsed


def aggregate_streaks(
    df: DataFrame, key: Sequence[str], time_index: Column, *aggregates: Column
) -> DataFrame:
    """Aggregate each maximal streak of consecutive ``time_index`` values per key.

    ``time_index`` is an hour or day number that is unique within a key, so the rows sorted per key
    are bounded by the time range, even for a hot key.
    """
    streak_id = time_index - row_number().over(
        Window.partitionBy(*key).orderBy(time_index)
    )
    grouped = df.withColumn("_streak", streak_id).groupBy(*key, "_streak")
    return grouped.agg(*aggregates).drop("_streak")


def merge_spans(
    spans: DataFrame,
    key: Sequence[str],
    max_gap: timedelta,
    measures: Mapping[str, Callable[[str], Column]] | None = None,
) -> DataFrame:
    """Merge each key's ``[first_ts, last_ts]`` spans that are at most ``max_gap`` apart.

    An event is a zero-length span. Results can be merged again with further spans, in any order.
    ``measures`` maps each column to its aggregate function, such as ``F.sum``.

    Spans that start in the same time bucket of length ``max_gap`` always merge, so they are
    pre-aggregated before the shuffle. A burst of events on one key leaves only one row per bucket
    to sort.
    """
    aggregates = [
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        *(agg_fn(name).alias(name) for name, agg_fn in (measures or {}).items()),
    ]
    time_bucket = elapsed(at(EPOCH), "first_ts", max_gap).alias("_slice")
    window = Window.partitionBy(*key).orderBy("_slice")
    prev_max_ts = F.max("last_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.groupBy(*key, time_bucket)
        .agg(*aggregates)
        .withColumn("_breaks", col("first_ts") > prev_max_ts + max_gap)
        .withColumn("_span", count_if("_breaks").over(window))
        .groupBy(*key, "_span")
        .agg(*aggregates)
        .drop("_span")
    )
