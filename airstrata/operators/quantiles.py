"""Exact quantiles of groups too large for one task.

Spark's ``percentile`` holds all of a group's distinct values in one executor's memory. These
functions build a distributed cumulative histogram instead and select the required ranks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, when

from airstrata.operators.running import with_running_aggregates


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Return ``value_count`` and the linearly interpolated ``quantiles`` of each group.

    ``quantiles`` maps output column names to probabilities, where 0 gives the minimum and 1 the
    maximum. Null values are ignored.
    """
    histogram = (
        df.where(col(value_col).isNotNull()).groupBy(*group_cols, value_col).count()
    )
    ranked = with_running_aggregates(histogram, group_cols, [value_col], ["count"])
    cum_count = col("running_count")
    total = col("total_count")
    return ranked.groupBy(*group_cols).agg(
        F.max(total).alias("value_count"),
        *(
            histogram_quantile(col(value_col), cum_count, total, quantile).alias(name)
            for name, quantile in quantiles.items()
        ),
    )


def histogram_quantile(
    value: Column, cum_count: Column, total: Column, quantile: float
) -> Column:
    """Build an aggregate expression that interpolates a quantile from a cumulative histogram.

    ``cum_count`` is the number of values, out of ``total``, that are <= ``value``.
    """
    position = quantile * (total - 1)
    lower = F.min(when(cum_count > floor(position), value))
    upper = F.min(when(cum_count > ceil(position), value))
    return lower + (upper - lower) * F.max(position - floor(position))
