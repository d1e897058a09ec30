"""Running aggregates over groups too large for one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, spark_partition_id

from airstrata.operators.joins import join_null_safe
from airstrata.storage.scratch import materialize


def with_running_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    measures: Sequence[str],
    agg_fn: Callable[[str], Column] = F.sum,
) -> DataFrame:
    """Add ``running_<m>`` and ``total_<m>`` for each measure ``m``, using ``F.sum`` or ``F.max``.

    The running value covers the group's rows up to the current one in ``order``, including ties;
    the total covers the whole group. A plain window would sort each group in a single task.
    Instead, rows are range-partitioned about evenly, each partition is aggregated locally, and the
    preceding partitions' aggregates are joined from a summary with one row per partition and group.
    """
    merge_fn = {F.sum: _add_null_safe, F.max: greatest}[agg_fn]
    # Range boundaries are sampled, so materialize to give both branches the same partition IDs.
    ranged = df.repartitionByRange(*group_cols, *order).withColumn(
        "_range", spark_partition_id()
    )
    ranged = materialize(ranged, "ranges")

    range_key = [*group_cols, "_range"]
    range_window = Window.partitionBy(*group_cols).orderBy("_range")
    preceding_frame = range_window.rowsBetween(Window.unboundedPreceding, -1)
    full_frame = range_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    range_summary = (
        ranged.groupBy(*range_key)
        .agg(*(agg_fn(name).alias(name) for name in measures))
        .select(
            *range_key,
            *(
                agg_fn(name).over(preceding_frame).alias(f"_earlier_{name}")
                for name in measures
            ),
            *(
                agg_fn(name).over(full_frame).alias(f"total_{name}")
                for name in measures
            ),
        )
    )

    window = Window.partitionBy(*range_key).orderBy(*order)
    local = ranged.withColumns(
        {f"_local_{name}": agg_fn(name).over(window) for name in measures}
    )
    return join_null_safe(local, range_summary, range_key).select(
        *df.columns,
        *(
            merge_fn(f"_earlier_{name}", f"_local_{name}").alias(f"running_{name}")
            for name in measures
        ),
        *(f"total_{name}" for name in measures),
    )


def with_position(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Add ``group_size`` and a zero-based ``position`` per group. ``order`` must have no ties."""
    counted = with_running_aggregates(
        df.withColumn("row", lit(1)), group_cols, order, ["row"]
    )
    return counted.select(
        *df.columns,
        (col("running_row") - 1).alias("position"),
        col("total_row").alias("group_size"),
    )


def _add_null_safe(left: str, right: str) -> Column:
    """Add two partial sums, either of which may be null."""
    return coalesce(col(left) + col(right), left, right)
