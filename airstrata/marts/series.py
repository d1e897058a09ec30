"""Window calculations over the time series of each station and pollutant."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, row_number, when

from airstrata.functions.clock import hour_number
from airstrata.silver.cleaning import SERIES


def prepare_series_window(silver: DataFrame) -> tuple[DataFrame, WindowSpec]:
    """Return silver with ``hour_no`` and a window whose range frames count hours, gaps included."""
    indexed = silver.withColumn("hour_no", hour_number("hour_utc"))
    return indexed, Window.partitionBy(*SERIES).orderBy("hour_no")


def trailing_means(silver: DataFrame, window_sizes: Sequence[int]) -> DataFrame:
    """Add ``count_<n>h`` and ``mean_<n>h`` over the last ``n`` clock hours for each window size."""
    indexed, window = prepare_series_window(silver)
    metrics = {}
    for hours in window_sizes:
        frame = window.rangeBetween(1 - hours, 0)
        metrics[f"count_{hours}h"] = count("*").over(frame)
        metrics[f"mean_{hours}h"] = avg("value").over(frame)
    return indexed.withColumns(metrics).drop("hour_no")


def latest_with_previous(silver: DataFrame) -> DataFrame:
    """Return the latest row of each series, with the previous row's hour and value."""
    recency_rank = row_number().over(
        Window.partitionBy(*SERIES).orderBy(desc("hour_utc"))
    )

    def get_nth_latest(n: int, col_name: str) -> Column:
        return F.max(when(col("age") == n, col(col_name)))

    latest_cols = ("hour_utc", "value", "reading_id", "load_ts")
    return (
        silver.withColumn("age", recency_rank)
        .where(col("age") <= 2)
        .groupBy(*SERIES)
        .agg(
            *(get_nth_latest(1, col_name).alias(col_name) for col_name in latest_cols),
            get_nth_latest(2, "hour_utc").alias("previous_hour"),
            get_nth_latest(2, "value").alias("previous_value"),
        )
    )
