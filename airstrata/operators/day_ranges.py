"""Range partitioning by day, so that an aggregation and a write can share one shuffle.

Hash partitioning on the full key spreads each day's rows across all tasks, which hurts compression
and requires a second shuffle to write by day. Partitioning by day range preserves data locality.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, pmod, xxhash64, zeroifnull

from airstrata.functions.clock import EPOCH, to_day, with_period_start
from airstrata.schemas import BIGINT, DATE, columns, from_values

RANGE = "_range"
MIN_RANGE_ROWS = 50_000
# A task can sort or group this many rows in memory, so larger inputs add tasks instead of spilling.
MAX_RANGE_ROWS = 400_000

_PLACES = columns(_day=DATE, _first=BIGINT, _width=BIGINT)


def collect_day_stats(
    df: DataFrame, ts_col: str
) -> tuple[Counter, tuple[datetime, datetime]]:
    """Collect the row count per day and the overall min and max of ``ts_col`` in a single pass."""
    daily_stats = (
        with_period_start(df, ts_col, "1 day", "_day")
        .groupBy("_day")
        .agg(count("*"), F.min(ts_col), F.max(ts_col))
        .collect()
    )
    timestamps = [ts for _, _, *bounds in daily_stats for ts in bounds if ts]
    sizes = Counter(
        {
            day_start and day_start.date(): row_count
            for day_start, row_count, *_ in daily_stats
        }
    )
    return sizes, (min(timestamps, default=EPOCH), max(timestamps, default=EPOCH))


def repartition_by_day_range(
    df: DataFrame,
    ts_col: str,
    key: Sequence[Column | str],
    sizes: Mapping[date, int] | None = None,
) -> DataFrame:
    """Repartition ``df`` by a new ``RANGE`` column. Grouping by it needs no further shuffle.

    Rows with the same ``key`` and day of ``ts_col`` share a range. A day that is too large for
    one range is split by ``key``. Pass the row count per day as ``sizes`` if it is known; an
    upper bound is sufficient. Column order is not preserved.
    """
    spark = df.sparkSession
    if sizes is None:
        sizes = dict(df.groupBy(to_day(ts_col)).count().collect())
    total_rows = sum(sizes.values())
    rows_per_core = total_rows // spark.sparkContext.defaultParallelism + 1
    rows_per_range = min(max(rows_per_core, MIN_RANGE_ROWS), MAX_RANGE_ROWS)
    if total_rows <= rows_per_range:
        return df.repartition(1).withColumn(RANGE, lit(0))

    days = sorted(sizes, key=lambda day: day or date.min)
    offsets = accumulate((sizes[day] for day in days[:-1]), initial=0)
    widths = (sizes[day] if sizes[day] > rows_per_range else 1 for day in days)
    day_offsets = from_values(spark, _PLACES, zip(days, offsets, widths, strict=True))
    position = col("_first") + pmod(xxhash64(*key), col("_width"))
    range_id = zeroifnull((position / rows_per_range).cast("int")).alias(RANGE)
    # Rows compress best with doubles grouped first and strings last, next to their byte data.
    double_cols = [name for name, dtype in df.dtypes if dtype == "double"]
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    return (
        df.join(broadcast(day_offsets), to_day(ts_col).eqNullSafe(col("_day")), "left")
        .select(
            *double_cols,
            *df.drop(*double_cols, *string_cols).columns,
            range_id,
            *string_cols,
        )
        .repartitionById((total_rows - 1) // rows_per_range + 1, RANGE)
    )
