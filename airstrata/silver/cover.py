"""Station-hour coverage, represented as one bitmask of covered hours per station and day.

Each station and day has a single row even when tickets overlap, so joining readings to the
coverage never causes fan-out.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    explode,
    getbit,
    greatest,
    hour,
    least,
    lit,
    sequence,
    zeroifnull,
)

from airstrata.functions.clock import HOUR, HOURS_PER_DAY, MICROSECOND, to_day, elapsed


def build_ticket_coverage(
    tickets: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Build per-station masks of the hours that start in a ticket window, within a date range."""
    start = greatest(to_day("window_start"), lit(first_day))
    end = least(to_day(col("window_end") - MICROSECOND), lit(last_day))

    def mask_before(ts_col: str) -> Column:
        """Return the bitmask of the day's hours that start before ``ts_col``."""
        hours = -elapsed(ts_col, col("covered_day").cast("timestamp_ntz"), HOUR)
        return _bit_mask(least(greatest(hours, lit(0)), lit(HOURS_PER_DAY))) - 1

    return (
        tickets.where((col("window_start") < col("window_end")) & (start <= end))
        .withColumn("covered_day", explode(sequence(start, end)))
        .groupBy("location_id", "covered_day")
        .agg(
            bit_or(mask_before("window_end") - mask_before("window_start")).alias(
                "hour_mask"
            )
        )
    )


def covered_days(coverage: DataFrame) -> list[date]:
    """Return the days present in ``coverage``, in ascending order."""
    return sorted(day for (day,) in coverage.select("covered_day").distinct().collect())


def with_reprocessed_flag(readings: DataFrame, coverage: DataFrame) -> DataFrame:
    """Add ``reprocessed``: whether the reading's station and hour are covered."""
    is_covered = getbit(zeroifnull("hour_mask"), hour("ts_utc")).eqNullSafe(1)
    with_day = readings.withColumn("covered_day", to_day("ts_utc"))
    joined = with_day.join(coverage, ["location_id", "covered_day"], "left")
    return joined.select(*readings.columns, is_covered.alias("reprocessed"))


def filter_covered(readings: DataFrame, coverage: DataFrame) -> DataFrame:
    """Return the readings whose station and hour are covered."""
    return (
        with_reprocessed_flag(readings, coverage)
        .where("reprocessed")
        .drop("reprocessed")
    )


def outside(readings: DataFrame, coverage: DataFrame) -> DataFrame:
    """Return the readings whose station and hour are not covered."""
    return (
        with_reprocessed_flag(readings, coverage)
        .where("NOT reprocessed")
        .drop("reprocessed")
    )


def _bit_mask(position: Column) -> Column:
    return call_function("shiftleft", lit(1), position.cast("int"))
