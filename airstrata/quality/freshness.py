"""Data freshness reports: daily for the whole network, and per station."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    date_add,
    date_sub,
    explode,
    greatest,
    lead,
    sequence,
    when,
)

from airstrata.functions.clock import DAY, HOUR, at, to_day, elapsed
from airstrata.quality.gate import EMPTY, FAIL, MAX_AGE, PASS
from airstrata.silver.cleaning import is_valid


def daily_verdicts(converted: DataFrame, max_age: timedelta = MAX_AGE) -> DataFrame:
    """Compute the freshness gate's verdict as of the end of each load day.

    A day without valid readings is ``EMPTY``, not ``FAIL``. ``published_day`` is the day whose gold
    consumers would see at that point. The unpartitioned windows process at most one row per day.
    """
    day = col("load_day")
    daily_loads = converted.groupBy(to_day("load_ts").alias("load_day")).agg(
        count_distinct(when(is_valid(), col("reading_id"))).alias("valid_count"),
        F.max(when(is_valid(), col("hour_utc"))).alias("newest_hour"),
    )
    window = Window.orderBy(day)
    fill_end = coalesce(date_sub(lead(day).over(window), 1), day)
    valid_count = when(col("calendar_day") == day, col("valid_count")).otherwise(0)
    calendar_days = (
        daily_loads.withColumns(
            {"until": fill_end, "newest_hour": F.max("newest_hour").over(window)}
        )
        .withColumn("calendar_day", explode(sequence(day, "until")))
        .withColumn("valid_count", valid_count)
        .select(col("calendar_day").alias("load_day"), "valid_count", "newest_hour")
    )
    age = elapsed("newest_hour", date_add(day, 1).cast("timestamp_ntz"), HOUR)
    verdict = (
        when(col("valid_count") == 0, EMPTY)
        .when(age > max_age / HOUR, FAIL)
        .otherwise(PASS)
    )
    return calendar_days.withColumns(
        {
            "age_hours": age,
            "verdict": verdict,
            "published_day": F.max(when(verdict == PASS, day)).over(window),
            "alert": verdict == FAIL,
        }
    )


def station_freshness(
    converted: DataFrame,
    snapshots: DataFrame,
    as_of: datetime,
    warn_after: timedelta = MAX_AGE,
    error_after: timedelta = DAY,
) -> DataFrame:
    """Return the age at ``as_of`` of the latest valid reading for every station ever seen."""
    is_available = is_valid() & (greatest("ts_utc", "load_ts") < at(as_of))
    time_cols = [
        when(is_available, col(name)).alias(name) for name in ("hour_utc", "load_ts")
    ]
    reading_times = converted.select("location_id", *time_cols)
    age = col("age_hours")
    status = (
        when(age.isNull(), "never")
        .when(age <= warn_after / HOUR, "pass")
        .when(age <= error_after / HOUR, "warn")
        .otherwise("error")
    )
    return (
        reading_times.unionByName(
            snapshots.select("location_id"), allowMissingColumns=True
        )
        .groupBy("location_id")
        .agg(
            F.max("hour_utc").alias("newest_hour"),
            F.max("load_ts").alias("last_load_ts"),
        )
        .withColumn("age_hours", elapsed("newest_hour", at(as_of), HOUR))
        .withColumn("status", status)
    )
