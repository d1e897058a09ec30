"""Completeness metrics and gap detection for hourly series."""

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    datediff,
    explode,
    lead,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from airstrata.functions.clock import (
    HOUR,
    at,
    distinct_hours_of_day,
    elapsed,
    explode_month_chunks,
    month_of,
    within,
)
from airstrata.operators.dedup import keep_max_per_key
from airstrata.schemas import BIGINT, DATE, DOUBLE, STRING, columns
from airstrata.silver.cleaning import READINGS, SERIES, SILVER_KEY, is_valid
from airstrata.storage.tables import TableSpec

COMPLETENESS = TableSpec(
    "gold_completeness",
    columns(
        location_id=BIGINT,
        pollutant=STRING,
        month_start=DATE,
        expected_hours=BIGINT,
        observed_hours=BIGINT,
        completeness=DOUBLE,
    ),
)


def observed_days(valid_readings: DataFrame) -> DataFrame:
    """Count the distinct hours with a valid reading per series and day, as ``hour_count``."""
    hour_count = distinct_hours_of_day("hour_utc")
    return valid_readings.groupBy(*SERIES, "day_utc").agg(
        hour_count.alias("hour_count")
    )


def monthly_completeness(daily: DataFrame, start: date, end: date) -> DataFrame:
    """Compare observed and expected hours per series and month in ``[start, end)``.

    Empty months are included. ``daily`` is daily gold or the output of ``observed_days``.
    """
    # Group out-of-range days under a null month so that their series still appears in the output.
    month = when(
        (col("day_utc") >= start) & (col("day_utc") < end), month_of("day_utc")
    )
    monthly = daily.groupBy(*SERIES, month.alias("month")).agg(
        F.sum("hour_count").alias("hours")
    )
    entry = when(col("month").isNotNull(), struct("month", "hours"))
    expected = 24 * datediff("chunk_end", "chunk_start").cast("bigint")
    observed = zeroifnull(try_element_at("by_month", month_of("chunk_start")))
    return (
        monthly.groupBy(*SERIES)
        .agg(map_from_entries(collect_list(entry)).alias("by_month"))
        .select("*", explode_month_chunks(start, end))
        .select(
            *SERIES,
            month_of("chunk_start").alias("month_start"),
            expected.alias("expected_hours"),
            observed.alias("observed_hours"),
            (observed / expected).alias("completeness"),
        )
    )


def hour_grid(converted: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Label each series and hour in ``[start, end)`` as ``observed``, ``rejected`` or ``missing``.

    A rejected hour has only invalid readings. Missing values are not imputed.
    """
    series = converted.where(is_valid()).select(*SERIES).distinct()
    hours = sequence(at(start), at(end - HOUR), lit(HOUR))
    in_window = converted.where(
        col("pollutant").isNotNull() & within("ts_utc", start, end)
    )
    deduplicated = keep_max_per_key(
        in_window.withColumn("is_valid", is_valid()),
        key=["hour_utc", *SERIES],
        order=["is_valid", *READINGS.precedence],
        carry=["value"],
    )
    has_value = col("is_valid")
    status = (
        when(has_value, "observed").when(~has_value, "rejected").otherwise("missing")
    )
    return (
        series.withColumn("hour_utc", explode(hours))
        .join(deduplicated, SILVER_KEY, "left")
        .withColumn("value", when(has_value, col("value")))
        .select(*SILVER_KEY, "value", status.alias("hour_status"))
    )


def find_gaps(silver: DataFrame) -> DataFrame:
    """Return the gaps between consecutive rows of each series, with the values before and after."""
    series_window = Window.partitionBy(*SERIES).orderBy("hour_utc")
    return (
        silver.withColumns(
            {
                "gap_start": col("hour_utc") + HOUR,
                "gap_end": lead("hour_utc").over(series_window),
                "value_after": lead("value").over(series_window),
            }
        )
        .where(col("gap_end") > col("gap_start"))
        .select(
            *SERIES,
            "gap_start",
            "gap_end",
            elapsed("gap_start", "gap_end", HOUR).alias("missing_hours"),
            col("value").alias("value_before"),
            "value_after",
        )
    )
