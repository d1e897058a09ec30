"""Hourly, daily and monthly aggregates per station and pollutant."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, count_if, when

from airstrata.functions.clock import month_of, with_hour
from airstrata.operators.dedup import keep_max_per_key
from airstrata.schemas import BIGINT, DATE, DOUBLE, STRING, columns
from airstrata.silver.cleaning import SERIES, SILVER_KEY
from airstrata.storage.tables import TableSpec

STATION_DAY_KEY = [*SERIES, "day_utc"]
STATION_MONTHS = TableSpec(
    "gold_station_months",
    columns(
        location_id=BIGINT,
        pollutant=STRING,
        month_start=DATE,
        hour_count=BIGINT,
        mean_value=DOUBLE,
        min_value=DOUBLE,
        max_value=DOUBLE,
        valid_days=BIGINT,
        max_daily_mean=DOUBLE,
    ),
)

# A daily mean needs at least 75% coverage to be representative.
MIN_HOURS_PER_DAY = 18


def value_summary() -> list[Column]:
    """Return aggregate expressions for ``mean_value``, ``min_value`` and ``max_value``."""
    return [
        avg("value").alias("mean_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    ]


def hourly_mean() -> list[Column]:
    """Return aggregate expressions for ``hour_count`` and ``mean_value`` over silver rows."""
    return [count("*").alias("hour_count"), avg("value").alias("mean_value")]


def pooled_mean() -> list[Column]:
    """Return expressions that merge partial ``hourly_mean`` aggregates, weighted by hour count."""
    total_hours = F.sum("hour_count")
    mean = F.sum(col("mean_value") * col("hour_count")) / total_hours
    return [total_hours.alias("hour_count"), mean.alias("mean_value")]


def mean_aggregates_for(df: DataFrame) -> list[Column]:
    """Return ``hourly_mean`` for silver rows or ``pooled_mean`` for pre-aggregated rows."""
    return pooled_mean() if "hour_count" in df.columns else hourly_mean()


def station_hours(valid_readings: DataFrame) -> DataFrame:
    """Compute hourly aggregates over all of a station's sensors and sub-hourly readings.

    Unlike silver, which keeps one reading per hour, this only deduplicates readings that share a
    series, sensor and timestamp, keeping the latest version.
    """
    dedup_key = ["ts_utc", "sensor_id", *SERIES]
    deduplicated = keep_max_per_key(
        valid_readings, dedup_key, ["load_ts", "reading_id"], ["value"]
    )
    return (
        with_hour(deduplicated, "ts_utc")
        .groupBy(*SILVER_KEY)
        .agg(
            count("*").alias("reading_count"),
            count_distinct("sensor_id").alias("sensor_count"),
            *value_summary(),
        )
    )


def station_days(silver: DataFrame, min_hours: int = MIN_HOURS_PER_DAY) -> DataFrame:
    """Compute daily aggregates; ``is_valid_day`` flags days with at least ``min_hours`` of data."""
    daily = silver.groupBy(*STATION_DAY_KEY).agg(
        count("*").alias("hour_count"), *value_summary()
    )
    return daily.withColumn("is_valid_day", col("hour_count") >= min_hours)


def station_months(daily: DataFrame) -> DataFrame:
    """Roll up the output of ``station_days`` to monthly aggregates."""
    return daily.groupBy(*SERIES, month_of("day_utc").alias("month_start")).agg(
        *pooled_mean(),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        count_if("is_valid_day").alias("valid_days"),
        F.max(when(col("is_valid_day"), col("mean_value"))).alias("max_daily_mean"),
    )
