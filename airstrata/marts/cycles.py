"""Seasonal and daily pollution cycles in local time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, row_number, try_divide, when

from airstrata.functions.clock import (
    HOURS_PER_DAY,
    LOCAL_ZONE,
    is_weekend,
    local_hour,
    month_of,
    season,
)
from airstrata.functions.numeric import comparable
from airstrata.marts.aggregates import hourly_mean, mean_aggregates_for, pooled_mean
from airstrata.schemas import BIGINT, BOOLEAN, DOUBLE, INT, STRING, TIMESTAMP, columns
from airstrata.silver.cleaning import SERIES
from airstrata.stations.listings import UNKNOWN_PLACE, with_station
from airstrata.storage.tables import TableSpec

SEASONALITY = TableSpec(
    "gold_seasonality",
    columns(
        region=STRING,
        pollutant=STRING,
        winter_hours=BIGINT,
        summer_hours=BIGINT,
        winter_mean=DOUBLE,
        summer_mean=DOUBLE,
        winter_ratio=DOUBLE,
    ),
)
DAILY_CYCLE = TableSpec(
    "gold_daily_cycle",
    columns(
        pollutant=STRING,
        day_type=STRING,
        local_hour=INT,
        hour_count=BIGINT,
        mean_value=DOUBLE,
        is_peak=BOOLEAN,
    ),
)
CYCLE_CELLS = TableSpec(
    "partial_cycle_cells",
    columns(
        location_id=BIGINT,
        pollutant=STRING,
        hour_utc=TIMESTAMP,
        hour_count=BIGINT,
        mean_value=DOUBLE,
    ),
    monthly_by="hour_utc",
)


def cycle_cells(silver: DataFrame, time_zone: str = LOCAL_ZONE) -> DataFrame:
    """Pre-aggregate ``silver`` to about 48 rows per series and month that yield the same cycles.

    The hours in a cell share a local season, day type and hour of day, so the earliest timestamp
    represents them all. In a large network each task reads only a few days and sees most cells just
    once, so map-side aggregation helps little. A day's cells are therefore pivoted into columns and
    shuffled as one row instead of 24.
    """
    agg_exprs, cell_exprs = [], []
    for hour in range(HOURS_PER_DAY):
        first, count, total = (
            f"_{name}_{hour}" for name in ("first", "count", "total")
        )
        agg_exprs += [
            f"min(IF(_local_hour = {hour}, hour_utc, NULL)) AS {first}",
            f"count_if(_local_hour = {hour}) AS {count}",
            f"sum(IF(_local_hour = {hour}, value, NULL)) AS {total}",
        ]
        cell_exprs.append(
            f"struct({first} AS hour_utc, {count} AS hour_count, {total} AS total)"
        )
    calendar_keys = (
        key_func("hour_utc", time_zone) for key_func in (season, is_weekend)
    )
    return (
        silver.withColumn("_local_hour", local_hour("hour_utc", time_zone))
        .groupBy(*SERIES, month_of("hour_utc"), *calendar_keys)
        .agg(*map(expr, agg_exprs))
        .select(*SERIES, inline(array(*map(expr, cell_exprs))))
        .where("hour_count > 0")
        .selectExpr(
            *SERIES, "hour_utc", "hour_count", "total / hour_count AS mean_value"
        )
    )


def compare_winter_summer(
    silver: DataFrame, snapshots: DataFrame, time_zone: str = LOCAL_ZONE
) -> DataFrame:
    """Compute winter and summer means and their ratio per region and pollutant.

    The ratio is typically above 1 for pollutants from heating and below 1 for ozone.
    """
    seasons = ["winter", "summer"]
    series = (
        silver.withColumn("season", season("hour_utc", time_zone))
        .where(col("season").isin(seasons))
        .groupBy(*SERIES, "season")
        .agg(*mean_aggregates_for(silver))
        .withColumns(
            {"hours": col("hour_count"), "total": expr("hour_count * mean_value")}
        )
    )

    def seasonal_sum(name: str, measure: str) -> Column:
        return F.sum(when(col("season") == name, col(measure)).otherwise(0))

    def seasonal_mean(name: str) -> Column:
        return try_divide(seasonal_sum(name, "total"), seasonal_sum(name, "hours"))

    return (
        with_station(series, snapshots, "region")
        .fillna({"region": UNKNOWN_PLACE})
        .groupBy("region", "pollutant")
        .agg(
            *(seasonal_sum(name, "hours").alias(f"{name}_hours") for name in seasons),
            *(seasonal_mean(name).alias(f"{name}_mean") for name in seasons),
        )
        .withColumn("winter_ratio", try_divide("winter_mean", "summer_mean"))
    )


def daily_cycle(silver: DataFrame, time_zone: str = LOCAL_ZONE) -> DataFrame:
    """Compute network-wide means by local hour for weekdays and weekends, flagging peak hours."""
    day_type = when(is_weekend("hour_utc", time_zone), "weekend").otherwise("weekday")
    # Aggregate across stations first, so the time zone is converted once per hour, not per row.
    cycle = (
        silver.groupBy("pollutant", "hour_utc")
        .agg(*mean_aggregates_for(silver))
        .withColumns(
            {"day_type": day_type, "local_hour": local_hour("hour_utc", time_zone)}
        )
        .groupBy("pollutant", "day_type", "local_hour")
        .agg(*pooled_mean())
    )
    window = Window.partitionBy("pollutant", "day_type")
    rank = row_number().over(
        window.orderBy(comparable("mean_value").desc(), "local_hour")
    )
    return cycle.withColumn("is_peak", rank == 1)
