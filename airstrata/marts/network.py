"""Active station and sensor counts: exact per day and approximate over longer periods."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lag,
    lead,
    lit,
    struct,
    substring,
    xxhash64,
)
from pyspark.sql.types import BinaryType

from airstrata.schemas import DATE, STRING, columns
from airstrata.silver.cleaning import SERIES
from airstrata.storage.scratch import materialize
from airstrata.storage.tables import TableSpec

# 2^14 registers give a standard error of 0.8% in at most 16 kB.
SKETCH_LOG2_REGISTERS = 14

_SKETCHES = ("station_count", "sensor_count", "station_hours")
DAILY_SKETCHES = TableSpec(
    "gold_network_sketches",
    columns(pollutant=STRING, day_utc=DATE, **dict.fromkeys(_SKETCHES, BinaryType())),
)


def daily_counts(valid_readings: DataFrame, trailing_days: int = 30) -> DataFrame:
    """Compute exact daily counts of stations, sensors, new stations and recently active stations.

    The rolling distinct count is a running sum of deltas, which avoids collecting sets of stations.
    A station emits +1 when it enters the trailing window and -1 when it leaves, ``trailing_days``
    after it was last seen.
    """
    day = col("day_utc")
    pollutant_day_key = ["pollutant", "day_utc"]
    sensor_days = materialize(
        valid_readings.select(*SERIES, "sensor_id", "day_utc").distinct(), "deliveries"
    )
    sensor_counts = sensor_days.groupBy(*pollutant_day_key).agg(
        count_distinct("sensor_id").alias("sensor_count")
    )

    series_window = Window.partitionBy(*SERIES).orderBy(day)
    station_days = (
        sensor_days.drop("sensor_id")
        .distinct()
        .withColumn("since_previous", datediff(day, lag(day).over(series_window)))
        .withColumn("until_next", datediff(lead(day).over(series_window), day))
    )

    def is_activity_boundary(gap_col: str) -> Column:
        return col(gap_col).isNull() | (col(gap_col) > trailing_days)

    def build_event(date: Column, has_data: bool, delta: Column) -> Column:
        is_new = lit(has_data) & col("since_previous").isNull()
        fields = {
            "day_utc": date,
            "delivers": lit(has_data),
            "is_new": is_new,
            "change": delta,
        }
        return struct(*(field.alias(name) for name, field in fields.items()))

    events = array(
        build_event(day, True, is_activity_boundary("since_previous").cast("int")),
        build_event(
            date_add(day, trailing_days),
            False,
            -is_activity_boundary("until_next").cast("int"),
        ),
    )
    trailing_count = F.sum("change").over(Window.partitionBy("pollutant").orderBy(day))
    station_counts = (
        station_days.select("pollutant", inline(events))
        .groupBy(*pollutant_day_key)
        .agg(
            count_if("delivers").alias("station_count"),
            count_if("is_new").alias("new_station_count"),
            F.sum("change").alias("change"),
        )
        .withColumn("recent", trailing_count)
    )
    return station_counts.join(sensor_counts, pollutant_day_key).select(
        *pollutant_day_key,
        "station_count",
        "sensor_count",
        "new_station_count",
        col("recent").alias(f"stations_{trailing_days}d"),
    )


def daily_sketches(valid_readings: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of stations, sensors and station hours per pollutant and day."""
    id_cols = (
        col("location_id"),
        col("sensor_id"),
        xxhash64("location_id", "hour_utc"),
    )
    return valid_readings.groupBy("pollutant", "day_utc").agg(
        *(
            hll_sketch_agg(value, SKETCH_LOG2_REGISTERS).alias(name)
            for name, value in zip(_SKETCHES, id_cols, strict=True)
        )
    )


def approx_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts for each month and for ``all`` time by merging daily sketches."""
    month = substring(col("day_utc").cast("string"), 1, len("yyyy-MM"))
    return (
        sketches.withColumn("period", explode(array(month, lit("all"))))
        .groupBy("pollutant", "period")
        .agg(
            count("*").alias("day_count"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in _SKETCHES
            ),
        )
    )
