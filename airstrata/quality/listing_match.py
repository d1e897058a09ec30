"""Reconcile readings with the station list to find orphan readings and inactive stations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_distinct, lit, when, zeroifnull

from airstrata.functions.clock import to_day, distinct_hours_of_day


def find_orphans(readings: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return station days with readings whose station is unknown or not in that day's snapshot.

    Known stations are not flagged on days that have no snapshot.
    """
    station_days = (
        readings.where(col("ts_utc").isNotNull())
        .groupBy("location_id", to_day("ts_utc").alias("day_utc"))
        .agg(
            count_distinct("reading_id").alias("reading_count"),
            F.min("ts_utc").alias("first_ts"),
            F.max("ts_utc").alias("last_ts"),
        )
    )
    listings = snapshots.select("location_id", col("snapshot_day").alias("day_utc"))
    flagged = station_days
    for flag, join_key in {
        "is_known": ["location_id"],
        "is_listed": ["location_id", "day_utc"],
        "has_snapshot": ["day_utc"],
    }.items():
        flagged = flagged.join(
            listings.select(*join_key, lit(True).alias(flag)).distinct(),
            join_key,
            "left",
        )
    reason = when(col("is_known").isNull(), "unknown_station").when(
        col("has_snapshot") & col("is_listed").isNull(), "not_listed_that_day"
    )
    return flagged.select(
        "location_id",
        "day_utc",
        reason.alias("reason"),
        "reading_count",
        "first_ts",
        "last_ts",
    ).where(col("reason").isNotNull())


def listed_station_activity(
    valid_readings: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Return the observed hour count and last active day for each listed station and day."""
    station_day_key = ["location_id", "snapshot_day"]
    observations = valid_readings.select(
        "location_id", col("day_utc").alias("snapshot_day"), "hour_utc"
    )
    listings = snapshots.select(*station_day_key, lit(True).alias("is_listed"))
    station_days = (
        observations.unionByName(listings, allowMissingColumns=True)
        .groupBy(*station_day_key)
        .agg(
            zeroifnull(distinct_hours_of_day("hour_utc")).alias("hour_count"),
            bool_or("is_listed").alias("is_listed"),
        )
    )
    is_active = col("hour_count") > 0
    window = Window.partitionBy("location_id").orderBy("snapshot_day")
    return (
        station_days.withColumn(
            "activity", when(is_active, "active").otherwise("missing")
        )
        .withColumn(
            "last_active_day", F.max(when(is_active, col("snapshot_day"))).over(window)
        )
        .where("is_listed")
        .select(
            "snapshot_day", "location_id", "hour_count", "activity", "last_active_day"
        )
    )
