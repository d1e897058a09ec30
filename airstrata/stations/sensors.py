"""Sensor inventory and change detection from station snapshots."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_size,
    col,
    count,
    inline,
    lag,
    max_by,
)

from airstrata.stations.listings import daily_listings, latest_snapshot_day, sensor_ids


def listed_sensors(listings: DataFrame) -> DataFrame:
    """Explode each listing's ``sensors`` array, dropping entries with a null id."""
    exploded = listings.select("location_id", "snapshot_day", inline("sensors"))
    return exploded.where(col("sensor_id").isNotNull())


def sensor_lifetimes(snapshots: DataFrame) -> DataFrame:
    """Return the listing period, latest parameter and ``is_current`` flag per station and sensor."""
    sensor_key = ["location_id", "sensor_id"]
    sensor_days = (
        listed_sensors(daily_listings(snapshots, ["sensors"]))
        .groupBy(*sensor_key, "snapshot_day")
        .agg(F.min("parameter").alias("parameter"))
    )
    lifetimes = sensor_days.groupBy(*sensor_key).agg(
        F.min("snapshot_day").alias("first_day"),
        F.max("snapshot_day").alias("last_day"),
        count("*").alias("days_listed"),
        max_by("parameter", "snapshot_day").alias("parameter"),
    )
    return lifetimes.withColumn(
        "is_current", col("last_day") == latest_snapshot_day(snapshots)
    )


def sensor_changes(snapshots: DataFrame) -> DataFrame:
    """Return the sensors added and removed between consecutive listings of each station."""
    station_window = Window.partitionBy("location_id").orderBy("snapshot_day")
    return (
        daily_listings(snapshots.withColumn("ids", sensor_ids()), ["ids"])
        .withColumn("previous_day", lag("snapshot_day").over(station_window))
        .withColumn("previous_ids", lag("ids").over(station_window))
        .where(col("ids") != col("previous_ids"))
        .select(
            "location_id",
            "snapshot_day",
            "previous_day",
            array_except("ids", "previous_ids").alias("added_ids"),
            array_except("previous_ids", "ids").alias("removed_ids"),
            array_size("ids").cast("bigint").alias("sensor_count"),
        )
    )
