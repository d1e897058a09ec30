"""Transformations of the daily station snapshots.

After deduplication, a station has at most one listing per day, so the size of a per-station window
partition is bounded by the number of days.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    col,
    collect_set,
    get,
    inline,
    lag,
    lead,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from airstrata.functions.text import normalize_code
from airstrata.operators.dedup import keep_max_per_key

UNKNOWN_PLACE = "unknown"


def daily_listings(snapshots: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Deduplicate listings by station and snapshot day, keeping the last one loaded."""
    return keep_max_per_key(
        snapshots, ["location_id", "snapshot_day"], ["listing_id"], attributes
    )


def latest_listings(snapshots: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Return the ``attributes`` and ``snapshot_day`` of each station's latest listing."""
    latest = keep_max_per_key(
        snapshots, ["location_id"], ["snapshot_day", "listing_id"], attributes
    )
    return latest.drop("listing_id")


def with_station(df: DataFrame, snapshots: DataFrame, *attributes: str) -> DataFrame:
    """Enrich ``df`` with the latest station ``attributes``, which are null for unknown stations."""
    stations = latest_listings(snapshots, attributes).drop("snapshot_day")
    return df.join(stations, "location_id", "left")


def latest_snapshot_day(snapshots: DataFrame) -> Column:
    """Return the latest snapshot day as a scalar subquery."""
    return snapshots.select(F.max("snapshot_day")).scalar()


def snapshot_calendar(snapshots: DataFrame) -> DataFrame:
    """Return each snapshot day with the adjacent snapshot days as ``previous_day`` and ``next_day``."""
    days = snapshots.agg(sort_array(collect_set("snapshot_day")).alias("days"))
    position = col("position")
    return days.select(
        "days", posexplode("days").alias("position", "snapshot_day")
    ).select(
        "snapshot_day",
        get("days", position - 1).alias("previous_day"),
        get("days", position + 1).alias("next_day"),
    )


def sensor_ids() -> Column:
    """Return a listing's sorted, distinct sensor ids, or an empty array if ``sensors`` is null."""
    ids = array_distinct(array_compact(col("sensors.sensor_id")))
    return coalesce(sort_array(ids), array().cast("array<bigint>"))


def live_locations(snapshots: DataFrame, country: str) -> DataFrame:
    """Return the stations to fetch per day: in ``country``, not closed, with at least one sensor."""
    listings = daily_listings(
        snapshots, ["station_name", "country", "status", "sensors"]
    )
    return (
        listings.where(normalize_code("country") == normalize_code(lit(country)))
        .where(~normalize_code("status").eqNullSafe("closed"))
        .withColumn("sensor_count", array_size(sensor_ids()).cast("bigint"))
        .where(col("sensor_count") > 0)
        .select("snapshot_day", "location_id", "station_name", "sensor_count")
    )


def presence_changes(snapshots: DataFrame) -> DataFrame:
    """Classify stations as appeared, reappeared, stayed or disappeared between consecutive snapshots.

    Each listing emits an event for its own day and, if the station is missing from the next
    snapshot, one for that day too. This avoids a cross join of stations and days.
    """
    day, previous_day, last_seen_day = map(
        col, ("snapshot_day", "previous_day", "seen_before")
    )
    station_window = Window.partitionBy("location_id").orderBy(day)
    station_days = (
        snapshots.select("location_id", "snapshot_day")
        .distinct()
        .join(snapshot_calendar(snapshots), "snapshot_day")
        .withColumn("seen_before", lag(day).over(station_window))
        .withColumn("seen_next", lead(day).over(station_window))
    )

    def build_event(
        event_day: Column, prior_day: Column, change_type: Column, last_seen: Column
    ) -> Column:
        return struct(
            event_day.alias("snapshot_day"),
            "location_id",
            prior_day.alias("previous_day"),
            change_type.alias("change"),
            last_seen.alias("last_seen_day"),
        )

    presence_status = (
        when(last_seen_day.isNull(), "appeared")
        .when(last_seen_day == previous_day, "stayed")
        .otherwise("reappeared")
    )
    is_missing_next = ~col("seen_next").eqNullSafe(col("next_day"))
    events = array(
        when(
            previous_day.isNotNull(),
            build_event(day, previous_day, presence_status, last_seen_day),
        ),
        when(
            is_missing_next, build_event(col("next_day"), day, lit("disappeared"), day)
        ),
    )
    return station_days.select(inline(array_compact(events)))
