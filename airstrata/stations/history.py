"""Station history as a type 2 slowly changing dimension (SCD2).

A version is valid over ``[valid_from, valid_to)``. It is closed by the first snapshot in which the
station has changed or is missing, so a station that reappears gets a new version. Days without a
snapshot do not close any versions.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    explode,
    lag,
    lit,
    max_by,
    row_number,
    sha2,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from airstrata.schemas import BIGINT, BOOLEAN, DATE, DOUBLE, STRING, columns
from airstrata.stations.listings import daily_listings, sensor_ids, snapshot_calendar

# About 11 metres: coarse enough to ignore coordinate jitter, fine enough to detect a relocation.
COORDINATE_DECIMALS = 4

TRACKED_ATTRIBUTES = columns(
    station_name=STRING,
    city=STRING,
    region=STRING,
    country=STRING,
    status=STRING,
    lat=DOUBLE,
    lon=DOUBLE,
    sensor_ids=ArrayType(BIGINT),
)
VERSION_SCHEMA = columns(
    columns(location_id=BIGINT, valid_from=DATE, valid_to=DATE, is_current=BOOLEAN),
    TRACKED_ATTRIBUTES,
)


def build_history(snapshots: DataFrame) -> DataFrame:
    """Build the full SCD2 station history from all snapshots."""
    station_window = Window.partitionBy("location_id").orderBy("snapshot_day")
    was_listed = lag("snapshot_day").over(station_window) == col("previous_day")
    is_unchanged = was_listed & (lag("state").over(station_window) == col("state"))
    return _spans_to_versions(
        _daily_states(snapshots)
        .join(snapshot_calendar(snapshots), "snapshot_day")
        .withColumn(
            "opened_on", when(is_unchanged, None).otherwise(col("snapshot_day"))
        )
        .withColumn("valid_from", F.max("opened_on").over(station_window))
        .groupBy("location_id", "valid_from", "state")
        .agg(max_by("next_day", "snapshot_day").alias("valid_to"))
    )


def apply_snapshot(history: DataFrame, snapshot: DataFrame, day: date) -> DataFrame:
    """Merge the snapshot for ``day`` into the history, matching a full rebuild up to that day.

    Changes from ``day`` onwards are rolled back first, so the merge is idempotent and a day can
    be reprocessed with a corrected snapshot.
    """
    prior_versions = history.where(col("valid_from") < day).select(
        "location_id",
        "valid_from",
        "valid_to",
        struct(*TRACKED_ATTRIBUTES.names).alias("state"),
    )
    is_open = col("valid_to").isNull() | (col("valid_to") >= day)
    incoming = _daily_states(snapshot).select("location_id", "state", "snapshot_day")
    # Only unchanged stations match. Unmatched versions are closed; unmatched listings open new ones.
    joined = prior_versions.where(is_open).join(
        incoming, ["location_id", "state"], "full"
    )
    updated = joined.select(
        "location_id",
        coalesce("valid_from", "snapshot_day").alias("valid_from"),
        when(col("snapshot_day").isNull(), lit(day)).alias("valid_to"),
        "state",
    )
    return _spans_to_versions(prior_versions.where(~is_open).unionByName(updated))


def explain_versions(history: DataFrame) -> DataFrame:
    """Return each station version's number, change reason, changed fields and attribute hash."""
    station_window = Window.partitionBy("location_id").orderBy("valid_from")
    version_no = row_number().over(station_window)
    columns_by_label = {
        name.replace("sensor_ids", "sensors"): name for name in TRACKED_ATTRIBUTES.names
    }
    changed_fields = [
        when(
            (version_no > 1) & ~lag(name).over(station_window).eqNullSafe(col(name)),
            label,
        )
        for label, name in sorted(columns_by_label.items())
    ]
    reason = (
        when(version_no == 1, "new")
        .when(lag("valid_to").over(station_window) < col("valid_from"), "returned")
        .otherwise("changed")
    )
    attributes_json = to_json(
        struct(*TRACKED_ATTRIBUTES.names), {"ignoreNullFields": "false"}
    )
    return history.select(
        "location_id",
        "valid_from",
        "valid_to",
        version_no.alias("version_no"),
        reason.alias("reason"),
        concat_ws(",", *changed_fields).alias("changed_fields"),
        sha2(attributes_json, 256).alias("attr_hash"),
    )


def versions_as_of(history: DataFrame, days: Sequence[date]) -> DataFrame:
    """Return the station versions valid on each of ``days``, with the date in ``as_of_day``."""
    valid_days = F.filter(lit(list(days)).cast("array<date>"), _is_valid_on)
    return history.withColumn("as_of_day", explode(valid_days))


def with_version(silver: DataFrame, history: DataFrame) -> DataFrame:
    """Left join each row to the station version valid on its ``day_utc`` (point-in-time join).

    The join key is the station id. On both sides, rows per key are bounded by the date range.
    """
    versions = history.withColumnRenamed("location_id", "_station")
    join_condition = (col("location_id") == col("_station")) & _is_valid_on(
        col("day_utc")
    )
    return silver.join(versions, join_condition, "left").drop("_station")


def _is_valid_on(day: Column) -> Column:
    return (col("valid_from") <= day) & (
        col("valid_to").isNull() | (day < col("valid_to"))
    )


def _daily_states(snapshots: DataFrame) -> DataFrame:
    """Return a ``state`` struct per station and day, with rounded coordinates and sorted sensor ids."""
    rounded_coords = {
        axis: F.round(axis, COORDINATE_DECIMALS) for axis in ("lat", "lon")
    }
    normalised = snapshots.withColumns({**rounded_coords, "sensor_ids": sensor_ids()})
    return daily_listings(
        normalised.withColumn("state", struct(*TRACKED_ATTRIBUTES.names)), ["state"]
    )


def _spans_to_versions(intervals: DataFrame) -> DataFrame:
    is_current = col("valid_to").isNull().alias("is_current")
    return intervals.select(
        "location_id", "valid_from", "valid_to", is_current, "state.*"
    )
