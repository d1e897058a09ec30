"""Station reports. Each query takes a SparkSession and the input data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col

from airstrata.functions.clock import month_chunks
from airstrata.silver.cleaning import SILVER_KEY, silver_from_inputs
from airstrata.sources.inputs import Inputs
from airstrata.stations import history, listings, sensors
from airstrata.stations.sites import group_into_sites


def location_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active Polish stations to ingest for each day."""
    return listings.live_locations(
        Inputs(spark, data_dir).station_snapshots, country="PL"
    )


def station_presence_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which stations appeared, reappeared, stayed or disappeared between snapshots."""
    return listings.presence_changes(Inputs(spark, data_dir).station_snapshots)


def sensor_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's sensors with their first and last listed days."""
    return sensors.sensor_lifetimes(Inputs(spark, data_dir).station_snapshots)


def sensor_set_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sensor additions and removals by station and day."""
    return sensors.sensor_changes(Inputs(spark, data_dir).station_snapshots)


def station_history_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the full SCD2 history, with the change reason for each version."""
    snapshots = Inputs(spark, data_dir).station_snapshots
    return history.explain_versions(history.build_history(snapshots))


def stations_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stations as of the first of each month from January 2025 to January 2026."""
    days = [
        month_start
        for month_start, _ in month_chunks(date(2025, 1, 1), date(2026, 2, 1))
    ]
    versions = history.build_history(Inputs(spark, data_dir).station_snapshots)
    return history.versions_as_of(versions, days).select(
        *("as_of_day", "location_id", "valid_from", "valid_to"),
        *("station_name", "city", "region", "status", "lat", "lon"),
        array_size("sensor_ids").cast("bigint").alias("sensor_count"),
    )


def readings_as_was(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich silver readings with the station attributes valid on the measurement day."""
    inputs = Inputs(spark, data_dir)
    versions = history.build_history(inputs.station_snapshots)
    return history.with_version(silver_from_inputs(inputs), versions).select(
        *SILVER_KEY, "value", "valid_from", "station_name", "region", "status"
    )


def readings_current_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich silver readings with the latest station attributes and flag stations still listed."""
    inputs = Inputs(spark, data_dir)
    snapshots = inputs.station_snapshots
    attributes = ["station_name", "city", "region", "country"]
    is_listed = col("snapshot_day") == listings.latest_snapshot_day(snapshots)
    stations = listings.latest_listings(snapshots, attributes).withColumn(
        "is_listed", is_listed
    )
    enriched = (
        silver_from_inputs(inputs)
        .join(stations, "location_id", "left")
        .fillna({"is_listed": False})
    )
    return enriched.select(*SILVER_KEY, "value", *attributes, "is_listed")


def station_site_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations into sites by transitively linking neighbours at most one kilometre apart."""
    return group_into_sites(Inputs(spark, data_dir).station_snapshots)
