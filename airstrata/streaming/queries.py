"""Queries that run the streaming jobs against historical data.

Each takes a Spark session and the input directory, replays a table through a job in a scratch
lakehouse as three batches with restarts in between, and returns the job's result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from airstrata.monitoring.alerts import failure_time
from airstrata.plans.gold import PROVENANCE_COLUMNS
from airstrata.sources.inputs import Inputs
from airstrata.storage.lakehouse import Lakehouse
from airstrata.streaming.pages import PageIngestJob
from airstrata.streaming.readings import (
    FeedHealth,
    LiveHourly,
    LoadDedup,
    TransformOnArrival,
)
from airstrata.streaming.watchdogs import AlertThrottle, InactivityMonitor


def stream_landed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid and rejected page counts per location and window."""
    job = PageIngestJob(*_create_scratch_workspace(spark))
    return job.replay(Inputs(spark, data_dir).api_pages, col("load_ts"))


def stream_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily gold table after transforming each batch of raw readings."""
    inputs = Inputs(spark, data_dir)
    job = TransformOnArrival(*_create_scratch_workspace(spark), inputs.unit_rules)
    return job.replay(inputs.raw_readings, col("load_ts")).drop(
        "is_valid_day", *PROVENANCE_COLUMNS
    )


def stream_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live hourly aggregates, including readings up to six hours late."""
    inputs = Inputs(spark, data_dir)
    job = LiveHourly(*_create_scratch_workspace(spark), inputs.unit_rules)
    return job.replay(inputs.raw_readings, col("load_ts"))


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings deduplicated within each load."""
    job = LoadDedup(*_create_scratch_workspace(spark))
    return job.replay(Inputs(spark, data_dir).raw_readings, col("load_ts"))


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total, invalid and late row counts per load hour and pollutant."""
    inputs = Inputs(spark, data_dir)
    job = FeedHealth(*_create_scratch_workspace(spark), inputs.unit_rules)
    return job.replay(inputs.raw_readings, col("load_ts"))


def stream_silent_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every period longer than three hours in which a station sent no data."""
    job = InactivityMonitor(*_create_scratch_workspace(spark))
    return job.replay(Inputs(spark, data_dir).raw_readings, col("load_ts"))


def stream_alert_throttle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per burst of task failures, with its failure count."""
    job = AlertThrottle(*_create_scratch_workspace(spark))
    return job.replay(Inputs(spark, data_dir).task_attempts, failure_time())


def _create_scratch_workspace(spark: SparkSession) -> tuple[Lakehouse, str]:
    lake = Lakehouse.scratch(spark, "stream")
    return lake, lake.path("inbox")
