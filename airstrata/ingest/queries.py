"""Reports on the fetcher's request log. Each takes a Spark session and the input directory."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from airstrata.ingest import drift, outcomes, pagination, rate_limits
from airstrata.ingest.pages import extract_page_records
from airstrata.sources.inputs import Inputs
from airstrata.stations.sensors import listed_sensors


def payload_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract typed records from valid pages. Malformed fields become null instead of raising."""
    page_columns = ["request_id", "location_id", "sensor_id"]
    records = extract_page_records(
        Inputs(spark, data_dir).pages_to_parse, *page_columns
    ).distinct()
    key_columns = ["request_id", "record_no"]
    return records.select(*key_columns, *records.drop(*key_columns).columns)


def page_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, short and overlapping pages for each sensor's fetch."""
    return pagination.audit_pages(Inputs(spark, data_dir).api_pages)


def bronze_rerun_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether refetching a window returned the same records as the first fetch."""
    return pagination.compare_refetches(Inputs(spark, data_dir).api_pages)


def load_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the load status per window and location, flagging what a resumed run must fetch."""
    inputs = Inputs(spark, data_dir)
    return outcomes.location_outcomes(inputs.api_pages, inputs.station_snapshots)


def ingest_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run as ok, partial, empty or failed, with transform trigger and alert flags."""
    return outcomes.run_outcomes(Inputs(spark, data_dir).api_pages)


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report added fields, removed fields and type changes per day against the expected schema."""
    inputs = Inputs(spark, data_dir)
    return drift.profile_fields(inputs.pages_to_parse, inputs.payload_fields)


def rate_limit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each account's hourly requests against the limits of 60 a minute and 2,000 an hour."""
    return rate_limits.hourly_usage(Inputs(spark, data_dir).api_pages)


def backfill_request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule the 2025 backfill for every sensor ever listed, starting on 1 February 2026."""
    sensor_listings = listed_sensors(Inputs(spark, data_dir).station_snapshots)
    sensors = sensor_listings.select("location_id", "sensor_id").distinct()
    return rate_limits.plan_requests(
        sensors, date(2025, 1, 1), date(2026, 1, 1), begin_at=datetime(2026, 2, 1)
    )
