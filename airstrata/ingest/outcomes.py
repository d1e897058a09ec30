"""Ingestion status per location and window, and per run."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, max_by, when, zeroifnull

from airstrata.functions.clock import MINUTE, to_day, elapsed
from airstrata.ingest.fetches import (
    LOCATION_WINDOW_KEY,
    select_effective_requests,
    fetch_outcomes,
)
from airstrata.operators.running import with_running_aggregates


def location_outcomes(pages: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the latest fetch status of each location window and whether it needs a refetch.

    A station that is in the snapshot for the window's day but was never requested is ``missing``.
    """
    fetches = fetch_outcomes(select_effective_requests(pages))
    latest_fetches = fetches.groupBy(*LOCATION_WINDOW_KEY).agg(
        count("*").alias("fetch_count"),
        F.max("run_id").alias("last_run_id"),
        max_by("succeeded", "run_id").alias("succeeded"),
        max_by("records", "run_id").alias("records"),
    )
    windows = pages.select("window_start").distinct()
    listed_locations = snapshots.select("snapshot_day", "location_id").distinct()
    expected = listed_locations.join(
        windows, col("snapshot_day") == to_day("window_start")
    )
    status = (
        when(col("succeeded").isNull(), "missing")
        .when(~col("succeeded"), "failed")
        .when(col("records") == 0, "empty")
        .otherwise("ok")
    )
    return latest_fetches.join(expected, LOCATION_WINDOW_KEY, "full").select(
        *LOCATION_WINDOW_KEY,
        zeroifnull("fetch_count").alias("fetch_count"),
        "last_run_id",
        status.alias("status"),
        zeroifnull("records").alias("records"),
        status.isin("missing", "failed").alias("needs_resume"),
    )


def run_outcomes(pages: DataFrame, max_data_age: timedelta = 90 * MINUTE) -> DataFrame:
    """Return the status, data freshness and alert flag of each run.

    A single empty run is normal. The alert flag is set if every fetch failed, or if no run has
    ingested a record for longer than ``max_data_age``.
    """
    records = col("records")
    failed_count = col("failed_count")
    fetches = fetch_outcomes(select_effective_requests(pages))
    runs = fetches.groupBy("run_id").agg(
        F.min("started_ts").alias("started_ts"),
        count("*").alias("fetch_count"),
        count_if(~col("succeeded")).alias("failed_count"),
        F.sum("records").alias("records"),
    )
    with_data_ts = runs.withColumn("data_ts", when(records > 0, col("started_ts")))
    status = (
        when(failed_count == col("fetch_count"), "all_failed")
        .when(records == 0, "empty")
        .when(failed_count > 0, "partial")
        .otherwise("ok")
    )
    age = elapsed("running_data_ts", "started_ts", MINUTE)
    return with_running_aggregates(
        with_data_ts, [], ["started_ts"], ["data_ts"], F.max
    ).select(
        *runs.columns,
        status.alias("status"),
        (records > 0).alias("triggers_transform"),
        age.alias("data_age_minutes"),
        ((status == "all_failed") | age.isNull() | (age > max_data_age / MINUTE)).alias(
            "alert"
        ),
    )
