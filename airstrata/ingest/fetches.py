"""Group API requests into fetches: all requests from one run for one location and time window.

A page may be retried, so its latest request is the *effective* one. A fetch succeeds if every
effective request returned a valid page. Response bodies are reduced to record counts first, so
computing fetch outcomes never shuffles them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, max_by, when

from airstrata.ingest.pages import record_count
from airstrata.operators.dedup import deduplicate_and_sum
from airstrata.operators.joins import broadcast_if_small

LOCATION_WINDOW_KEY = ["window_start", "location_id"]
FETCH_KEY = [*LOCATION_WINDOW_KEY, "run_id"]
PAGE_KEY = [*FETCH_KEY, "sensor_id", "page"]


def select_effective_requests(pages_df: DataFrame) -> DataFrame:
    """Return the latest ``request_id`` and its ``records`` (null if invalid) for each page of a fetch.

    Parsing is skipped if the input already has a ``records`` column.
    """
    parsed_df = (
        pages_df
        if "records" in pages_df.columns
        else pages_df.withColumn("records", record_count())
    )
    return parsed_df.groupBy(*PAGE_KEY).agg(
        F.max("request_id").alias("request_id"),
        max_by("records", "request_id").alias("records"),
        F.min("load_ts").alias("started_ts"),
        F.max("window_end").alias("window_end"),
    )


def fetch_outcomes(effective_requests_df: DataFrame) -> DataFrame:
    """Aggregate effective requests per fetch into a ``succeeded`` flag and total ``records`` (0 on failure)."""
    succeeded = bool_and(col("records").isNotNull())
    return effective_requests_df.groupBy(*FETCH_KEY).agg(
        succeeded.alias("succeeded"),
        when(succeeded, F.sum("records")).otherwise(0).alias("records"),
        F.min("started_ts").alias("started_ts"),
        F.max("window_end").alias("window_end"),
        F.max("request_id").alias("last_request_id"),
        count("*").alias("page_count"),
    )


def get_fetch_pages(
    fetches_df: DataFrame, effective_requests_df: DataFrame, pages_df: DataFrame
) -> DataFrame:
    """Return the deduplicated effective pages of ``fetches_df``, with response bodies and ``records``."""
    selected_requests_df = effective_requests_df.join(
        fetches_df, FETCH_KEY, "left_semi"
    ).select("request_id", "records")
    # Drop failed and superseded responses before any shuffle, unless there are too many to broadcast.
    selected_pages_df = pages_df.drop("records").join(
        broadcast_if_small(selected_requests_df), "request_id"
    )
    return deduplicate_and_sum(selected_pages_df, ["request_id"])
