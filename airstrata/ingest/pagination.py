"""Data quality checks for pagination completeness and refetch consistency."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bool_and,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    least,
    lit,
    max_by,
    posexplode_outer,
    transform,
    when,
)

from airstrata.functions import json_values as js
from airstrata.ingest.fetches import (
    FETCH_KEY,
    LOCATION_WINDOW_KEY,
    PAGE_KEY,
    select_effective_requests,
    fetch_outcomes,
)
from airstrata.ingest.pages import RECORD_SCHEMA, reported_total, parse_page, results
from airstrata.operators.dedup import keep_max_per_key
from airstrata.storage.scratch import materialize

SENSOR_REQUEST_KEY = ["run_id", "location_id", "sensor_id", "window_start"]


def audit_pages(pages: DataFrame) -> DataFrame:
    """Check for missing pages, short pages and duplicate records per sensor and fetch.

    Records are identified by timestamp. The status is ``incomplete`` if a page is missing or
    short, or if the source reported more records than were received.
    """
    page, records = col("page"), col("records")
    is_short = records < col("page_limit")
    # Exploding repeats a page for each of its records, so count only its first row.
    is_first_row = coalesce("record_no", lit(0)) == 0
    page_stats = (
        _summarize_pages(pages)
        .withColumn("records", array_size("times"))
        .select("*", posexplode_outer("times").alias("record_no", "time"))
        .groupBy(*SENSOR_REQUEST_KEY)
        .agg(
            count_if(is_first_row).alias("page_count"),
            F.max(page).alias("last_page"),
            (
                greatest(F.max(page), lit(0)) - count_if(is_first_row & (page >= 1))
            ).alias("missing_pages"),
            (
                count_if(is_first_row & is_short) - max_by(is_short, page).cast("int")
            ).alias("short_pages"),
            count("record_no").alias("records"),
            (count("time") - count_distinct("time")).alias("repeated_records"),
            max_by("found", page).alias("found"),
        )
    )
    is_incomplete = (
        (col("missing_pages") > 0)
        | (col("short_pages") > 0)
        | (col("found") > records - col("repeated_records"))
    )
    status = (
        when(is_incomplete, "incomplete")
        .when(records == 0, "empty")
        .otherwise("complete")
    )
    return page_stats.withColumn("status", status)


def _summarize_pages(pages: DataFrame) -> DataFrame:
    """Return the record timestamps and reported total of each page's latest valid response."""
    document = col("document")
    timestamps = transform(
        results("struct<utc: variant>", document)["utc"], js.as_string
    )
    summaries = (
        pages.withColumn("document", parse_page())
        .withColumns({"times": timestamps, "found": reported_total(document)})
        .withColumn("is_good", col("times").isNotNull())
    )
    # Filtering before the aggregation would make Spark parse every body twice.
    value_columns = ["page_limit", "times", "found"]
    return keep_max_per_key(
        summaries, PAGE_KEY, ["is_good", "request_id"], value_columns
    ).where("is_good")


def compare_refetches(pages: DataFrame) -> DataFrame:
    """Compare the first and the last successful fetch of a window as multisets of records."""
    # Most windows are fetched only once, so filter them out to avoid parsing their bodies.
    pages = pages.join(_refetched_windows(pages), LOCATION_WINDOW_KEY, "left_semi")
    windows = _refetched_windows(
        fetch_outcomes(select_effective_requests(pages)).where("succeeded")
    )
    fetches = windows.withColumn(
        "run_id", explode(array("first_run_id", "last_run_id"))
    )
    latest_pages = keep_max_per_key(
        pages, PAGE_KEY, ["request_id"], ["http_status", "payload"]
    )

    def count_in_run(run_id_column: str) -> Column:
        return count_if(
            col("record_no").isNotNull() & (col("run_id") == col(run_id_column))
        )

    window_key = ["location_id", "window_start", "first_run_id", "last_run_id"]
    record_counts = (
        latest_pages.join(fetches, FETCH_KEY)
        .select(
            "*", posexplode_outer(results(RECORD_SCHEMA)).alias("record_no", "record")
        )
        .groupBy(
            *window_key,
            "sensor_id",
            js.as_string(col("record.parameter")),
            js.as_string(col("record.utc")),
            js.as_number(col("record.value")),
        )
        .agg(
            count_in_run("first_run_id").alias("before"),
            count_in_run("last_run_id").alias("after"),
        )
    )
    matched_count = least("before", "after")
    return record_counts.groupBy(*window_key).agg(
        F.sum(matched_count).alias("in_both"),
        F.sum(col("before") - matched_count).alias("only_first"),
        F.sum(col("after") - matched_count).alias("only_last"),
        bool_and(col("before") == col("after")).alias("identical"),
    )


def _refetched_windows(df: DataFrame) -> DataFrame:
    """Return location windows that occur in multiple runs, materialized so their size is known."""
    windows = df.groupBy(*LOCATION_WINDOW_KEY).agg(
        F.min("run_id").alias("first_run_id"), F.max("run_id").alias("last_run_id")
    )
    return materialize(
        windows.where(col("first_run_id") < col("last_run_id")), "refetched"
    )
