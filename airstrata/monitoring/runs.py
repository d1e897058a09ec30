"""Run-level monitoring: missed deadlines, overlaps and retry storms."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from airstrata.functions.clock import MINUTE, SECOND, elapsed
from airstrata.operators.dedup import deduplicate
from airstrata.operators.running import with_running_aggregates

# A run is a retry storm if its retries reach this count and exceed this fraction of its attempts.
RETRY_STORM_COUNT = 10
RETRY_STORM_RATIO = 0.25

_JOB_KEY = ["client_id", "job"]


def overrunning_runs(
    attempts: DataFrame, max_duration: timedelta = 30 * MINUTE
) -> DataFrame:
    """Return finished or in-progress runs whose duration exceeds ``max_duration``.

    In-progress runs are measured up to the latest start time in the log.
    """
    deduplicated = deduplicate(
        attempts, "attempt_id", "run_id", "job", "started_ts", "ended_ts"
    )
    is_finished = bool_and(col("ended_ts").isNotNull())
    runs = deduplicated.groupBy("run_id", "job").agg(
        F.min("started_ts").alias("started_ts"),
        when(is_finished, F.max("ended_ts")).alias("ended_ts"),
        (F.min("started_ts") + max_duration).alias("deadline_ts"),
        count("*").alias("attempt_count"),
    )
    as_of_ts = attempts.select(F.max("started_ts")).scalar()
    return (
        runs.withColumn("measured_to", coalesce("ended_ts", as_of_ts))
        .where(col("measured_to") > col("deadline_ts"))
        .select(
            *runs.drop("attempt_count").columns,
            elapsed("deadline_ts", "measured_to", SECOND).alias("overrun_seconds"),
            "attempt_count",
        )
    )


def run_contention(attempts: DataFrame) -> DataFrame:
    """Count each run's retries and its overlaps with other runs of the same client and job."""
    run_key = [*_JOB_KEY, "run_id"]
    deduplicated = deduplicate(
        attempts, "attempt_id", *run_key, "try_number", "started_ts", "ended_ts"
    )
    runs = deduplicated.groupBy(*run_key).agg(
        F.min("started_ts").alias("started_ts"),
        F.max(greatest("started_ts", "ended_ts")).alias("ended_ts"),
        count("*").alias("attempt_count"),
        count_if(col("try_number") > 1).alias("retry_count"),
    )
    retries = col("retry_count")
    is_retry_storm = (retries >= RETRY_STORM_COUNT) & (
        retries > RETRY_STORM_RATIO * col("attempt_count")
    )
    return _with_overlap_count(runs).select(
        *(
            *run_key,
            "started_ts",
            "ended_ts",
            "overlap_count",
            "attempt_count",
            "retry_count",
        ),
        is_retry_storm.alias("retry_storm"),
    )


def _with_overlap_count(runs: DataFrame) -> DataFrame:
    """Count overlapping runs with a sweep-line algorithm, avoiding a pairwise self-join.

    A run overlaps those that started before its end, minus those that ended by its start. Ties are
    ordered as ends, then zero-duration runs, then starts, so back-to-back runs do not overlap.
    """
    has_duration = col("ended_ts") > col("started_ts")

    def build_event(ts_col: str, is_start: bool) -> Column:
        return struct(
            col(ts_col).alias("moment"),
            when(has_duration, 1 if is_start else -1).otherwise(0).alias("turn"),
            lit(int(is_start)).alias("starts"),
            lit(int(not is_start)).alias("ends"),
        )

    endpoints = array(build_event("started_ts", True), build_event("ended_ts", False))
    events = runs.select("*", inline(endpoints))
    running_totals = with_running_aggregates(
        events, _JOB_KEY, ["moment", "turn"], ["starts", "ends"]
    )
    other_starts = col("running_starts") - has_duration.cast("int")
    overlap_delta = when(col("ends") == 1, other_starts).otherwise(-col("running_ends"))
    return running_totals.groupBy(*runs.columns).agg(
        F.sum(overlap_delta).alias("overlap_count")
    )
