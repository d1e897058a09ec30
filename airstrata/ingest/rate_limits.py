"""Request scheduling and usage auditing against the source API's rate limits."""

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, minute

from airstrata.functions.clock import HOUR, MINUTE, at, explode_month_chunks, with_hour
from airstrata.operators.dedup import deduplicate
from airstrata.operators.running import with_position

TOO_MANY_REQUESTS = 429


@dataclass(frozen=True)
class RateLimit:
    """Maximum requests for one API account per clock minute and per clock hour."""

    per_minute: int = 60
    per_hour: int = 2000


def plan_requests(
    sensors: DataFrame,
    start: date,
    end: date,
    begin_at: datetime,
    limit: RateLimit = RateLimit(),
) -> DataFrame:
    """Schedule one request per sensor and month in ``[start, end)``, oldest month first.

    ``seq`` is the request's sequence number and ``planned_ts`` is the earliest minute it may be
    sent. The schedule starts at ``begin_at``, which must be on the hour.
    """
    sensor_key = ["location_id", "sensor_id"]
    seq = col("seq")
    hourly_limit = min(limit.per_hour, limit.per_minute * (HOUR // MINUTE))
    hours = floor(seq / hourly_limit)
    minutes = floor(seq % hourly_limit / limit.per_minute)
    # The sensor order is the same for every month, so sort once before exploding.
    return (
        with_position(sensors.select(*sensor_key), [], sensor_key)
        .select("*", explode_month_chunks(start, end))
        .withColumn("seq", col("chunk_no") * col("group_size") + col("position"))
        .select(*sensor_key, "chunk_start", "chunk_end", "seq")
        .withColumn("planned_ts", at(begin_at) + hours * HOUR + minutes * MINUTE)
    )


def hourly_usage(pages: DataFrame, limit: RateLimit = RateLimit()) -> DataFrame:
    """Report requests, HTTP 429 rejections and rate limit violations per account and clock hour."""
    requests = deduplicate(pages, "request_id", "client_id", "load_ts", "http_status")
    minute_counts = (
        with_hour(requests, "load_ts")
        .groupBy("client_id", "hour_utc", minute("load_ts"))
        .agg(
            count("*").alias("requests"),
            count_if(col("http_status") == TOO_MANY_REQUESTS).alias("rejected"),
        )
    )
    return minute_counts.groupBy("client_id", "hour_utc").agg(
        F.sum("requests").alias("request_count"),
        F.sum("rejected").alias("rejected_count"),
        F.max("requests").alias("peak_minute_count"),
        count_if(col("requests") > limit.per_minute).alias("minutes_over"),
        (F.sum("requests") > limit.per_hour).alias("hour_over"),
    )
