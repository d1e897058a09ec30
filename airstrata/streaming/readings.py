"""Streaming jobs for raw readings: transformation, live aggregates and deduplication."""

from collections.abc import Collection
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_if, lit, min_by
from pyspark.sql.types import StructType

from airstrata.functions.clock import HOUR, hour_number, with_hour
from airstrata.functions.numeric import nan_as_null
from airstrata.operators.day_ranges import RANGE, repartition_by_day_range
from airstrata.plans.transform import Transform
from airstrata.quality.gate import Run
from airstrata.schemas import BIGINT, DOUBLE, STRING, TIMESTAMP, columns
from airstrata.silver.cleaning import (
    READINGS,
    SILVER_KEY,
    convert_units,
    is_valid,
    get_valid_readings,
)
from airstrata.silver.timing import is_late
from airstrata.storage.lakehouse import Lakehouse
from airstrata.storage.marts import Mart
from airstrata.storage.tables import Table, TableSpec
from airstrata.streaming.job import StreamJob
from airstrata.streaming.state import deduplicate_batch, has_batch

_STATION_HOUR = columns(location_id=BIGINT, pollutant=STRING, hour_utc=TIMESTAMP)
_LOAD_COUNTS = ("row_count", "invalid_count", "late_count")

COUNTED_READINGS = TableSpec(
    "live_counted_readings",
    columns(
        _STATION_HOUR,
        value=DOUBLE,
        reading_id=BIGINT,
        load_ts=TIMESTAMP,
        batch_id=BIGINT,
    ),
    daily_by="load_ts",
)
LIVE_HOURS = TableSpec(
    "live_hours",
    columns(
        _STATION_HOUR,
        reading_count=BIGINT,
        mean_value=DOUBLE,
        max_value=DOUBLE,
        batch_id=BIGINT,
    ),
    daily_by="hour_utc",
    key=SILVER_KEY,
    newest_by=["batch_id"],
)
DEDUPLICATED_READINGS = TableSpec(
    "live_readings",
    columns(
        location_id=BIGINT,
        sensor_id=BIGINT,
        ts_utc=TIMESTAMP,
        load_ts=TIMESTAMP,
        reading_id=BIGINT,
        raw_value=DOUBLE,
    ),
    monthly_by="load_ts",
)
FEED_HEALTH = TableSpec(
    "live_feed_health",
    columns(
        load_hour=TIMESTAMP, pollutant=STRING, **dict.fromkeys(_LOAD_COUNTS, BIGINT)
    ),
    monthly_by="load_hour",
)


def _reading_columns(*names: str) -> StructType:
    return StructType([READINGS.schema[name] for name in names])


class TransformOnArrival(StreamJob):
    """Runs the transform on each micro-batch. Nothing runs or is published without new files."""

    name = "transform"
    schema = READINGS.schema

    def __init__(self, lake: Lakehouse, inbox: str, rules: DataFrame) -> None:
        super().__init__(lake, inbox)
        self.transform = Transform(lake, rules)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        # A batch may contain only old data, so the freshness check must not block publishing gold.
        now = datetime.now(UTC).replace(tzinfo=None)
        self.transform.run(batch_df, Run(f"stream-{batch_id}", now, max_age=None))

    def result(self) -> DataFrame:
        """Return the published daily gold table."""
        return self.transform.gold.visible()


class LiveHourly(StreamJob):
    """Computes hourly aggregates of valid readings loaded within ``max_lateness`` of event time.

    Each batch upserts the affected station-hours into the ``live_hours`` view. Incomplete hours are
    therefore visible immediately, and a data logger sending future timestamps cannot close a
    window early.
    """

    name = "live_hourly"
    schema = _reading_columns(
        "reading_id",
        "location_id",
        "parameter",
        "unit",
        "raw_value",
        "ts_utc",
        "load_ts",
    )
    max_lateness = 6 * HOUR

    def __init__(self, lake: Lakehouse, inbox: str, rules: DataFrame) -> None:
        super().__init__(lake, inbox)
        self._counted = Table(lake, COUNTED_READINGS)
        self._hours = Mart(lake, LIVE_HOURS)
        self._rules = rules

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        on_time_df = stream_df.where(
            col("load_ts") <= col("ts_utc") + self.max_lateness
        )
        valid_df = get_valid_readings(on_time_df, self._rules)
        return valid_df.select(*SILVER_KEY, "value", "reading_id", "load_ts")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if has_batch(self._hours, batch_id):
            return
        new_df = deduplicate_batch(self._counted, batch_df, "reading_id", batch_id)
        (hours,) = new_df.agg(collect_set(hour_number("hour_utc"))).first()
        partials_df = new_df.select(
            *SILVER_KEY, lit(1), "value", "value", lit(batch_id)
        )
        total_count = F.sum("reading_count")
        merged_df = (
            repartition_by_day_range(
                self._hours.read_hours(hours).union(partials_df), "hour_utc", SILVER_KEY
            )
            .groupBy(*SILVER_KEY, RANGE)
            .agg(
                total_count.alias("reading_count"),
                (F.sum(F.expr("mean_value * reading_count")) / total_count).alias(
                    "mean_value"
                ),
                F.max("max_value").alias("max_value"),
                F.max("batch_id").alias("batch_id"),
            )
        )
        updated_df = merged_df.where(col("batch_id") == batch_id).drop(RANGE)
        self._hours.append(updated_df, rebalance=False, batch_id=batch_id)

    def result(self, days: Collection[date] | None = None) -> DataFrame:
        """Return the reading count, mean and maximum per station, pollutant and hour.

        If ``days`` is set, only those partitions are read.
        """
        return self._hours.read(days).drop("batch_id")


class LoadDedup(StreamJob):
    """Deduplicates records within each load, keeping restatements from other loads.

    Duplicates share a load timestamp, so a batch is only compared with existing rows in its load
    time range. Older loads are never reread, and no state is held in memory between batches.
    """

    name = "load_dedup"
    schema = DEDUPLICATED_READINGS.schema

    def __init__(self, lake: Lakehouse, inbox: str) -> None:
        super().__init__(lake, inbox)
        self._kept = Table(lake, DEDUPLICATED_READINGS)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.where(col("ts_utc").isNotNull())

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        key_cols = ["location_id", "sensor_id", "ts_utc", "load_ts"]
        deduplicated_df = batch_df.groupBy(*key_cols).agg(
            F.min("reading_id").alias("reading_id"),
            min_by(nan_as_null("raw_value"), "reading_id").alias("raw_value"),
        )
        self._kept.insert_new(deduplicated_df, key_cols, self._kept.time_span(batch_df))

    def result(self) -> DataFrame:
        """Return the deduplicated readings."""
        return self._kept.read()


class FeedHealth(StreamJob):
    """Tracks total, invalid and late row counts per load hour.

    Counts are additive, so each batch appends its own. Files may arrive out of order or with any
    delay.
    """

    name = "feed_health"
    schema = _reading_columns("parameter", "unit", "raw_value", "ts_utc", "load_ts")

    def __init__(self, lake: Lakehouse, inbox: str, rules: DataFrame) -> None:
        super().__init__(lake, inbox)
        self._counts = Table(lake, FEED_HEALTH)
        self._rules = rules

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if has_batch(self._counts, batch_id):
            return
        count_exprs = (count("*"), count_if(~is_valid()), count_if(is_late()))
        counts_df = (
            with_hour(convert_units(batch_df, self._rules), "load_ts", "load_hour")
            .groupBy("load_hour", "pollutant")
            .agg(
                *(
                    expr.alias(name)
                    for name, expr in zip(_LOAD_COUNTS, count_exprs, strict=True)
                )
            )
        )
        self._counts.append(counts_df, batch_id=batch_id)

    def result(self) -> DataFrame:
        """Return counts per load hour and pollutant; ``pollutant`` is null if no rule matched."""
        totals = [F.sum(name).alias(name) for name in _LOAD_COUNTS]
        return self._counts.read().groupBy("load_hour", "pollutant").agg(*totals)
