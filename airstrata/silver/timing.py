"""Event time and load time analysis: DST transitions and late-arriving data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from airstrata.functions import clock
from airstrata.functions.clock import HOUR, LOCAL_ZONE, MINUTE
from airstrata.operators.dedup import deduplicate
from airstrata.operators.quantiles import histogram_quantile
from airstrata.operators.spans import aggregate_streaks

# How long after the end of its hour a reading may arrive without being late.
GRACE_PERIOD = HOUR


def is_late() -> Column:
    """Check whether a reading arrived too late for the run that loads its ``hour_utc``."""
    return col("load_ts") >= col("hour_utc") + (HOUR + GRACE_PERIOD)


def resolve_local_times(readings: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Derive UTC from each reading's local timestamp and flag unreliable conversions.

    A local time is a ``gap`` if a DST transition skipped it and ``ambiguous`` if it occurred twice.
    The source's UTC timestamp takes precedence; ``mismatch`` flags rows where the two disagree.
    """
    local_ts = col("ts_local")
    return (
        deduplicate(readings, "reading_id", "location_id", "ts_utc", "ts_local")
        .withColumn("derived_utc", clock.to_utc(local_ts, zone))
        .select(
            "reading_id",
            "location_id",
            coalesce(clock.classify_local_time(local_ts, zone), lit("missing")).alias(
                "clock_kind"
            ),
            "derived_utc",
            coalesce("ts_utc", "derived_utc").alias("resolved_utc"),
            coalesce(clock.to_local("ts_utc", zone) != local_ts, lit(False)).alias(
                "mismatch"
            ),
        )
    )


def monthly_lateness(readings: DataFrame) -> DataFrame:
    """Compute late reading counts and lag in minutes for each station and month.

    The exact median comes from a histogram of the lag in minutes, whose size is bounded by the
    time range rather than the number of readings.
    """
    group_cols = ["location_id", "month_start"]
    lag, count = col("lag"), col("count")
    late_lag = when(lag >= GRACE_PERIOD / MINUTE, lag)
    histogram = (
        _timestamped_readings(readings)
        .withColumn("lag", clock.elapsed(col("hour_utc") + HOUR, "load_ts", MINUTE))
        .groupBy("location_id", clock.month_of("hour_utc").alias("month_start"), "lag")
        .count()
        .withColumn("late", when(late_lag.isNotNull(), count).otherwise(0))
    )
    window = Window.partitionBy(*group_cols)
    cumulative = histogram.withColumns(
        {
            "through": F.sum("late").over(window.orderBy(lag)),
            "total": F.sum("late").over(window),
        }
    )
    median = histogram_quantile(late_lag, col("through"), col("total"), 0.5)
    return cumulative.groupBy(*group_cols).agg(
        F.sum(count).alias("reading_count"),
        F.sum("late").alias("late_count"),
        (F.sum("late") / F.sum(count)).alias("late_share"),
        F.max(lag).alias("max_lag_minutes"),
        median.alias("median_late_minutes"),
    )


def late_windows(readings: DataFrame) -> DataFrame:
    """Merge each station's consecutive hours with late data into ranges for reprocessing."""
    late_hours = (
        _timestamped_readings(readings)
        .where(is_late())
        .groupBy("location_id", "hour_utc")
        .agg(F.count("*").alias("late_count"), F.max("load_ts").alias("last_load_ts"))
    )
    return aggregate_streaks(
        late_hours,
        ["location_id"],
        clock.hour_number("hour_utc"),
        F.min("hour_utc").alias("window_start"),
        (F.max("hour_utc") + HOUR).alias("window_end"),
        F.sum("late_count").alias("late_count"),
        F.max("last_load_ts").alias("last_load_ts"),
    )


def _timestamped_readings(readings: DataFrame) -> DataFrame:
    """Return the distinct readings with a non-null timestamp, including invalid readings."""
    timestamped = clock.with_hour(readings.where(col("ts_utc").isNotNull()), "ts_utc")
    return deduplicate(timestamped, "reading_id", "location_id", "hour_utc", "load_ts")
