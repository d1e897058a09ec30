"""Data quality metrics: counts of clean and quarantined readings, with rejection reasons.

Each series hour with valid readings yields exactly one clean reading. Counting those hours
therefore gives the clean count without determining which reading survives deduplication.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    create_map,
    explode,
    isnan,
    lit,
    try_divide,
    when,
)

from airstrata.functions.clock import HOUR, to_day, distinct_hours_of_day, elapsed
from airstrata.operators.dedup import deduplicate
from airstrata.silver.cleaning import SERIES, is_valid
from airstrata.silver.quarantine import DUPLICATE
from airstrata.silver.timing import is_late


def daily_outcomes(converted: DataFrame) -> DataFrame:
    """Count readings per day, pollutant and outcome: ``clean`` or the first rejection reason."""
    value = col("value")
    group_key = ["day_utc", "pollutant"]
    rejection_reason = (
        when(col("ts_utc").isNull(), "no_time")
        .when(col("pollutant").isNull(), "no_rule")
        .when(value.isNull() | isnan(value), "null_value")
        .when(value < 0, "negative")
        .when(value > col("max_plausible"), "implausible")
    )
    classified = converted.select(
        "reading_id",
        coalesce("day_utc", to_day("load_ts")).alias("day_utc"),
        coalesce("pollutant", lit("unknown")).alias("pollutant"),
        rejection_reason.alias("fault"),
    )
    counts = classified.distinct().groupBy(*group_key, "fault").count()
    clean_counts = (
        _covered_days(converted).groupBy(*group_key).agg(F.sum("hours").alias("hours"))
    )

    total = col("count")
    clean_count = col("hours")
    count = col("reading_count")
    valid_outcomes = create_map(
        lit("clean"), clean_count, lit(DUPLICATE), total - clean_count
    )
    outcomes = when(col("fault").isNull(), valid_outcomes).otherwise(
        create_map("fault", total)
    )
    return (
        counts.join(clean_counts, group_key, "left")
        .select(*group_key, explode(outcomes).alias("outcome", "reading_count"))
        .where(count > 0)
        .withColumn("share", count / F.sum(count).over(Window.partitionBy(*group_key)))
    )


def station_scorecard(converted: DataFrame) -> DataFrame:
    """Return each station's invalid, duplicate and late counts, and completeness while active."""
    flagged = converted.withColumns({"is_valid": is_valid(), "is_late": is_late()})
    counts = (
        deduplicate(flagged, "reading_id", "location_id", "is_valid", "is_late")
        .groupBy("location_id")
        .agg(
            F.count("*").alias("reading_count"),
            count_if("is_valid").alias("valid"),
            count_if("is_late").alias("late_count"),
        )
    )
    span_hours = elapsed(F.min("first_hour"), F.max("last_hour"), HOUR) + 1
    coverage = (
        _covered_days(converted)
        .groupBy(*SERIES)
        .agg(F.sum("hours").alias("hours"), span_hours.alias("span"))
        .groupBy("location_id")
        .agg(
            F.sum("hours").alias("silver_count"),
            F.count("*").alias("pollutant_count"),
            F.sum("span").alias("expected_hours"),
        )
    )
    reading_count = col("reading_count")
    valid_count = col("valid")
    stations = counts.join(coverage, "location_id", "left").fillna(0)
    return stations.select(
        "location_id",
        "reading_count",
        (reading_count - valid_count).alias("invalid_count"),
        (valid_count - col("silver_count")).alias("duplicate_count"),
        "silver_count",
        "late_count",
        (valid_count / reading_count).alias("valid_share"),
        "pollutant_count",
        "expected_hours",
        try_divide("silver_count", "expected_hours").alias("completeness"),
    )


def reconcile(
    readings: DataFrame, silver: DataFrame, quarantine: DataFrame
) -> DataFrame:
    """Count each layer independently per load day and check that all input is accounted for."""

    def count_by_load_day(df: DataFrame, **counts: Column) -> DataFrame:
        aggregates = [count.alias(name) for name, count in counts.items()]
        return df.groupBy(to_day("load_ts").alias("load_day")).agg(*aggregates)

    row_count = F.count("*")
    is_duplicate = col("reasons") == DUPLICATE
    repeat_count = row_count - count_distinct("reading_id")
    quarantine_counts = count_by_load_day(
        quarantine,
        duplicate_rows=count_if(is_duplicate),
        invalid_rows=count_if(~is_duplicate),
    )
    accounted_rows = sum(
        map(col, ("repeated_rows", "silver_rows", "duplicate_rows", "invalid_rows"))
    )
    return (
        count_by_load_day(readings, input_rows=row_count, repeated_rows=repeat_count)
        .join(count_by_load_day(silver, silver_rows=row_count), "load_day", "full")
        .join(quarantine_counts, "load_day", "full")
        .fillna(0)
        .withColumn("balanced", col("input_rows") == accounted_rows)
    )


def _covered_days(converted: DataFrame) -> DataFrame:
    """Return the count of valid ``hours`` and the first and last valid hour per series and day."""
    return (
        converted.where(is_valid())
        .groupBy(*SERIES, "day_utc")
        .agg(
            distinct_hours_of_day("hour_utc").alias("hours"),
            F.min("hour_utc").alias("first_hour"),
            F.max("hour_utc").alias("last_hour"),
        )
    )
