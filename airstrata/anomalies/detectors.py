"""Anomaly detectors for silver data that require no model training."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count_if,
    greatest,
    lead,
    lit,
    median,
    sqrt,
    stddev_samp,
    try_divide,
    when,
)

from airstrata.functions.clock import hour_number, month_of
from airstrata.functions.numeric import comparable, exceeds, sliding_count, sliding_sum
from airstrata.marts.aggregates import STATION_DAY_KEY
from airstrata.marts.series import prepare_series_window
from airstrata.operators.quantiles import exact_quantiles
from airstrata.silver.cleaning import SERIES, SILVER_KEY
from airstrata.stations.listings import with_station
from airstrata.storage.scratch import materialize

MIN_BASELINE_HOURS = 24
# Below these thresholds, in µg/m³, a series is effectively constant and scores are meaningless.
MIN_STANDARD_DEVIATION = 0.1
MIN_SPREAD = 1e-6
# The median absolute deviation of a normal distribution, in standard deviations.
MAD_PER_SIGMA = 0.6745
MIN_PEERS = 3


def rolling_zscore_outliers(
    silver_df: DataFrame, hours: int = 168, threshold: float = 4.0
) -> DataFrame:
    """Return rows more than ``threshold`` standard deviations from the mean of the preceding ``hours``.

    Baselines use running sums, which lose some precision. In the rare series where that error could
    affect the minimum standard deviation check, the standard deviation is recomputed directly.
    """
    indexed_df, series_window = prepare_series_window(silver_df)
    value = col("value")
    count = col("baseline_count")
    mean = col("baseline_mean")
    sums_df = indexed_df.withColumns(
        {
            "baseline_count": sliding_count(series_window, -hours, -1),
            "total": sliding_sum(value, series_window, -hours, -1),
            "squares": sliding_sum(value * value, series_window, -hours, -1),
        }
    )
    variance = try_divide(col("squares") - col("total") * mean, count - 1)
    stddev = col("baseline_sd")
    score = try_divide(value - mean, stddev)
    is_borderline = col("is_far") & (
        F.abs(stddev - MIN_STANDARD_DEVIATION) < MIN_SPREAD
    )
    exact_stddev = stddev_samp(value).over(series_window.rangeBetween(-hours, -1))
    return (
        sums_df.withColumn("baseline_mean", try_divide("total", count))
        .withColumn("baseline_sd", sqrt(greatest(variance, lit(0.0))))
        .withColumn(
            "is_far", (count >= MIN_BASELINE_HOURS) & exceeds(F.abs(score), threshold)
        )
        .withColumn(
            "remeasure", bool_or(is_borderline).over(Window.partitionBy(*SERIES))
        )
        .where(col("is_far") | col("remeasure"))
        .withColumn(
            "baseline_sd", when(col("remeasure"), exact_stddev).otherwise(stddev)
        )
        .where(col("is_far") & (stddev >= MIN_STANDARD_DEVIATION))
        .select(*SILVER_KEY, value, count, mean, stddev, score.alias("score"))
    )


def mad_outliers(silver_df: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Return outliers by modified z-score, relative to each series' monthly median.

    Medians are exact, since a series has at most 744 rows per month.
    """
    month_window = Window.partitionBy(*SERIES, "month_start")
    deviation = col("value") - col("median_value")
    return (
        silver_df.withColumn("month_start", month_of("day_utc"))
        .withColumn("hours", F.count("*").over(month_window))
        .withColumn("median_value", median("value").over(month_window))
        .withColumn("mad", median(F.abs(deviation)).over(month_window))
        .where((col("hours") >= MIN_BASELINE_HOURS) & (col("mad") >= MIN_SPREAD))
        .withColumn("score", try_divide(MAD_PER_SIGMA * deviation, "mad"))
        .where(exceeds(F.abs("score"), threshold))
        .select(*SILVER_KEY, "value", "median_value", "mad", "score")
    )


def flatlines(silver_df: DataFrame, min_hours: int = 6) -> DataFrame:
    """Detect stuck sensors that report an identical value for at least ``min_hours`` consecutive hours."""
    series_window = Window.partitionBy(*SERIES).orderBy("hour_utc")
    hour_no, value = col("hour_no"), col("value")

    def is_run_boundary(offset: int) -> Column:
        is_adjacent = lead(hour_no, offset).over(series_window) == hour_no + offset
        is_repeated = is_adjacent & (lead(value, offset).over(series_window) == value)
        return ~coalesce(is_repeated, lit(False))

    first_hour = F.max(when(col("opens"), col("hour_utc"))).over(series_window)
    return (
        silver_df.withColumn("hour_no", hour_number("hour_utc"))
        .withColumns({"opens": is_run_boundary(-1), "closes": is_run_boundary(1)})
        .withColumn("first_hour", first_hour)
        .where("closes")
        .withColumn("hour_count", hour_no - hour_number("first_hour") + 1)
        .where(col("hour_count") >= min_hours)
        .select(
            *SERIES,
            "first_hour",
            col("hour_utc").alias("last_hour"),
            "hour_count",
            "value",
        )
    )


def regional_outliers(
    station_days_df: DataFrame, snapshots_df: DataFrame, factor: float = 2.0
) -> DataFrame:
    """Return valid station days whose mean is outside ``1 / factor`` to ``factor`` times the regional median."""
    peer_key = ["region", "pollutant", "day_utc"]
    valid_days_df = station_days_df.where("is_valid_day").select(
        *STATION_DAY_KEY, "mean_value"
    )
    regional_df = with_station(valid_days_df, snapshots_df, "region").where(
        col("region").isNotNull()
    )
    regional_df = materialize(regional_df, "regional_days")
    medians_df = (
        exact_quantiles(regional_df, peer_key, "mean_value", {"peer_median": 0.5})
        .withColumnRenamed("value_count", "peer_count")
        .where((col("peer_count") >= MIN_PEERS) & (col("peer_median") > 0))
    )
    # Materialize first so that AQE can split the skewed join partitions of large regions.
    return (
        regional_df.join(materialize(medians_df, "peer_medians"), peer_key)
        .withColumn("ratio", col("mean_value") / col("peer_median"))
        .where(~comparable("ratio").between(1 / factor, factor))
        .select(
            *STATION_DAY_KEY,
            "region",
            "mean_value",
            "peer_count",
            "peer_median",
            "ratio",
        )
    )


def sigma_clipped_baselines(
    silver_df: DataFrame, sigmas: float = 4.0, max_passes: int = 10
) -> DataFrame:
    """Compute each series' mean and standard deviation after iterative sigma clipping.

    A large spike inflates the standard deviation and masks smaller outliers, so each pass recomputes
    the statistics from the remaining values. All passes share the same window partitioning and need
    only one shuffle in total. Passes after convergence are no-ops.
    """
    series_window = Window.partitionBy(*SERIES)
    inlier = col("kept")
    clipped_df = silver_df.select(
        *SERIES, col("value").alias("kept"), lit(0).alias("removed_in")
    )
    for pass_no in range(1, max_passes + 1):
        max_deviation = sigmas * stddev_samp(inlier).over(series_window) + MIN_SPREAD
        flagged_df = clipped_df.withColumn(
            "is_out", F.abs(inlier - avg(inlier).over(series_window)) > max_deviation
        )
        clipped_df = flagged_df.select(
            *SERIES,
            when(col("is_out"), None).otherwise(inlier).alias("kept"),
            when(col("is_out"), pass_no)
            .otherwise(col("removed_in"))
            .alias("removed_in"),
        )
    return clipped_df.groupBy(*SERIES).agg(
        F.count("*").alias("hour_count"),
        count_if(inlier.isNull()).alias("removed_count"),
        F.max("removed_in").alias("round_count"),
        avg(inlier).alias("kept_mean"),
        stddev_samp(inlier).alias("kept_sd"),
        F.max(inlier).alias("kept_max"),
    )
