"""Exceedances of the daily, annual and 8-hour concentration limits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    dayofyear,
    get,
    lit,
    make_date,
    min_by,
    sort_array,
    struct,
    unix_date,
    when,
    year,
)

from airstrata.functions.numeric import comparable, exceeds
from airstrata.marts.aggregates import STATION_DAY_KEY, hourly_mean
from airstrata.marts.series import trailing_means
from airstrata.operators.spans import aggregate_streaks
from airstrata.schemas import BIGINT, DATE, DOUBLE, INT, STRING, columns
from airstrata.silver.cleaning import SERIES
from airstrata.storage.tables import TableSpec

YEARLY_EXCEEDANCES = TableSpec(
    "gold_yearly_exceedances",
    columns(
        location_id=BIGINT,
        pollutant=STRING,
        year_utc=INT,
        valid_days=BIGINT,
        days_over=BIGINT,
        worst_mean=DOUBLE,
        breach_day=DATE,
    ),
)

# An 8-hour mean needs at least 75% coverage to be representative.
MIN_HOURS_PER_8H = 6


def flag_daily_exceedances(daily: DataFrame, limits: DataFrame) -> DataFrame:
    """Return valid station days for pollutants with a daily limit, adding an ``is_over`` flag."""
    valid_days = _with_limit(daily.where("is_valid_day"), limits, "daily_limit")
    is_over = exceeds(col("mean_value"), col("daily_limit"))
    return valid_days.withColumns({"is_over": is_over, "year_utc": year("day_utc")})


def yearly_exceedances(flagged_days: DataFrame) -> DataFrame:
    """Count exceedance days per series and year, and find the first one beyond ``allowed_days``."""
    exceedance_dates = sort_array(collect_list(when(col("is_over"), col("day_utc"))))
    return flagged_days.groupBy(*SERIES, "year_utc").agg(
        count("*").alias("valid_days"),
        count_if("is_over").alias("days_over"),
        F.max("mean_value").alias("worst_mean"),
        # The collected list is bounded at 366 dates per group.
        get(exceedance_dates, F.max("allowed_days")).alias("breach_day"),
    )


def episodes(flagged_days: DataFrame) -> DataFrame:
    """Find smog episodes: runs of consecutive calendar days over the limit."""
    peak_sort_key = struct(-comparable("mean_value"), "day_utc")
    return aggregate_streaks(
        flagged_days.where("is_over"),
        SERIES,
        unix_date("day_utc"),
        F.min("day_utc").alias("first_day"),
        F.max("day_utc").alias("last_day"),
        count("*").alias("day_count"),
        avg("mean_value").alias("mean_value"),
        F.max("mean_value").alias("peak_mean"),
        min_by("day_utc", peak_sort_key).alias("peak_day"),
    )


def annual_means(silver: DataFrame, limits: DataFrame) -> DataFrame:
    """Compare each series' annual mean with the annual limit and report its data coverage."""
    hours_in_year = 24 * dayofyear(make_date("year_utc", lit(12), lit(31)))
    yearly = silver.groupBy(*SERIES, year("day_utc").alias("year_utc")).agg(
        *hourly_mean()
    )
    return _with_limit(yearly, limits, "annual_limit").select(
        *SERIES,
        "year_utc",
        "hour_count",
        (col("hour_count") / hours_in_year).alias("coverage"),
        "mean_value",
        "annual_limit",
        exceeds(col("mean_value"), col("annual_limit")).alias("exceeded"),
    )


def daily_8h_maxima(silver: DataFrame, limits: DataFrame) -> DataFrame:
    """Compare each day's maximum rolling 8-hour mean with the 8-hour limit.

    Each window is assigned to the day of its last hour.
    """
    daily = (
        trailing_means(silver, [8])
        .where(col("count_8h") >= MIN_HOURS_PER_8H)
        .groupBy(*STATION_DAY_KEY)
        .agg(count("*").alias("mean_count"), F.max("mean_8h").alias("max_8h_mean"))
    )
    exceeded = exceeds(col("max_8h_mean"), col("limit_8h"))
    return _with_limit(daily, limits, "limit_8h").select(
        *daily.columns, exceeded.alias("exceeded")
    )


def filter_pollutants_with_limit(
    df: DataFrame, limits: DataFrame, limit_col: str
) -> DataFrame:
    """Keep rows whose pollutant has a non-null ``limit_col`` in ``limits``.

    Applying this to the unit rules drops the other pollutants' readings before any shuffle.
    """
    return df.join(limits.where(col(limit_col).isNotNull()), "pollutant", "left_semi")


def _with_limit(df: DataFrame, limits: DataFrame, limit_col: str) -> DataFrame:
    return df.join(limits.where(col(limit_col).isNotNull()), "pollutant")
