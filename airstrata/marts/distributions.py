"""Network-wide percentiles of hourly values."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    lpad,
    percentile_approx,
    year,
)

from airstrata.functions.clock import month_of
from airstrata.operators.quantiles import exact_quantiles

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p98": 0.98}


def monthly_percentiles(
    silver: DataFrame, percentiles: Mapping[str, float] = PERCENTILES
) -> DataFrame:
    """Compute exact percentiles, minimum and maximum per pollutant and month."""
    with_month = silver.withColumn("month_start", month_of("day_utc"))
    probabilities = {"min_value": 0.0, **percentiles, "max_value": 1.0}
    quantiles = exact_quantiles(
        with_month, ["pollutant", "month_start"], "value", probabilities
    )
    return quantiles.withColumnRenamed("value_count", "hour_count")


def approx_percentiles(
    silver: DataFrame,
    percentiles: Mapping[str, float] = PERCENTILES,
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate percentiles per pollutant for each year and ``all`` time, using mergeable sketches.

    An estimate's rank is off by at most ``rank_error`` times the number of values.
    """
    estimates = percentile_approx(
        "value", list(percentiles.values()), round(1 / rank_error)
    )
    periods = (
        silver.withColumn("year_utc", year("day_utc"))
        .groupingSets(
            [["pollutant", "year_utc"], ["pollutant"]], "pollutant", "year_utc"
        )
        .agg(count("*").alias("hour_count"), estimates.alias("estimates"))
    )
    return periods.select(
        "pollutant",
        coalesce(lpad(col("year_utc").cast("string"), 4, "0"), lit("all")).alias(
            "period"
        ),
        "hour_count",
        *(
            col("estimates")[index].alias(name)
            for index, name in enumerate(percentiles)
        ),
    )
