"""Ozone versus nitrogen dioxide: heavy traffic emissions deplete ozone through titration."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    covar_pop,
    expr,
    floor,
    last,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from airstrata.functions.clock import HOUR, LOCAL_ZONE, elapsed, local_hour, month_of
from airstrata.schemas import BIGINT, DATE, DOUBLE, columns
from airstrata.storage.tables import TableSpec

OZONE_FITS = TableSpec(
    "gold_ozone_fits",
    columns(
        location_id=BIGINT,
        pair_count=BIGINT,
        mean_o3=DOUBLE,
        mean_no2=DOUBLE,
        correlation=DOUBLE,
        slope=DOUBLE,
        intercept=DOUBLE,
    ),
)
_GASES = ("o3", "no2")
_MOMENTS = {"mean": avg, "var": var_pop, "min": F.min, "max": F.max}
PAIR_MOMENTS = TableSpec(
    "partial_pair_moments",
    columns(
        location_id=BIGINT,
        month_start=DATE,
        pair_count=BIGINT,
        covariance=DOUBLE,
        **{f"{moment}_{gas}": DOUBLE for gas in _GASES for moment in _MOMENTS},
    ),
    monthly_by="month_start",
)

MIN_PAIRS_FOR_FIT = 3
# Inclusive range of local hours that count as daytime.
DAYTIME = (8, 19)


def hourly_pairs(silver: DataFrame, time_zone: str = LOCAL_ZONE) -> DataFrame:
    """Pivot readings to ``o3_value`` and ``no2_value``, keeping station hours that have both."""
    return (
        _filter_o3_no2(silver)
        .groupBy("location_id", "hour_utc")
        .agg(
            F.max(_when_pollutant("o3")).alias("o3_value"),
            F.max(_when_pollutant("no2")).alias("no2_value"),
        )
        .dropna()
        .withColumn("local_hour", local_hour("hour_utc", time_zone))
    )


def monthly_moments(pairs: DataFrame) -> DataFrame:
    """Aggregate ``hourly_pairs`` by station and month into the statistics ``station_fits`` needs."""
    return pairs.groupBy("location_id", month_of("hour_utc").alias("month_start")).agg(
        count("*").alias("pair_count"),
        covar_pop("o3_value", "no2_value").alias("covariance"),
        *(
            agg_func(f"{gas}_value").alias(f"{moment}_{gas}")
            for gas in _GASES
            for moment, agg_func in _MOMENTS.items()
        ),
    )


def station_fits(moments: DataFrame) -> DataFrame:
    """Fit a least-squares regression of ozone on nitrogen dioxide for each station.

    The correlation, slope and intercept are null if there are too few pairs or either gas has zero
    variance.
    """
    weight = col("pair_count")
    window = Window.partitionBy("location_id")

    def deviation(mean: str) -> Column:
        """Return the monthly mean minus the station's overall mean."""
        return col(mean) - F.sum(weight * col(mean)).over(window) / F.sum(weight).over(
            window
        )

    def weighted_mean(monthly_stat: Column) -> Column:
        return F.sum(weight * monthly_stat) / F.sum(weight)

    o3_varies, no2_varies = (
        F.min(f"min_{gas}") < F.max(f"max_{gas}") for gas in _GASES
    )
    can_fit = (F.sum(weight) >= MIN_PAIRS_FOR_FIT) & o3_varies & no2_varies
    mean_o3, mean_no2 = (weighted_mean(col(f"mean_{gas}")) for gas in _GASES)
    var_o3, var_no2 = (
        weighted_mean(expr(f"var_{gas} + shift_{gas} * shift_{gas}")) for gas in _GASES
    )
    covariance = when(can_fit, weighted_mean(expr("covariance + shift_o3 * shift_no2")))
    slope = try_divide(covariance, var_no2)
    with_deviations = moments.withColumns(
        {f"shift_{gas}": deviation(f"mean_{gas}") for gas in _GASES}
    )
    return with_deviations.groupBy("location_id").agg(
        F.sum(weight).alias("pair_count"),
        mean_o3.alias("mean_o3"),
        mean_no2.alias("mean_no2"),
        try_divide(covariance, sqrt(var_o3 * var_no2)).alias("correlation"),
        slope.alias("slope"),
        (mean_o3 - slope * mean_no2).alias("intercept"),
    )


def titration_curve(pairs: DataFrame, bin_width: int = 10) -> DataFrame:
    """Compute mean ozone per nitrogen dioxide bin, separately for day and night."""
    day_part = when(col("local_hour").between(*DAYTIME), "day").otherwise("night")
    no2_bin = (floor(col("no2_value") / bin_width) * bin_width).cast("int")
    return pairs.groupBy(day_part.alias("day_part"), no2_bin.alias("no2_bin")).agg(
        count("*").alias("pair_count"),
        count_distinct("location_id").alias("station_count"),
        avg("no2_value").alias("mean_no2"),
        avg("o3_value").alias("mean_o3"),
    )


def with_earlier_no2(silver: DataFrame) -> DataFrame:
    """Join each ozone row to the station's latest nitrogen dioxide row from an earlier hour.

    This as-of join is a single ordered scan of both series. Ozone sorts first within each hour, so
    it never matches nitrogen dioxide from the same hour.
    """
    is_no2 = col("pollutant") == "no2"
    window = Window.partitionBy("location_id").orderBy("hour_utc", is_no2)
    forward_filled = _filter_o3_no2(silver).withColumns(
        {
            "no2_hour": last(_when_pollutant("no2", "hour_utc"), ignorenulls=True).over(
                window
            ),
            "no2_value": last(_when_pollutant("no2"), ignorenulls=True).over(window),
        }
    )
    return forward_filled.where(~is_no2).select(
        "location_id",
        "hour_utc",
        col("value").alias("o3_value"),
        "no2_hour",
        "no2_value",
        elapsed("no2_hour", "hour_utc", HOUR).alias("age_hours"),
    )


def _filter_o3_no2(silver: DataFrame) -> DataFrame:
    return silver.where(col("pollutant").isin("o3", "no2"))


def _when_pollutant(pollutant: str, column: str = "value") -> Column:
    return when(col("pollutant") == pollutant, col(column))
