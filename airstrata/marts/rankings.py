"""Station and city rankings, computed without sorting an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_distinct,
    count_if,
    dense_rank,
    desc,
    explode,
    floor,
    lit,
    posexplode_outer,
    when,
    zeroifnull,
)

from airstrata.functions.clock import month_of
from airstrata.functions.numeric import comparable
from airstrata.functions.text import normalize_place_name
from airstrata.marts.aggregates import hourly_mean
from airstrata.operators.running import with_position
from airstrata.silver.cleaning import SERIES
from airstrata.stations.listings import UNKNOWN_PLACE, with_station

RANK_PARTITION_KEY = ["pollutant", "year_utc"]
MIN_HOURS_FOR_RANKING = 24


def rank_stations(flagged_days: DataFrame) -> DataFrame:
    """Rank stations by exceedance days in descending order, per pollutant and year."""
    stations = flagged_days.groupBy(*RANK_PARTITION_KEY, "location_id").agg(
        count_if("is_over").alias("days_over")
    )
    indexed = with_position(
        stations, RANK_PARTITION_KEY, [desc("days_over"), "location_id"]
    )
    return _with_ranks(indexed).select(
        *stations.columns,
        col("rank").alias("station_rank"),
        col("dense_rank").alias("dense_station_rank"),
        _ntile(col("position"), col("group_size"), tiles=4).alias("quartile"),
    )


def rank_cities(flagged_days: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Rank cities by the number of days on which any of their stations exceeded the limit.

    Cities are keyed by region and city name, both normalized for case and surrounding whitespace.
    """
    city_key = ["region", "city"]
    # Each set is bounded by the 366 days of a year.
    days_over = collect_set(when(col("is_over"), col("day_utc")))
    stations = flagged_days.groupBy(*RANK_PARTITION_KEY, "location_id").agg(
        days_over.alias("days")
    )
    cities = (
        with_station(stations, snapshots, *city_key)
        .withColumns(
            {col_name: normalize_place_name(col_name) for col_name in city_key}
        )
        .dropna(subset=city_key)
        .select(
            *RANK_PARTITION_KEY,
            *city_key,
            posexplode_outer("days").alias("day_no", "day"),
        )
        .groupBy(*RANK_PARTITION_KEY, *city_key)
        .agg(
            count_if(zeroifnull("day_no") == 0).alias("station_count"),
            count_distinct("day").alias("days_over"),
        )
    )
    return _with_ranks(cities).select(*cities.columns, col("rank").alias("city_rank"))


def extreme_stations(
    silver: DataFrame, snapshots: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the stations with the highest and lowest all-time means for each pollutant."""
    candidates = _eligible_stations(silver).withColumn(
        "side", explode(lit(["dirtiest", "cleanest"]))
    )
    mean = comparable("mean_value")
    sort_key = when(col("side") == "dirtiest", -mean).otherwise(mean)
    top_stations = _top_n_per_group(candidates, ["pollutant", "side"], sort_key, top_n)
    return with_station(top_stations, snapshots, "station_name").select(
        "pollutant",
        "side",
        "place",
        "location_id",
        "station_name",
        "hour_count",
        "mean_value",
    )


def worst_per_region(
    silver: DataFrame, snapshots: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the stations with the highest means per region, pollutant and month."""
    partition_cols = ["region", "pollutant", "month_start"]
    monthly_means = _eligible_stations(silver, month_of("day_utc").alias("month_start"))
    enriched = with_station(monthly_means, snapshots, "region").fillna(
        {"region": UNKNOWN_PLACE}
    )
    top_stations = _top_n_per_group(
        enriched, partition_cols, -comparable("mean_value"), top_n
    )
    return top_stations.select(
        *partition_cols, "place", "location_id", "hour_count", "mean_value"
    )


def _eligible_stations(silver: DataFrame, *period_cols: Column) -> DataFrame:
    means = silver.groupBy(*SERIES, *period_cols).agg(*hourly_mean())
    return means.where(col("hour_count") >= MIN_HOURS_FOR_RANKING)


def _top_n_per_group(
    stations: DataFrame, partition_cols: Sequence[str], sort_key: Column, top_n: int
) -> DataFrame:
    """Return the first ``top_n`` stations per group. Spark pushes the limit down to each task."""
    row_number = F.row_number().over(
        Window.partitionBy(*partition_cols).orderBy(sort_key, "location_id")
    )
    return stations.withColumn("place", row_number).where(col("place") <= top_n)


def _with_ranks(df: DataFrame) -> DataFrame:
    """Add ``rank`` and ``dense_rank`` from a histogram of ``days_over`` (at most 367 values)."""
    window = Window.partitionBy(*RANK_PARTITION_KEY).orderBy(desc("days_over"))
    preceding_count = F.sum("count").over(window) - col("count")
    ranks = (
        df.groupBy(*RANK_PARTITION_KEY, "days_over")
        .count()
        .withColumns(
            {
                "rank": (preceding_count + 1).cast("int"),
                "dense_rank": dense_rank().over(window),
            }
        )
    )
    return df.join(ranks, [*RANK_PARTITION_KEY, "days_over"])


def _ntile(position: Column, group_size: Column, tiles: int) -> Column:
    """Compute SQL ``ntile`` from a zero-based position. The first tiles absorb any remainder."""
    base_size = floor(group_size / tiles)
    remainder = group_size % tiles
    in_large_tile = position < remainder * (base_size + 1)
    tile = when(in_large_tile, position / (base_size + 1)).otherwise(
        (position - remainder) / base_size
    )
    return (floor(tile) + 1).cast("int")
