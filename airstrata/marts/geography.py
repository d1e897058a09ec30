"""Geographic air quality aggregates and rankings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, rank, when, year

from airstrata.functions.numeric import comparable
from airstrata.marts.aggregates import hourly_mean, mean_aggregates_for, pooled_mean
from airstrata.schemas import BIGINT, DOUBLE, INT, STRING, columns
from airstrata.silver.cleaning import SERIES
from airstrata.stations.listings import UNKNOWN_PLACE, with_station
from airstrata.storage.tables import TableSpec

REGION_RANKS = TableSpec(
    "gold_region_ranks",
    columns(
        pollutant=STRING,
        year_utc=INT,
        region=STRING,
        station_count=BIGINT,
        hour_count=BIGINT,
        mean_value=DOUBLE,
        dirtiest_rank=INT,
        cleanest_rank=INT,
    ),
)


def rank_regions(silver: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Rank regions by yearly mean, both descending and ascending.

    Stations without a region are excluded. ``silver`` also accepts daily gold aggregates.
    """
    regions = (
        _regional_station_years(silver, snapshots)
        .groupBy("pollutant", "year_utc", "region")
        .agg(count("*").alias("station_count"), *pooled_mean())
    )
    window = Window.partitionBy("pollutant", "year_utc")
    mean = comparable("mean_value")
    return regions.withColumns(
        {
            "dirtiest_rank": rank().over(window.orderBy(mean.desc())),
            "cleanest_rank": rank().over(window.orderBy(mean)),
        }
    )


def regional_site_means(
    silver: DataFrame, snapshots: DataFrame, sites: DataFrame
) -> DataFrame:
    """Compute each region's yearly mean, both weighted equally by site and weighted by hour count.

    A site with three monitors counts three times in ``hourly_mean`` but once in ``site_mean``.
    A site that spans a border counts in each region, using only its stations in that region.
    """
    region_year_key = ["pollutant", "year_utc", "region"]
    site_years = (
        _regional_station_years(silver, snapshots)
        .join(sites, "location_id")
        .groupBy(*region_year_key, "site_id")
        .agg(count("*").alias("station_count"), *pooled_mean())
    )
    regions = site_years.groupBy(*region_year_key).agg(
        count("*").alias("site_count"),
        F.sum("station_count").alias("station_count"),
        *pooled_mean(),
        avg("mean_value").alias("site_mean"),
    )
    return regions.withColumnRenamed("mean_value", "hourly_mean")


def rollup_by_geography(silver: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Aggregate at station, city, region and network level, as identified by ``geo_level``."""
    hierarchy = ["region", "city", "location_id"]
    series = silver.groupBy(*SERIES).agg(
        *hourly_mean(), F.max("value").alias("max_value")
    )
    enriched = with_station(series, snapshots, "region", "city")
    grouping_sets = [
        ["pollutant", *hierarchy[:depth]] for depth in range(len(hierarchy) + 1)
    ]
    rollup = (
        enriched.fillna(UNKNOWN_PLACE, ["region", "city"])
        .groupingSets(grouping_sets, "pollutant", *hierarchy)
        .agg(
            count("*").alias("station_count"),
            *pooled_mean(),
            F.max("max_value").alias("max_value"),
        )
    )
    level = (
        when(col("region").isNull(), "total")
        .when(col("city").isNull(), "region")
        .when(col("location_id").isNull(), "city")
        .otherwise("station")
    )
    return rollup.select("pollutant", level.alias("geo_level"), *rollup.columns[1:])


def _regional_station_years(silver: DataFrame, snapshots: DataFrame) -> DataFrame:
    yearly = silver.groupBy(*SERIES, year("day_utc").alias("year_utc")).agg(
        *mean_aggregates_for(silver)
    )
    return with_station(yearly, snapshots, "region").where(col("region").isNotNull())
