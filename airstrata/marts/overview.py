"""Station overview mart for the dashboard."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, max_by

from airstrata.functions.clock import DAY, within
from airstrata.functions.numeric import exceeds
from airstrata.marts.aggregates import (
    MIN_HOURS_PER_DAY,
    STATION_DAY_KEY,
    hourly_mean,
    pooled_mean,
)
from airstrata.schemas import BIGINT, DOUBLE, STRING, TIMESTAMP, columns
from airstrata.silver.cleaning import SERIES
from airstrata.stations.listings import with_station
from airstrata.storage.tables import TableSpec

OVERVIEW_DAYS = 30
STATION_OVERVIEW = TableSpec(
    "gold_station_overview",
    columns(
        location_id=BIGINT,
        pollutant=STRING,
        station_name=STRING,
        region=STRING,
        hour_count=BIGINT,
        mean_value=DOUBLE,
        last_hour=TIMESTAMP,
        last_value=DOUBLE,
        days_over=BIGINT,
    ),
)


def station_overview(
    silver: DataFrame, snapshots: DataFrame, limits: DataFrame, as_of: datetime
) -> DataFrame:
    """Return each series' mean, latest value and exceedance days for the 30 days before ``as_of``."""
    daily = (
        silver.where(within("hour_utc", as_of - OVERVIEW_DAYS * DAY, as_of))
        .groupBy(*STATION_DAY_KEY)
        .agg(
            *hourly_mean(),
            F.max("hour_utc").alias("last_hour"),
            max_by("value", "hour_utc").alias("last_value"),
        )
    )
    is_valid_day = col("hour_count") >= MIN_HOURS_PER_DAY
    is_over = is_valid_day & exceeds(col("mean_value"), col("daily_limit"))
    series = (
        daily.join(limits, "pollutant", "left")
        .groupBy(*SERIES)
        .agg(
            *pooled_mean(),
            F.max("last_hour").alias("last_hour"),
            max_by("last_value", "last_hour").alias("last_value"),
            count_if(is_over).alias("days_over"),
        )
    )
    enriched = with_station(series, snapshots, "station_name", "region")
    return enriched.select(*STATION_OVERVIEW.schema.names)
