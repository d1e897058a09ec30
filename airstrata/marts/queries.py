"""Analytics report queries. Each takes a SparkSession and the input data directory."""

from pyspark.sql import DataFrame, SparkSession

from airstrata.marts import (
    aggregates,
    cycles,
    distributions,
    exceedances,
    geography,
    network,
    ozone,
    rankings,
    series,
)
from airstrata.silver.cleaning import (
    SILVER_KEY,
    keep_latest,
    silver_from_inputs,
    valid_readings_from_inputs,
    get_valid_readings,
)
from airstrata.sources.inputs import Inputs
from airstrata.stations.sites import group_into_sites
from airstrata.storage.lakehouse import Lakehouse
from airstrata.storage.tables import Table


def station_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all sensors and sub-hourly readings per station, pollutant and hour."""
    return aggregates.station_hours(valid_readings_from_inputs(Inputs(spark, data_dir)))


def station_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily aggregates per station and pollutant on the fly, without the quality gate."""
    return aggregates.station_days(silver_from_inputs(Inputs(spark, data_dir)))


def station_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly aggregates per station and pollutant."""
    return aggregates.station_months(station_daily(spark, data_dir))


def annual_mean_vs_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's annual means with the annual limits."""
    inputs = Inputs(spark, data_dir)
    silver = _silver_for_limit(inputs, "annual_limit")
    return exceedances.annual_means(silver, inputs.pollutant_limits)


def exceedance_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exceedance days per year and find when each station exhausted its allowance."""
    return exceedances.yearly_exceedances(_daily_exceedances(Inputs(spark, data_dir)))


def exceedance_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find smog episodes: consecutive days on which a station exceeded the daily limit."""
    return exceedances.episodes(_daily_exceedances(Inputs(spark, data_dir)))


def ozone_8h_exceedances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's maximum rolling 8-hour mean with the 8-hour limit."""
    inputs = Inputs(spark, data_dir)
    return exceedances.daily_8h_maxima(
        _silver_for_limit(inputs, "limit_8h"), inputs.pollutant_limits
    )


def station_exceedance_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stations by number of exceedance days, per pollutant and year."""
    return rankings.rank_stations(_daily_exceedances(Inputs(spark, data_dir)))


def city_exceedance_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by the number of days on which any of their stations exceeded the daily limit."""
    inputs = Inputs(spark, data_dir)
    return rankings.rank_cities(_daily_exceedances(inputs), inputs.station_snapshots)


def dirtiest_cleanest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most and ten least polluted stations for each pollutant."""
    inputs = Inputs(spark, data_dir)
    return rankings.extreme_stations(
        silver_from_inputs(inputs), inputs.station_snapshots
    )


def top_stations_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most polluted stations per region, pollutant and month."""
    inputs = Inputs(spark, data_dir)
    return rankings.worst_per_region(
        silver_from_inputs(inputs), inputs.station_snapshots
    )


def region_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regions by pollution level, per pollutant and year."""
    inputs = Inputs(spark, data_dir)
    return geography.rank_regions(silver_from_inputs(inputs), inputs.station_snapshots)


def region_site_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly regional means, treating co-located stations as a single site."""
    inputs = Inputs(spark, data_dir)
    snapshots = inputs.station_snapshots
    return geography.regional_site_means(
        silver_from_inputs(inputs), snapshots, group_into_sites(snapshots)
    )


def geo_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up metrics to station, city, region and network level in one result."""
    inputs = Inputs(spark, data_dir)
    return geography.rollup_by_geography(
        silver_from_inputs(inputs), inputs.station_snapshots
    )


def seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare winter and summer levels per region and pollutant."""
    inputs = Inputs(spark, data_dir)
    return cycles.compare_winter_summer(
        silver_from_inputs(inputs), inputs.station_snapshots
    )


def diurnal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each pollutant by local hour for weekdays and weekends, and flag the peak."""
    return cycles.daily_cycle(silver_from_inputs(Inputs(spark, data_dir)))


def o3_no2_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair ozone and nitrogen dioxide values by station and hour."""
    return ozone.hourly_pairs(silver_from_inputs(Inputs(spark, data_dir)))


def o3_no2_relation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how strongly nitrogen dioxide suppresses ozone at each station."""
    return ozone.station_fits(ozone.monthly_moments(o3_no2_pairs(spark, data_dir)))


def o3_by_no2_bin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean ozone per nitrogen dioxide bin, separately for day and night."""
    return ozone.titration_curve(o3_no2_pairs(spark, data_dir))


def o3_with_earlier_no2(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each ozone value to the station's latest earlier nitrogen dioxide value."""
    return ozone.with_earlier_no2(silver_from_inputs(Inputs(spark, data_dir)))


def latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest and previous values per station and pollutant."""
    return series.latest_with_previous(silver_from_inputs(Inputs(spark, data_dir)))


def rolling_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 8-hour and 24-hour means for every silver row."""
    silver = silver_from_inputs(Inputs(spark, data_dir)).select(*SILVER_KEY, "value")
    return series.trailing_means(silver, [8, 24])


def value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and upper percentiles per pollutant and month."""
    return distributions.monthly_percentiles(
        silver_from_inputs(Inputs(spark, data_dir))
    )


def value_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate yearly and all-time percentiles for each pollutant."""
    return distributions.approx_percentiles(silver_from_inputs(Inputs(spark, data_dir)))


def network_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily counts of active stations and sensors, and of 30-day active stations."""
    return network.daily_counts(valid_readings_from_inputs(Inputs(spark, data_dir)))


def distinct_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and all-time distinct counts from stored daily sketches."""
    sketch_table = Table(Lakehouse.scratch(spark, "sketches"), network.DAILY_SKETCHES)
    sketch_table.overwrite(
        network.daily_sketches(valid_readings_from_inputs(Inputs(spark, data_dir)))
    )
    return network.approx_distinct_counts(sketch_table.read())


def _silver_for_limit(inputs: Inputs, limit_col: str) -> DataFrame:
    rules = exceedances.filter_pollutants_with_limit(
        inputs.unit_rules, inputs.pollutant_limits, limit_col
    )
    return keep_latest(get_valid_readings(inputs.raw_readings, rules))


def _daily_exceedances(inputs: Inputs) -> DataFrame:
    daily_stats = aggregates.station_days(_silver_for_limit(inputs, "daily_limit"))
    return exceedances.flag_daily_exceedances(daily_stats, inputs.pollutant_limits)
