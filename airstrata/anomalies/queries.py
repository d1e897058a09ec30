"""Anomaly reports. Each takes a Spark session and the directory of the input tables."""

from pyspark.sql import DataFrame, SparkSession

from airstrata.anomalies import detectors
from airstrata.marts.aggregates import station_days
from airstrata.silver.cleaning import silver_from_inputs
from airstrata.sources.inputs import Inputs


def anomaly_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return values more than four standard deviations from their series' trailing seven-day mean."""
    return detectors.rolling_zscore_outliers(
        silver_from_inputs(Inputs(spark, data_dir))
    )


def anomaly_mad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outliers by median absolute deviation (MAD) per series and month."""
    return detectors.mad_outliers(silver_from_inputs(Inputs(spark, data_dir)))


def anomaly_flatlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return periods in which a sensor was stuck at one value for six hours or more."""
    return detectors.flatlines(silver_from_inputs(Inputs(spark, data_dir)))


def anomaly_regional_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return station days whose mean is more than twice, or less than half, the regional median."""
    inputs = Inputs(spark, data_dir)
    return detectors.regional_outliers(
        station_days(silver_from_inputs(inputs)), inputs.station_snapshots
    )


def anomaly_sigma_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' baseline after iterative sigma clipping."""
    return detectors.sigma_clipped_baselines(
        silver_from_inputs(Inputs(spark, data_dir))
    )
