"""Data cleaning reports. Each takes a Spark session and the input data directory."""

from pyspark.sql import DataFrame, SparkSession

from airstrata.silver import timing
from airstrata.silver.changes import daily_change_sets
from airstrata.silver.cleaning import valid_readings_from_inputs
from airstrata.silver.spellings import parameter_spellings, unit_usage
from airstrata.sources.inputs import Inputs


def merge_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the silver keys that each daily load inserts, updates or leaves unchanged."""
    return daily_change_sets(valid_readings_from_inputs(Inputs(spark, data_dir)))


def pollutant_code_normalise(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each parameter spelling, its pollutant code and whether it has a unit rule."""
    inputs = Inputs(spark, data_dir)
    return parameter_spellings(inputs.raw_readings, inputs.unit_rules)


def unit_conversion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each unit of a known parameter has a rule with a plausible factor."""
    inputs = Inputs(spark, data_dir)
    return unit_usage(inputs.raw_readings, inputs.unit_rules)


def local_time_to_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert local timestamps to UTC, flagging DST gaps, ambiguous times and mismatches."""
    return timing.resolve_local_times(Inputs(spark, data_dir).raw_readings)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the volume and lag of late-arriving data per station and month."""
    return timing.monthly_lateness(Inputs(spark, data_dir).raw_readings)


def windows_to_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time ranges affected by late-arriving data for each station."""
    return timing.late_windows(Inputs(spark, data_dir).raw_readings)
