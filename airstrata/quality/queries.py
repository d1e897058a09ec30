"""Data quality reports. Each takes a Spark session and the input data directory."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from airstrata.functions.clock import DAY
from airstrata.quality import completeness, freshness, listing_match, metrics
from airstrata.quality.checks import CHECK_RESULT
from airstrata.quality.gate import AuditLog, Run, check_raw
from airstrata.silver.cleaning import (
    convert_units,
    silver_from_inputs,
    valid_readings_from_inputs,
)
from airstrata.silver.quarantine import rejected_readings
from airstrata.sources.inputs import Inputs
from airstrata.storage.lakehouse import Lakehouse
from airstrata.storage.scratch import materialize

YEAR_END = datetime(2026, 1, 1)


def audit_checks(
    spark: SparkSession, data_dir: str, as_of: datetime = YEAR_END
) -> DataFrame:
    """Audit raw readings and return the results, stored under a run ID in a scratch lakehouse."""
    inputs = Inputs(spark, data_dir)
    run = Run(f"raw-{as_of:%Y%m%d-%H%M}", as_of)
    audit_log = AuditLog(Lakehouse.scratch(spark, "audit"), "raw_readings")
    audit_log.store(run, check_raw(inputs.raw_readings, inputs.unit_rules, run))
    return audit_log.results(run).select(*CHECK_RESULT.names)


def gate_daily_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the freshness gate's daily verdicts, with the version that consumers would see."""
    return freshness.daily_verdicts(_converted_readings(Inputs(spark, data_dir)))


def source_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime = YEAR_END
) -> DataFrame:
    """Classify the age of each station's latest valid reading as pass, warn, error or never."""
    inputs = Inputs(spark, data_dir)
    return freshness.station_freshness(
        _converted_readings(inputs), inputs.station_snapshots, as_of
    )


def orphan_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize readings from stations that are unknown or missing from that day's snapshot."""
    inputs = Inputs(spark, data_dir)
    return listing_match.find_orphans(inputs.raw_readings, inputs.station_snapshots)


def station_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each listed station had valid readings each day, and its last active day."""
    inputs = Inputs(spark, data_dir)
    return listing_match.listed_station_activity(
        valid_readings_from_inputs(inputs), inputs.station_snapshots
    )


def row_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily row counts: input should equal silver + quarantine + exact duplicates."""
    inputs = Inputs(spark, data_dir)
    readings = inputs.raw_readings.drop("ts_local", "remark")
    silver = materialize(
        silver_from_inputs(inputs).select("reading_id", "load_ts"), "silver"
    )
    quarantine = rejected_readings(readings, silver, inputs.unit_rules)
    return metrics.reconcile(readings, silver, quarantine)


def quality_metrics_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clean and rejected readings by day, pollutant and reason."""
    return metrics.daily_outcomes(_converted_readings(Inputs(spark, data_dir)))


def station_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each station's invalid, duplicate and late reading counts, and its completeness."""
    return metrics.station_scorecard(_converted_readings(Inputs(spark, data_dir)))


def completeness_monthly(
    spark: SparkSession, data_dir: str, year: int = 2025
) -> DataFrame:
    """Compare observed and expected hours for every series and month of a year."""
    daily = completeness.observed_days(
        valid_readings_from_inputs(Inputs(spark, data_dir))
    )
    return completeness.monthly_completeness(
        daily, date(year, 1, 1), date(year + 1, 1, 1)
    )


def expected_hour_grid(
    spark: SparkSession, data_dir: str, as_of: datetime = YEAR_END
) -> DataFrame:
    """Return each series on a full hourly grid for the last 30 days, so gaps appear as rows."""
    return completeness.hour_grid(
        _converted_readings(Inputs(spark, data_dir)), as_of - 30 * DAY, as_of
    )


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every interval of consecutive missing hours within a series."""
    return completeness.find_gaps(silver_from_inputs(Inputs(spark, data_dir)))


def _converted_readings(inputs: Inputs) -> DataFrame:
    return convert_units(inputs.raw_readings, inputs.unit_rules)
