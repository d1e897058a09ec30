"""Scheduler log queries. Each takes a SparkSession and the input data directory."""

from pyspark.sql import DataFrame, SparkSession

from airstrata.monitoring import alerts, runs
from airstrata.sources.inputs import Inputs
from airstrata.storage.lakehouse import Lakehouse


def failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the alert job in a scratch lakehouse, storing one alert per permanently failed task."""
    lake = Lakehouse.scratch(spark, "alerts")
    return alerts.record_task_alerts(lake, Inputs(spark, data_dir).task_attempts)


def deadline_overruns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return finished or in-progress runs whose duration exceeds 30 minutes."""
    return runs.overrunning_runs(Inputs(spark, data_dir).task_attempts)


def run_overlaps_and_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's overlap count and retry storm flag."""
    return runs.run_contention(Inputs(spark, data_dir).task_attempts)
