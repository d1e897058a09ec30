"""The audit step of write-audit-publish.

Invalid source records are expected and go to quarantine. The gate checks for data contract
violations: duplicate keys, schema drift, invalid values that cleaning missed, and stale data.
"""

import time
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from airstrata.functions.clock import HOUR
from airstrata.monitoring.alerts import record_data_alert
from airstrata.quality import checks
from airstrata.quality.checks import CHECK_RESULT, WARN, Check
from airstrata.schemas import BIGINT, DATE, STRING, columns, differing_columns
from airstrata.silver.cleaning import (
    SERIES,
    SILVER_KEY,
    convert_units,
    is_plausible,
    mark_known_parameters,
)
from airstrata.storage.lakehouse import Lakehouse
from airstrata.storage.tables import Table, TableSpec

MAX_AGE = 3 * HOUR

PASS = "PASS"
FAIL = "FAIL"
EMPTY = "EMPTY"

# A rerun audit gets a higher ``attempt``, and its rows supersede all rows of earlier attempts.
AUDIT_RESULTS = TableSpec(
    "audit_results",
    columns(
        CHECK_RESULT,
        run_id=STRING,
        run_day=DATE,
        attempt=BIGINT,
        table_name=STRING,
        table_version=BIGINT,
    ),
    daily_by="run_day",
    key=["run_day", "run_id", "table_name"],
    newest_by=["attempt"],
)


@dataclass(frozen=True)
class Run:
    """A run's ID and logical time. ``max_age``, if set, is the freshness threshold at that time."""

    run_id: str
    as_of: datetime
    max_age: timedelta | None = MAX_AGE


@dataclass(frozen=True)
class Audit:
    """An audit result: ``PASS``, ``FAIL`` with the blocking checks, or ``EMPTY`` for no data."""

    verdict: str
    failed_checks: tuple[str, ...] = ()
    table_version: int | None = None


def check_silver(
    silver: DataFrame,
    expected_schema: StructType,
    rules: DataFrame,
    run: Run,
    latest_partition: DataFrame | None = None,
) -> DataFrame:
    """Run the quality gate's checks on silver rows, skipping content checks on a schema mismatch.

    When auditing a subset of silver, pass the table's ``latest_partition`` for the freshness check.
    """
    results = checks.check_schema(silver, expected_schema)
    if differing_columns(silver.schema, expected_schema):
        return results.union(checks.run_checks(silver, [checks.not_empty()]))
    upper_bounds = rules.groupBy("pollutant").agg(
        F.max("max_plausible").alias("max_plausible")
    )
    content_checks = [
        checks.not_empty(),
        *(checks.not_null(name) for name in (*SILVER_KEY, "value")),
        checks.unique_hours(SERIES, "hour_utc"),
        checks.accepted_values("pollutant", col("max_plausible").isNotNull()),
        checks.accepted_range("value", is_plausible()),
    ]
    freshness_checks = _freshness_checks("hour_utc", run)
    if latest_partition is None:
        content_checks += freshness_checks
    elif freshness_checks:
        results = results.union(checks.run_checks(latest_partition, freshness_checks))
    return results.union(
        checks.run_checks(
            silver.join(upper_bounds, "pollutant", "left"), content_checks
        )
    )


def check_raw(readings: DataFrame, rules: DataFrame, run: Run) -> DataFrame:
    """Run the equivalent checks on raw readings, where null and invalid values are only warnings."""
    return checks.run_checks(
        mark_known_parameters(convert_units(readings, rules), rules),
        [
            *(
                checks.not_null(name, WARN)
                for name in ("parameter", "unit", "raw_value", "ts_utc")
            ),
            checks.accepted_values("parameter", col("is_known"), WARN),
            checks.accepted_range("raw_value", is_plausible(), WARN),
            checks.unique_hours(SERIES, "ts_utc"),
            *_freshness_checks("ts_utc", run),
        ],
    )


class AuditLog:
    """The stored check results for one table, about ten rows per run."""

    def __init__(self, lake: Lakehouse, table_name: str) -> None:
        self._lake = lake
        self._table_name = table_name
        self._results = Table(lake, AUDIT_RESULTS)

    def store(
        self, run: Run, results: DataFrame, table_version: int | None = None
    ) -> None:
        """Append results that supersede the run's earlier ones, without reading or rewriting any."""
        metadata_cols = {
            "run_id": lit(run.run_id),
            "run_day": lit(run.as_of.date()),
            # The low-order digits distinguish audits that start from the same version.
            "attempt": lit(
                10**9 * self._results.version().number + time.time_ns() % 10**9
            ),
            "table_name": lit(self._table_name),
            "table_version": lit(table_version),
        }
        self._results.append(
            results.withColumns(metadata_cols).to(AUDIT_RESULTS.schema)
        )

    def results(self, run: Run) -> DataFrame:
        """Return a run's stored results, reading only its day partition."""
        matches_run = (col("run_id") == run.run_id) & (
            col("table_name") == self._table_name
        )
        return self._results.read([run.as_of.date()]).where(matches_run)

    def verdict(self, run: Run) -> Audit:
        """Derive the audit verdict from a run's stored results."""
        results = self.results(run).collect()
        failing = [row for row in results if row.failed_rows]
        if not results or any(row.check_name == "not_empty" for row in failing):
            return Audit(EMPTY)
        blocking = tuple(
            sorted({row.check_name for row in failing if row.status == "fail"})
        )
        return Audit(FAIL if blocking else PASS, blocking, results[0].table_version)

    def decide(
        self, run: Run, results: DataFrame, table_version: int | None = None
    ) -> Audit:
        """Store the results and return the verdict, recording an alert on failure."""
        self.store(run, results, table_version)
        audit = self.verdict(run)
        if audit.verdict == FAIL:
            alert_key = f"{self._table_name}/{run.run_id}"
            failed = ", ".join(audit.failed_checks)
            subject = (
                f"Run {run.run_id} did not publish {self._table_name}; failed: {failed}"
            )
            record_data_alert(self._lake, "audit_failed", alert_key, run.as_of, subject)
        return audit


def _freshness_checks(column: str, run: Run) -> list[Check]:
    return (
        []
        if run.max_age is None
        else [checks.freshness(column, run.as_of - run.max_age)]
    )
