"""The transform job: write silver, audit it, and publish gold only if the audit passes."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from airstrata.functions.clock import at
from airstrata.marts.aggregates import STATION_DAY_KEY
from airstrata.models.normal_levels import BASELINES, check_anomalies, fit_baselines
from airstrata.operators.joins import broadcast_if_small
from airstrata.plans.gold import DailyGold, build_gold_rows
from airstrata.quality.gate import EMPTY, PASS, Audit, AuditLog, Run, check_silver
from airstrata.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    STRING,
    TIMESTAMP,
    columns,
    differing_columns,
)
from airstrata.silver.cleaning import READINGS, Feed
from airstrata.silver.layer import SilverLayer
from airstrata.sources.file_index import transformed_file_index
from airstrata.sources.inputs import Inputs
from airstrata.storage.lakehouse import Lakehouse
from airstrata.storage.scratch import materialize
from airstrata.storage.tables import Table
from airstrata.storage.versions import Version, partition_of

# The schema that gold requires of an externally built silver table.
CANDIDATE_SCHEMA = columns(
    location_id=BIGINT, pollutant=STRING, hour_utc=TIMESTAMP, day_utc=DATE, value=DOUBLE
)


class Transform(SilverLayer):
    """Runs the ``load``, ``audit`` and ``publish`` stages, individually or together via ``run``.

    Stages share only persisted state, so each can be run on its own after an interruption. Changes
    blocked by a failed audit stay pending and are audited again in the next run.
    """

    def __init__(
        self, lake: Lakehouse, rules: DataFrame, feed: Feed = READINGS
    ) -> None:
        super().__init__(lake, rules, feed)
        self.gold = DailyGold(lake, feed)
        self.audits = AuditLog(lake, self.silver.spec.name)
        self._normal_levels = Table(lake, BASELINES)
        self._lake = lake

    def run(self, readings: DataFrame, run: Run) -> Audit:
        """Load, audit and publish a batch of raw readings."""
        self.load(readings)
        return self.release(run)

    def catch_up(
        self, inputs: Inputs, run: Run, since: datetime | None = None
    ) -> Audit:
        """Run all stages on the input files that no earlier catch-up has fully processed.

        Progress is tracked per file, so late-arriving files are picked up regardless of their load
        times. Rows loaded at or after the run time are deferred, and their file stays unprocessed.
        With ``since``, read the rows loaded from that time on instead, even if already processed.
        """
        if since:
            return self.run(inputs.readings_loaded(since, run.as_of), run)
        file_index = transformed_file_index(self._lake, inputs)
        new_readings = file_index.unread()
        self.load(new_readings.where(col("load_ts") < at(run.as_of)))
        file_index.add(new_readings, only_before=run.as_of)
        return self.release(run)

    def audit(self, run: Run) -> Audit:
        """Check the station days that changed since gold was published, and silver's freshness.

        Keys never span station days, so station days that already passed need no recheck.
        If nothing is pending, a rerun returns its stored audit. Once baselines have been
        fitted, anomalous hours are reported as a warning.
        """
        version = self.silver.version()
        pending = self.pending_days(version)
        if not pending and (stored_audit := self.audits.verdict(run)).verdict != EMPTY:
            return stored_audit
        latest_day, (added, removed) = version.partitions()[-1:], self._changed_folders(
            version
        )
        if removed or len(added) == len(version.folders):
            # Pending partitions may now be empty; include the latest to show silver still has rows.
            df = self.silver.read([*pending, *latest_day], version)
            latest_df = None
        else:
            df = self._touched_hours(version)
            latest_df = self.silver.scan(
                self.silver.spec.select(version.folders, latest_day)
            )
        df = self._as_written(df, added)
        results = check_silver(df, self.silver.spec.schema, self.rules, run, latest_df)
        if (
            self._normal_levels.version().folders
            and df.schema == self.silver.spec.schema
        ):
            results = results.union(check_anomalies(self._normal_levels.read(), df))
        return self.audits.decide(run, results, version.number)

    def publish(self, run: Run) -> bool:
        """Refresh gold if this run's stored audit passed. Return whether gold changed."""
        return self._publish(self.audits.verdict(run), run)

    def release(self, run: Run) -> Audit:
        """Run the audit and publish gold if it passes."""
        audit = self.audit(run)
        self._publish(audit, run)
        return audit

    def learn_normal_levels(self, snapshots: DataFrame) -> None:
        """Fit baselines on the published silver version for anomaly detection in later audits."""
        published = self.silver.read(
            version=self.silver.version(self.gold.silver_version())
        )
        self._normal_levels.overwrite(fit_baselines(published, snapshots))

    def pending_days(self, version: Version | None = None) -> list[date]:
        """Return the silver day partitions that changed since gold was last published."""
        return (version or self.silver.version()).changed_since(
            self.gold.silver_version()
        )

    def _publish(self, audit: Audit, run: Run) -> bool:
        """If the audit passed, refresh gold from the audited version, ignoring later merges."""
        if audit.verdict != PASS:
            return False
        version = self.silver.version(audit.table_version)
        days = self.pending_days(version)
        if days:
            added, removed = self._changed_folders(version)
            hourly = self._touched_hours(version)
            days_with_removals = days if removed else ()
            self.gold.refresh(
                hourly,
                self.silver.scan(removed),
                run.run_id,
                version.number,
                days_with_removals,
            )
        return bool(days)

    def _touched_hours(self, version: Version) -> DataFrame:
        """Return all silver rows of the station days that changed since gold was last published.

        A partition that retains none of its published folders is read in full, without a join.
        """
        (added, removed), pending = self._changed_folders(version), set(
            self.pending_days(version)
        )
        partly_changed = pending.intersection(
            map(partition_of, set(version.folders).difference(added))
        )
        df = self.silver.read(pending - partly_changed, version)
        if not partly_changed:
            return df
        changes = self.silver.scan(
            self.silver.spec.select(added + removed, partly_changed)
        )
        changed_keys = broadcast_if_small(
            changes.select(*STATION_DAY_KEY).distinct(), "pollutant"
        )
        return df.unionByName(
            self.silver.read_matching(changed_keys, partly_changed, version)
        )

    def _changed_folders(self, version: Version) -> tuple[list[str], list[str]]:
        """Return the silver folders added and removed since gold was last published."""
        current = set(version.folders)
        published = self.silver.version(self.gold.silver_version()).folders
        return sorted(current.difference(published)), sorted(set(published) - current)

    def _as_written(self, df: DataFrame, folders: list[str]) -> DataFrame:
        """Check one folder per write for schema drift; return the first mismatch, else ``df``."""
        for folder in {folder.partition("/")[0]: folder for folder in folders}.values():
            written = df.sparkSession.read.parquet(f"{self.silver.path}/{folder}")
            written = written.drop(
                *(name for name in written.columns if name.startswith("_"))
            )
            if differing_columns(written.schema, df.schema):
                return written
        return df


def audit_and_publish_candidate(
    lake: Lakehouse, candidate: DataFrame, rules: DataFrame, run: Run
) -> Audit:
    """Overwrite gold from a complete, externally built silver table if it passes the audit.

    The candidate is staged in a location that no view exposes, and the staged copy is audited.
    """
    staged = materialize(candidate, "candidate")
    results = check_silver(staged, CANDIDATE_SCHEMA, rules, run)
    audit = AuditLog(lake, "silver_candidate").decide(run, results)
    if audit.verdict == PASS:
        DailyGold(lake).overwrite(build_gold_rows(staged, run.run_id))
    return audit
