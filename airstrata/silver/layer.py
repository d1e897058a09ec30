"""Coordinated updates to silver and quarantine, keeping each reading in exactly one of them.

The two tables cannot be updated atomically, so a moved reading is written to the target before it
is deleted from the source. A failure may leave it in both until the job is rerun, but never lost.
"""

from collections.abc import Callable, Collection
from datetime import date
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit

from airstrata.functions.clock import EPOCH, HOUR, at, on_days
from airstrata.operators.compare import checksums_match
from airstrata.operators.joins import is_broadcastable
from airstrata.silver.cleaning import (
    READINGS,
    SERIES,
    Feed,
    convert_units,
    is_valid,
    get_valid_readings,
)
from airstrata.silver.cover import covered_days, filter_covered, outside
from airstrata.silver.extent import TimeExtent
from airstrata.silver.quarantine import (
    WITHDRAWN,
    Quarantine,
    rejected_readings,
    with_current_reasons,
)
from airstrata.silver.store import COPY_COUNT_COLUMN, SilverTable, silver_rows
from airstrata.storage.lakehouse import Lakehouse
from airstrata.storage.scratch import materialize
from airstrata.storage.tables import TimeSpan


class OutOfScopeChange(RuntimeError):
    """Raised when reprocessing would modify rows outside its scope. Silver is left unchanged."""


class SilverLayer:
    """A feed's silver and quarantine tables, and the unit ``rules`` that validate its readings."""

    def __init__(
        self, lake: Lakehouse, rules: DataFrame, feed: Feed = READINGS
    ) -> None:
        self.silver = SilverTable(lake, feed)
        self.quarantine = Quarantine(lake, feed)
        self.rules = rules
        self.feed = feed
        self._identity = list(feed.identity)

    def load(self, readings: DataFrame, **metadata: Any) -> None:
        """Merge a batch into silver, and quarantine invalid, duplicate and superseded rows.

        Only existing rows in the batch's hours are read, and only changes are written.
        """
        readings = readings.select(*self.feed.schema.names)
        invalid_df = convert_units(readings, self.rules).where(~is_valid())
        valid_df = get_valid_readings(readings, self.rules)

        def quarantine_rejected(superseded: DataFrame) -> None:
            duplicates = superseded.select(
                *readings.columns, col(COPY_COUNT_COLUMN).alias("copies")
            )
            rejected = duplicates.union(invalid_df.select(*readings.columns, lit(1)))
            replaced = superseded.where(col(COPY_COUNT_COLUMN) == 0).select("load_ts")
            self.quarantine.admit(
                rejected, self.rules, readings.select("load_ts").union(replaced)
            )

        silver_version = self.silver.version()
        quarantine_version = self.quarantine.version()
        if not silver_version.folders and not quarantine_version.folders:
            self.silver.merge(valid_df, None, quarantine_rejected, **metadata)
            return

        extent = TimeExtent(readings)
        self.silver.merge(valid_df, extent, quarantine_rejected, **metadata)

        # A reading can be in both tables only if one already had rows in this load time range.
        hours, load_range = extent.hours, extent.loaded
        days = {(EPOCH + hour * HOUR).date() for hour in hours}
        silver_loads = self.silver.scan(
            self.silver.spec.select(silver_version.folders, days)
        ).select("load_ts")
        prior_loads = (
            self.quarantine.read_span(load_range, quarantine_version)
            .select("load_ts")
            .union(silver_loads)
        )
        if prior_loads.where(col("load_ts").between(*map(at, load_range))).count():
            self._release(self.silver.read_hours(hours), load_range)

    def redo(self, coverage: DataFrame, readings: DataFrame) -> None:
        """Reprocess the covered hours using only ``readings``, which may have null timestamps.

        Unlike a merge, this corrects values and rejection reasons, and deletes rows: a stored
        reading missing from ``readings`` is quarantined as withdrawn. Only changed day partitions
        are rewritten, and their uncovered rows are verified as unchanged before the commit.
        """
        days = covered_days(coverage)
        source_cols = self.feed.schema.names
        readings = materialize(readings.select(*source_cols), "redo")
        reprocessed = materialize(
            silver_rows(get_valid_readings(readings, self.rules), self.feed), "redone"
        )
        existing = filter_covered(self.silver.read(days), coverage)

        months = self.quarantine.version().partitions()
        months_to_scan = [
            month for month in months if days and month >= days[0].replace(day=1)
        ]
        stored = existing.select(*source_cols).union(
            filter_covered(self.quarantine.read(months_to_scan), coverage).select(
                *source_cols
            )
        )
        withdrawn = stored.join(readings, self._identity, "left_anti").distinct()
        rejected = rejected_readings(
            readings, reprocessed, self.rules, self.feed
        ).unionByName(
            withdrawn.withColumns({"copies": lit(1), "reasons": lit(WITHDRAWN)})
        )

        def verify_and_quarantine(before: DataFrame, after: DataFrame) -> None:
            if not checksums_match(outside(before, coverage), outside(after, coverage)):
                raise OutOfScopeChange(
                    f"{self.silver.spec.name}: uncovered rows differ"
                )
            quarantine_rows = materialize(rejected, "rejected")
            self._correct_reasons(quarantine_rows)
            self._set_aside(quarantine_rows)

        signed = existing.withColumn("sign", lit(-1)).unionByName(
            reprocessed.withColumn("sign", lit(1))
        )
        diff = signed.groupBy(*reprocessed.columns).agg(F.sum("sign").alias("balance"))
        changed_days = self.silver.partitions_of(diff.where("balance != 0"))
        replacements = reprocessed.where(on_days("day_utc", changed_days)).hint(
            "rebalance", "day_utc"
        )
        self.silver.rewrite(
            changed_days,
            lambda df: outside(df, coverage).unionByName(replacements),
            verify_and_quarantine,
            rebalance=not is_broadcastable(coverage),
        )
        self._release(reprocessed, self.quarantine.time_span(reprocessed))

    def rejudge(self, series: DataFrame, days: Collection[date]) -> None:
        """Revalidate stored readings for ``series`` on ``days``, and refresh all rejection reasons.

        Rows of other series are copied without a shuffle and verified as unchanged before the
        commit.
        """
        source_cols = self.feed.schema.names

        def filter_series(df: DataFrame, how: str = "left_semi") -> DataFrame:
            return df.join(series, SERIES, how)

        def split(stored: DataFrame) -> tuple[DataFrame, DataFrame]:
            existing = get_valid_readings(
                filter_series(stored).select(*source_cols), self.rules
            )
            rejected = self.quarantine.read().where(col("reasons") != WITHDRAWN)
            valid_df = get_valid_readings(rejected.select(*source_cols), self.rules)
            incoming = filter_series(
                valid_df.where(on_days("day_utc", days))
            ).withColumn(COPY_COUNT_COLUMN, lit(1))
            candidates = incoming.unionByName(
                existing.withColumn(COPY_COUNT_COLUMN, lit(0))
            )
            return filter_series(stored, "left_anti"), candidates

        def verify_and_quarantine(
            before: DataFrame, after: DataFrame, superseded: DataFrame
        ) -> None:
            if not checksums_match(
                filter_series(before, "left_anti"), filter_series(after, "left_anti")
            ):
                raise OutOfScopeChange(
                    f"{self.silver.spec.name}: rows of other series differ"
                )
            existing = convert_units(
                filter_series(before).select(*source_cols), self.rules
            )
            replaced = superseded.where(col(COPY_COUNT_COLUMN) == 0).select(
                *source_cols
            )
            removed = replaced.union(existing.where(~is_valid()).select(*source_cols))
            removed = materialize(removed.withColumn("copies", lit(1)), "leaving")
            self.quarantine.admit(removed, self.rules)

        self.silver.refill(days, split, verify_and_quarantine)
        quarantined = self.quarantine.read()
        promoted = quarantined.join(
            filter_series(self.silver.read(days)), self._identity, "left_semi"
        )
        promoted = materialize(promoted.select(*self._identity, "load_ts"), "freed")
        outdated = with_current_reasons(quarantined, self.rules).where(
            "reasons != current"
        )
        self._drop(
            promoted,
            self.quarantine.partitions_of(
                promoted.union(outdated.select(*promoted.columns))
            ),
            lambda df: with_current_reasons(df, self.rules).withColumn(
                "reasons", col("current")
            ),
        )

    def _set_aside(self, rejected: DataFrame) -> None:
        self.quarantine.insert_new(
            rejected, self._identity, self.quarantine.time_span(rejected)
        )

    def _correct_reasons(self, rejected: DataFrame) -> None:
        new_reasons = rejected.select(*self._identity, col("reasons").alias("current"))
        existing = self.quarantine.read_span(self.quarantine.time_span(rejected))
        outdated = existing.join(new_reasons, self._identity).where(
            "reasons != current"
        )
        if months := self.quarantine.partitions_of(outdated):
            self.quarantine.rewrite(
                months,
                lambda df: df.join(new_reasons, self._identity, "left").withColumn(
                    "reasons", coalesce("current", "reasons")
                ),
            )

    def _release(self, silver_df: DataFrame, load_range: TimeSpan) -> None:
        """Delete quarantined readings that were loaded in ``load_range`` and are now in silver."""
        promoted = self.quarantine.read_span(load_range).join(
            silver_df, self._identity, "left_semi"
        )
        promoted = materialize(promoted.select(*self._identity, "load_ts"), "freed")
        self._drop(promoted, self.quarantine.partitions_of(promoted))

    def _drop(
        self,
        promoted: DataFrame,
        months: Collection[date],
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Rewrite quarantine partitions without ``promoted``, applying ``transform`` to the rest."""
        if not months:
            return
        promoted = promoted.select(*self._identity)
        can_broadcast = is_broadcastable(promoted)
        delete_keys = broadcast(promoted) if can_broadcast else promoted
        self.quarantine.rewrite(
            months,
            lambda df: transform(df.join(delete_keys, self._identity, "left_anti")),
            rebalance=not can_broadcast,
        )
