"""The rolling working table: a point-in-time snapshot of the most recent days of silver."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from airstrata.functions.clock import DAY, HOUR, at, start_of_day, within
from airstrata.silver.cleaning import get_valid_readings
from airstrata.silver.store import upsert_readings, silver_spec
from airstrata.sources.file_index import FileIndex
from airstrata.storage.lakehouse import Lakehouse
from airstrata.storage.scratch import materialize
from airstrata.storage.tables import Table

WORKING_DAYS = 30
WORKING_READINGS = silver_spec(prefix="working")


class WorkingWindow(Table):
    """A small silver table for development and quick analyses."""

    def __init__(
        self, lake: Lakehouse, file_index: FileIndex, rules: DataFrame
    ) -> None:
        super().__init__(lake, WORKING_READINGS)
        self._readings = file_index
        self._rules = rules

    def advance(self, as_of: datetime, days: int = WORKING_DAYS) -> None:
        """Advance the window to the ``days`` before ``as_of``. The result matches a full rebuild.

        Only valid readings unavailable to the previous call are upserted, and only their partitions
        are rewritten. Expired partitions are dropped; their files are deleted immediately if this
        process wrote them, and are otherwise listed by ``unused_folders``.
        """
        version = self.version()
        start = as_of - days * DAY
        valid_readings = get_valid_readings(
            self._readings.between(start, as_of + HOUR), self._rules
        )
        new_readings = valid_readings.where(_is_available_as_of(start, as_of))
        if version.notes:
            prev_start, old_as_of = map(datetime.fromisoformat, version.notes["window"])
            if as_of < old_as_of:
                raise ValueError(
                    f"the working table is at {old_as_of} and cannot go back"
                )
            new_readings = new_readings.where(
                ~_is_available_as_of(prev_start, old_as_of)
            )

        new_readings = materialize(new_readings, "arrived")
        expiring_days = [
            day for day in version.partitions() if start_of_day(day) < start
        ]
        self.rewrite(
            [*expiring_days, *self.partitions_of(new_readings)],
            lambda existing: upsert_readings(
                existing.where(col("hour_utc") >= at(start)), new_readings
            ),
            window=[start.isoformat(), as_of.isoformat()],
        )
        self.remove_own_unused()


def _is_available_as_of(start: datetime, as_of: datetime) -> Column:
    return within("hour_utc", start, as_of) & (col("load_ts") < at(as_of))
