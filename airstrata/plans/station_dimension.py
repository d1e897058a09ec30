"""Daily job that stores the station snapshot and applies it to the SCD Type 2 dimension."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from airstrata.sources.inputs import STATION_SNAPSHOTS
from airstrata.stations.history import VERSION_SCHEMA, apply_snapshot, build_history
from airstrata.storage.lakehouse import Lakehouse
from airstrata.storage.marts import Mart
from airstrata.storage.tables import Table, TableSpec
from airstrata.storage.versions import Version

STORED_SNAPSHOTS = TableSpec(
    "bronze_station_snapshots", STATION_SNAPSHOTS, daily_by="snapshot_day"
)
STATION_VERSIONS = TableSpec("gold_stations", VERSION_SCHEMA)


class StationDimension:
    """Manages the stored station snapshots and the dimension derived from them.

    The dimension and the last applied day are committed atomically, so an interrupted run never
    leaves a snapshot partially applied.
    """

    def __init__(self, lake: Lakehouse) -> None:
        self.snapshots = Table(lake, STORED_SNAPSHOTS)
        self.stations = Mart(lake, STATION_VERSIONS)

    def applied_day(self) -> date | None:
        """Return the date of the latest snapshot applied to the dimension, if any."""
        iso_date = self.stations.version().notes.get("day")
        return date.fromisoformat(iso_date) if iso_date else None

    def run(self, snapshots_df: DataFrame, day: date) -> None:
        """Store and apply the snapshot for ``day``. An empty snapshot is a no-op.

        If ``day`` precedes the last applied day, or an interrupted run stored another day without
        applying it, the history is rebuilt from the stored snapshots instead.
        """
        snapshot = snapshots_df.where(col("snapshot_day") == day)
        if snapshot.isEmpty():
            return
        self.snapshots.overwrite(snapshot, [day])
        version = self.snapshots.version()
        pending_days = version.changed_since(
            self.stations.version().notes.get("snapshots_version", 0)
        )
        if pending_days != [day] or day < version.partitions()[-1]:
            self.rebuild()
            return
        snapshot = self.snapshots.read([day])
        self.stations.rewrite(
            None,
            lambda history: apply_snapshot(history, snapshot, day),
            **_progress_notes(version)
        )

    def load_history(self, snapshots_df: DataFrame) -> None:
        """Bulk load snapshots for multiple days and build the dimension in one pass."""
        self.snapshots.overwrite(
            snapshots_df, self.snapshots.partitions_of(snapshots_df)
        )
        self.rebuild()

    def rebuild(self) -> None:
        """Rebuild the dimension from all stored snapshots."""
        version = self.snapshots.version()
        if version.folders:
            history = build_history(self.snapshots.read(version=version))
            self.stations.overwrite(history, **_progress_notes(version))


def _progress_notes(version: Version) -> dict[str, str | int]:
    return {
        "day": version.partitions()[-1].isoformat(),
        "snapshots_version": version.number,
    }
