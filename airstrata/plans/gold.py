"""The daily gold mart and its incremental refresh from silver."""

from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from airstrata.marts.aggregates import STATION_DAY_KEY, station_days
from airstrata.schemas import BIGINT, BOOLEAN, DATE, DOUBLE, STRING, columns
from airstrata.silver.cleaning import READINGS, Feed
from airstrata.storage.lakehouse import Lakehouse
from airstrata.storage.marts import Mart
from airstrata.storage.tables import PartitionScope, Table, TableSpec
from airstrata.storage.versions import Version

# The run that last computed a row, and the silver version it read.
PROVENANCE_COLUMNS = ("run_id", "silver_version")
STATION_DAYS = columns(
    location_id=BIGINT,
    pollutant=STRING,
    day_utc=DATE,
    hour_count=BIGINT,
    mean_value=DOUBLE,
    min_value=DOUBLE,
    max_value=DOUBLE,
    is_valid_day=BOOLEAN,
    run_id=STRING,
    silver_version=BIGINT,
)


def gold_spec(feed: Feed = READINGS) -> TableSpec:
    """Return a feed's daily gold spec, partitioned by month as it has 1/24 of silver's rows."""
    return TableSpec(
        f"gold_daily_{feed.name}",
        STATION_DAYS,
        monthly_by="day_utc",
        key=STATION_DAY_KEY,
        newest_by=["silver_version"],
    )


def build_gold_rows(
    silver: DataFrame, run_id: str, silver_version: int = 0
) -> DataFrame:
    """Aggregate silver rows into station days and add the provenance columns."""
    provenance = lit(run_id), lit(silver_version).cast("bigint")
    return station_days(silver).withColumns(
        dict(zip(PROVENANCE_COLUMNS, provenance, strict=True))
    )


class DailyGold(Mart):
    """Gold mart with one row per station, pollutant and day."""

    def __init__(self, lake: Lakehouse, feed: Feed = READINGS) -> None:
        super().__init__(lake, gold_spec(feed))

    def silver_version(self) -> int:
        """Return the number of the audited silver version that the mart reflects."""
        return self.version().notes.get("silver_version", 0)

    def refresh(
        self,
        hourly: DataFrame,
        deleted: DataFrame,
        run_id: str,
        silver_version: int,
        rewrite_days: Collection[date] = (),
    ) -> None:
        """Recompute and upsert only the station days affected by the given silver rows.

        Each station day is recomputed in full, so ``hourly`` must contain all of its readings, and
        restated readings are never double-counted. If rows were ``deleted`` from silver, pass all
        changed days as ``rewrite_days``: their monthly partitions are then rewritten, so station
        days that no longer exist in silver are also removed from gold.
        """
        keys = (
            hourly.select(*STATION_DAY_KEY)
            .union(deleted.select(*STATION_DAY_KEY))
            .distinct()
        )
        is_initial_load = not self.silver_version()
        recomputed = build_gold_rows(hourly, run_id, silver_version)

        def write(snapshot: Version) -> list[str]:
            if not rewrite_days:
                # AQE has already sized the aggregation's partitions, so no rebalance is needed.
                return self._write(recomputed)
            unchanged = self.read(rewrite_days, snapshot).join(
                keys, STATION_DAY_KEY, "anti"
            )
            return self._write(
                unchanged.unionByName(recomputed), rewrite_days, rebalance=True
            )

        self._advance(silver_version, write, None if is_initial_load else rewrite_days)

    def follow_compaction(self, silver: Table) -> None:
        """Point the mart at compacted silver, so the audited version's folders can be vacuumed."""
        self._advance(silver.last_with_rows_of(self.silver_version()), lambda _: [], [])

    def _advance(
        self,
        silver_version: int,
        write: Callable[[Version], list[str]],
        replaced: PartitionScope,
    ) -> None:
        """Advance to ``silver_version``, unless a concurrent run has already reached it."""

        def write_if_newer(snapshot: Version) -> list[str] | None:
            return (
                write(snapshot)
                if snapshot.notes.get("silver_version", 0) < silver_version
                else None
            )

        self._update(write_if_newer, replaced, {"silver_version": silver_version})
