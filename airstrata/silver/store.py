"""The stored silver table, partitioned by day and merged on its key."""

from collections import Counter
from collections.abc import Callable, Collection
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    first,
    lit,
    nullif,
    row_number,
    struct,
    when,
)

from airstrata.functions.clock import EPOCH, HOUR, to_day, hour_number, with_hour
from airstrata.operators import day_ranges
from airstrata.operators.day_ranges import RANGE, repartition_by_day_range
from airstrata.schemas import DATE, DOUBLE, STRING, TIMESTAMP, columns
from airstrata.silver.cleaning import READINGS, SERIES, SILVER_KEY, Feed, keep_latest
from airstrata.silver.extent import TimeExtent
from airstrata.storage.lakehouse import Lakehouse
from airstrata.storage.tables import Table, TableSpec
from airstrata.storage.versions import Version

# A row's contribution to the copy count: 1 for an incoming row, 0 for an existing one.
COPY_COUNT_COLUMN = "_copies"


def silver_spec(feed: Feed = READINGS, prefix: str = "silver") -> TableSpec:
    """Return a silver table spec. Raw columns are kept so superseded rows can be quarantined."""
    schema = columns(
        feed.schema, pollutant=STRING, hour_utc=TIMESTAMP, value=DOUBLE, day_utc=DATE
    )
    # With the day in the key, filters and joins on station and day push down below the ranking.
    key = [*SILVER_KEY, "day_utc"]
    return TableSpec(
        f"{prefix}_{feed.name}", schema, "hour_utc", key=key, newest_by=feed.precedence
    )


def silver_rows(valid_df: DataFrame, feed: Feed = READINGS) -> DataFrame:
    """Deduplicate valid readings and project them to the full silver schema."""
    silver_cols = silver_spec(feed).schema.names
    value_cols = [
        name
        for name in silver_cols
        if name not in {*SILVER_KEY, *feed.precedence, "day_utc"}
    ]
    return keep_latest(valid_df, feed, value_cols).select(*silver_cols)


def upsert_readings(
    existing: DataFrame, valid_df: DataFrame, feed: Feed = READINGS
) -> DataFrame:
    """Upsert valid readings: insert new keys and replace existing rows of lower precedence."""
    return silver_rows(existing.unionByName(valid_df.select(*existing.columns)), feed)


class SilverTable(Table):
    """The silver table of a feed."""

    def __init__(self, lake: Lakehouse, feed: Feed = READINGS) -> None:
        super().__init__(lake, silver_spec(feed))
        self.feed = feed

    def merge(
        self,
        valid_df: DataFrame,
        extent: TimeExtent | None = None,
        before_commit: Callable[[DataFrame, DataFrame], None] | None = None,
        **metadata: Any,
    ) -> None:
        """Merge valid readings. The merge is idempotent and batches may arrive in any order.

        The batch is compared with the existing rows in its hours, and only inserts and updates are
        written. Pass the ``extent`` of the batch, or of its raw readings, if it is already known.
        ``before_commit(superseded)`` runs before the new rows become visible. It receives the
        superseded rows, both incoming and existing, with their ``COPY_COUNT_COLUMN``.
        """
        incoming = valid_df.select(*self.spec.schema.names).withColumn(
            COPY_COUNT_COLUMN, lit(1)
        )
        extent = extent or TimeExtent(valid_df)

        def write(snapshot: Version) -> list[str]:
            candidates, extents = incoming, [extent]
            if snapshot.folders:
                existing = self.read_hours(extent.hours, snapshot)
                candidates = incoming.unionByName(
                    existing.withColumn(COPY_COUNT_COLUMN, lit(0))
                )
                extents.append(TimeExtent(existing))
            ranked = self._judge(candidates, extents, with_losers=bool(before_commit))
            changes = ranked.where(~col("wins") | (col(COPY_COUNT_COLUMN) > 0))
            with self._write_apart(changes, col("wins"), COPY_COUNT_COLUMN) as (
                folders,
                superseded,
            ):
                if before_commit:
                    before_commit(superseded)
            return folders

        self._update(write, [], metadata)

    def refill(
        self,
        days: Collection[date],
        split: Callable[[DataFrame], tuple[DataFrame, DataFrame]],
        before_commit: Callable[[DataFrame, DataFrame, DataFrame], None],
    ) -> None:
        """Overwrite ``days``. ``split(existing)`` returns unchanged rows and valid candidates.

        The candidates are deduplicated to fill the remaining keys, and only they are shuffled.
        ``before_commit(existing, written, superseded)`` runs before the new rows become visible.
        """

        def write(snapshot: Version) -> list[str]:
            existing = self.read(days, snapshot)
            unchanged, candidates = split(existing)
            ranked = self._judge(
                candidates.select(*existing.columns, COPY_COUNT_COLUMN),
                [TimeExtent(candidates)],
            )
            unchanged = unchanged.withColumns(
                {"wins": lit(True), COPY_COUNT_COLUMN: lit(0)}
            )
            combined = ranked.unionByName(unchanged)
            with self._write_apart(combined, col("wins"), COPY_COUNT_COLUMN) as (
                folders,
                superseded,
            ):
                before_commit(existing, self.scan(folders), superseded)
            return folders

        self._update(write, days, {})

    def _judge(
        self,
        candidates: DataFrame,
        extents: Collection[TimeExtent],
        with_losers: bool = True,
    ) -> DataFrame:
        """Flag the top-ranked row of each key with ``wins``, and drop extra copies of that row.

        Ties go to the existing row. A single shuffle ranks the rows and leaves them ordered by
        day. Skewed hours that exceed the per-task row limit are pre-aggregated, so no window
        exceeds that limit regardless of how often a key occurs.
        """
        id_cols = list(self.feed.identity)
        hour = hour_number("hour_utc")
        day_counts, skewed_hours = Counter(), []
        for epoch_hour, count in sum(
            (extent.hours for extent in extents), Counter()
        ).items():
            day_counts[(EPOCH + epoch_hour * HOUR).date()] += count
            if count > day_ranges.MAX_RANGE_ROWS:
                skewed_hours.append(epoch_hour)
        if skewed_hours:
            is_skewed = hour.isin(skewed_hours) & (col(COPY_COUNT_COLUMN) > 0)
            latest = silver_rows(candidates.where(is_skewed), self.feed).withColumn(
                COPY_COUNT_COLUMN, lit(1)
            )
            superseded = candidates.where(is_skewed).join(
                latest.select(*id_cols), id_cols, "left_anti"
            )
            candidates = candidates.where(~is_skewed).unionByName(latest)

        sort_order = [*map(desc, self.feed.precedence), COPY_COUNT_COLUMN]
        window = Window.partitionBy("hour_utc", *SERIES, RANGE).orderBy(*sort_order)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        latest_id = struct(
            *(first(name).over(running_window).alias(name) for name in id_cols)
        )
        ranked = _repartition_by_day(candidates, day_counts, extents).withColumns(
            {
                "wins": row_number().over(window) == 1,
                "loses": struct(*id_cols) != latest_id,
            }
        )
        result = ranked.where("wins OR loses" if with_losers else "wins").drop(
            "loses", RANGE
        )
        if skewed_hours and with_losers:
            return result.unionByName(superseded.withColumn("wins", lit(False)))
        return result


def _repartition_by_day(
    df: DataFrame, day_counts: Counter, extents: Collection[TimeExtent]
) -> DataFrame:
    """Apply ``repartition_by_day_range`` to silver rows without shuffling redundant values.

    Large days are split by station, keeping each station day in one file so that aggregating it
    shuffles a single row. Only skewed stations that would overload a task are also split by hour.
    """
    max_rows = day_ranges.MAX_RANGE_ROWS
    station = col("location_id")
    skewed_stations = []
    if any(count > max_rows for count in day_counts.values()):
        skewed_stations = [
            station_id
            for extent in extents
            for station_id in extent.busy_stations(max_rows // 2)
        ]
    hour_key = when(station.isNull() | station.isin(skewed_stations), col("hour_utc"))
    derived_cols = {"value": "raw_value", "pollutant": "parameter"}
    sparse_cols = (
        nullif(name, source).alias(name) for name, source in derived_cols.items()
    )
    compact = df.select(*sparse_cols, *df.drop(*derived_cols).columns)
    shuffled = repartition_by_day_range(
        compact, "hour_utc", [station, hour_key], day_counts
    )
    restored_cols = {
        name: coalesce(name, source) for name, source in derived_cols.items()
    }
    return with_hour(shuffled, "ts_utc").withColumns(
        restored_cols | {"day_utc": to_day("ts_utc")}
    )
