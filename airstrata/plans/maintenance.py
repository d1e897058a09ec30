"""Table maintenance: compact hourly appends, and delete or list unreferenced data folders.

The library only deletes folders written by the current process. This reclaims all unused storage
when one process both loads and maintains the tables, such as a long-running stream. Folders left by
other processes are listed for external retention tools.
"""

from collections import defaultdict
from datetime import date, datetime

from pyspark.sql import DataFrame

from airstrata.marts.cycles import CYCLE_CELLS
from airstrata.marts.network import DAILY_SKETCHES
from airstrata.marts.ozone import PAIR_MOMENTS
from airstrata.models.normal_levels import BASELINES
from airstrata.monitoring.alerts import DATA_ALERTS, TASK_ALERTS
from airstrata.operators.compare import checksum
from airstrata.plans.alerting import REQUEST_DIGESTS
from airstrata.plans.analyst_marts import MARTS
from airstrata.plans.backfill import BRONZE_READINGS
from airstrata.plans.bronze import BRONZE_PAGES, Bronze
from airstrata.plans.gold import DailyGold, gold_spec
from airstrata.plans.landing_scan import CORRUPT_LINES
from airstrata.plans.lineage import LINEAGE
from airstrata.plans.quality_marts import QUALITY_MARTS
from airstrata.plans.restatement import edition_spec
from airstrata.plans.station_dimension import STATION_VERSIONS, STORED_SNAPSHOTS
from airstrata.plans.working_window import WORKING_READINGS
from airstrata.quality.gate import AUDIT_RESULTS
from airstrata.schemas import BIGINT, STRING, TIMESTAMP, columns, from_values
from airstrata.silver.cleaning import FEEDS
from airstrata.silver.quarantine import quarantine_spec
from airstrata.silver.store import silver_spec
from airstrata.sources import file_index
from airstrata.storage import files
from airstrata.storage.lakehouse import Lakehouse
from airstrata.storage.marts import Mart
from airstrata.storage.tables import Table, TableSpec
from airstrata.storage.versions import Version, partition_of
from airstrata.streaming.pages import GOOD_PAGES, REJECTED_PAGES
from airstrata.streaming.readings import (
    COUNTED_READINGS,
    DEDUPLICATED_READINGS,
    FEED_HEALTH,
    LIVE_HOURS,
)
from airstrata.streaming.watchdogs import BURST_ALERTS, DELIVERY_SPANS, FINAL_FAILURES

MAX_WRITES_PER_PARTITION = 24
RETAINED_VERSIONS = 24

FREED_STORAGE = TableSpec(
    "freed_storage",
    columns(
        run_ts=TIMESTAMP, table_name=STRING, freed_files=BIGINT, freed_bytes=BIGINT
    ),
    monthly_by="run_ts",
)
PUBLISHED_TABLES = (
    *map(gold_spec, FEEDS.values()),
    STATION_VERSIONS,
    *(mart.spec for mart in MARTS.values()),
    *QUALITY_MARTS,
    LINEAGE,
    LIVE_HOURS,
)
TABLES = (
    BRONZE_PAGES,
    BRONZE_READINGS,
    STORED_SNAPSHOTS,
    CORRUPT_LINES,
    *(spec(feed) for feed in FEEDS.values() for spec in (silver_spec, quarantine_spec)),
    *map(edition_spec, FEEDS.values()),
    WORKING_READINGS,
    *PUBLISHED_TABLES,
    CYCLE_CELLS,
    PAIR_MOMENTS,
    DAILY_SKETCHES,
    BASELINES,
    AUDIT_RESULTS,
    TASK_ALERTS,
    DATA_ALERTS,
    REQUEST_DIGESTS,
    GOOD_PAGES,
    REJECTED_PAGES,
    COUNTED_READINGS,
    DEDUPLICATED_READINGS,
    FEED_HEALTH,
    DELIVERY_SPANS,
    FINAL_FAILURES,
    BURST_ALERTS,
    file_index.READING_FILES,
    file_index.TRANSFORMED_FILES,
    file_index.LANDED_FILES,
    file_index.DIGESTED_FILES,
    FREED_STORAGE,
)


def maintain(
    lake: Lakehouse,
    as_of: datetime,
    kept_versions: int = RETAINED_VERSIONS,
    max_writes: int = MAX_WRITES_PER_PARTITION,
) -> DataFrame:
    """Compact and vacuum every table, retaining ``kept_versions`` versions; record the freed space.

    With both limits set to 1, only the current rows remain. Readers see the same rows throughout,
    which is verified by a checksum over the partitions that have a folder deleted.
    """
    freed_stats = []
    for table in stored_tables(lake):
        compact(table, max_writes)
        if gold := _get_downstream_gold(lake, table):
            gold.follow_compaction(table)
        version = table.version()
        min_version = _oldest_retained_version(lake, table, kept_versions)
        if affected_partitions := set(
            map(partition_of, table.unused_folders(min_version))
        ):
            checksum_before = checksum(table.read(affected_partitions, version))
            freed_stats.append(
                (as_of, table.spec.name, *table.remove_own_unused(min_version))
            )
            if checksum(table.read(affected_partitions, version)) != checksum_before:
                raise OSError(f"{table.spec.name}: readers see other rows than before")
    report = from_values(
        lake.spark, FREED_STORAGE.schema, [row for row in freed_stats if row[-1]]
    )
    Table(lake, FREED_STORAGE).append(report)
    return report


def stored_tables(lake: Lakehouse) -> list[Table]:
    """Return the known tables that exist in the lakehouse."""
    existing_names = files.list_folder(lake.spark, lake.location, "")
    return [
        (
            Bronze(lake)
            if spec is BRONZE_PAGES
            else (Mart if spec in PUBLISHED_TABLES else Table)(lake, spec)
        )
        for spec in TABLES
        if spec.name in existing_names
    ]


def compact(table: Table, max_writes: int = MAX_WRITES_PER_PARTITION) -> list[date]:
    """Compact the partitions with more than ``max_writes`` folders and return their dates.

    A folder more than twice the size of all the others combined is skipped, unless ``max_writes``
    is 1. This avoids rewriting a whole day for a few late-arriving rows.
    """

    def get_folder_size(folder: str) -> int:
        return files.size_in_bytes(table.spark, f"{table.path}/{folder}")

    def select_folders(version: Version) -> list[str]:
        to_merge = []
        for folders in _find_fragmented_partitions(version, max_writes).values():
            *smaller, (largest_size, largest) = sorted(
                (get_folder_size(name), name) for name in folders
            )
            skip_largest = max_writes > 1 and largest_size > 2 * sum(
                size for size, _ in smaller
            )
            to_merge += [
                name for name in folders if not (skip_largest and name == largest)
            ]
        return to_merge

    fragmented_partitions = sorted(
        _find_fragmented_partitions(table.version(), max_writes)
    )
    table.merge_folders(select_folders)
    return fragmented_partitions


def removable_folders(lake: Lakehouse, kept_versions: int = 1) -> list[str]:
    """Return the paths that are safe to delete, provided that no job is currently writing."""
    return [
        f"{table.path}/{folder}"
        for table in stored_tables(lake)
        for folder in table.unused_folders(
            _oldest_retained_version(lake, table, kept_versions)
        )
    ]


def _find_fragmented_partitions(
    version: Version, max_writes: int
) -> dict[date, list[str]]:
    by_partition = defaultdict(list)
    for folder in version.folders:
        by_partition[partition_of(folder)].append(folder)
    return {
        day: folders
        for day, folders in by_partition.items()
        if len(folders) > max_writes
    }


def _oldest_retained_version(lake: Lakehouse, table: Table, kept_versions: int) -> int:
    """Return the oldest version number to retain.

    Silver is also retained from its published version onward, because later jobs diff against it.
    """
    if kept_versions < 1:
        raise ValueError("the current version has to be kept")
    oldest = max(table.version().number - kept_versions + 1, 0)
    gold = _get_downstream_gold(lake, table)
    return min(oldest, gold.silver_version()) if gold else oldest


def _get_downstream_gold(lake: Lakehouse, table: Table) -> DailyGold | None:
    """Return the gold table derived from a silver table, or None for any other table."""
    feeds = (feed for feed in FEEDS.values() if silver_spec(feed) == table.spec)
    return next((DailyGold(lake, feed) for feed in feeds), None)
