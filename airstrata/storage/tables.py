"""Parquet tables with atomic writes that let jobs be interrupted, rerun and run concurrently.

Plain Parquet has no ``MERGE`` or ``DELETE``. Hourly jobs upsert by appending rows that supersede
existing ones, so write volume scales with the batch; less frequent changes rewrite the affected
partitions. Partitions are daily or monthly. Only lists of dates or hours are collected.
"""

import random
import time
from collections import Counter
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date, datetime
from functools import lru_cache
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when
from pyspark.sql.types import StructType

from airstrata.functions.clock import EPOCH, HOUR, at, to_day, hour_number, month_of
from airstrata.operators.compare import checksums_match
from airstrata.operators.dedup import deduplicate_new_rows
from airstrata.operators.joins import join_null_safe
from airstrata.schemas import (
    BIGINT,
    TIMESTAMP,
    columns,
    empty_dataframe,
    require_schema,
)
from airstrata.storage import files
from airstrata.storage.lakehouse import Lakehouse
from airstrata.storage.versions import NO_PARTITION, Version, VersionLog, partition_of

MAX_BACK_OFF_SECONDS = 30.0
_WRITE_PREFIX = "write-"
_PERIOD = "period"
# Spark cannot skip Parquet data on TIMESTAMP_NTZ filters, so files also store a numeric hour.
_HOUR_NO = "_hour_no"

# The partitions containing these dates; ``None`` means the whole table.
PartitionScope = Collection[date] | None
# Inclusive minimum and maximum of the time column a table is partitioned by.
TimeSpan = tuple[datetime, datetime]

# Writes committed by this process, keyed by path. Cleanup never deletes any other table folder.
_own_writes: dict[str, files.ManagedFolder] = {}


@dataclass(frozen=True)
class TableSpec:
    """A table definition, optionally partitioned by the day or month of a time column.

    If ``key`` is set, an appended row supersedes rows with the same key and a lower ``newest_by``.
    """

    name: str
    schema: StructType
    daily_by: str | None = None
    monthly_by: str | None = None
    key: Sequence[str] = ()
    newest_by: Sequence[str] = ()

    @property
    def time_column(self) -> str | None:
        """The time column used for partitioning, or ``None`` if the table is unpartitioned."""
        return self.daily_by or self.monthly_by

    def period(self) -> Column:
        """Return the expression for a row's partition value."""
        return to_day(self.daily_by) if self.daily_by else month_of(self.monthly_by)

    def select(self, folders: Sequence[str], scope: PartitionScope) -> list[str]:
        """Return the ``folders`` whose partition is in ``scope``."""
        if scope is None:
            return list(folders)
        partitions = {day.replace(day=1) if self.monthly_by else day for day in scope}
        return [folder for folder in folders if partition_of(folder) in partitions]

    def split(self, folders: Sequence[str]) -> tuple[list[str], list[str]]:
        """Split ``folders`` into those readable as is and those that may hold superseded rows."""
        write_counts = Counter(map(partition_of, folders) if self.key else ())
        overlapping = [
            folder for folder in folders if write_counts[partition_of(folder)] > 1
        ]
        return sorted(set(folders).difference(overlapping)), overlapping

    def rank_sql(self) -> str:
        """Return a SQL window expression that assigns rank 1 to the latest rows for each key."""
        order_by = ", ".join(f"{name} DESC" for name in self.newest_by)
        return f"rank() OVER (PARTITION BY {', '.join(self.key)} ORDER BY {order_by})"


class Table:
    """A lakehouse table. Each write is committed atomically, together with its ``notes``.

    Writers use optimistic concurrency: if a partition that a write depends on changes, the writer
    backs off and retries, so no update is lost. Data files are immutable, so readers need no lock.
    """

    def __init__(self, lake: Lakehouse, spec: TableSpec) -> None:
        self.spec = spec
        self.path = lake.path(spec.name)
        self.spark = lake.spark
        self._log = VersionLog(lake.spark, f"{self.path}/_versions")
        self._unfinished: dict[str, files.ManagedFolder] = {}
        # Folders are immutable, so the stages of a job can share a cached file listing.
        self._listed = lru_cache(maxsize=4)(self._list)

    def version(self, number: int | None = None) -> Version:
        """Return the given table version, or the latest by default."""
        return self._log.latest() if number is None else self._log.get(number)

    def read(
        self, scope: PartitionScope = None, version: Version | None = None
    ) -> DataFrame:
        """Read the partitions in ``scope`` (all by default), listing only their files."""
        return self._current_rows(
            self.spec.select((version or self.version()).folders, scope)
        )

    def read_span(self, span: TimeSpan, version: Version | None = None) -> DataFrame:
        """Read the rows in a time range, skipping files for other hours within each partition."""
        version, (start, end) = version or self.version(), span
        later_partitions = [
            day for day in version.partitions() if start.date() < day <= end.date()
        ]
        folders = self.spec.select(version.folders, [start.date(), *later_partitions])
        in_hours = col(_HOUR_NO).between(hour_number(at(start)), hour_number(at(end)))
        in_span = col(self.spec.time_column).between(at(start), at(end))
        return self._current_rows(folders, in_hours & in_span)

    def read_hours(
        self, hours: Collection[int], version: Version | None = None
    ) -> DataFrame:
        """Read the rows for the given ``hour_number`` values, skipping files for other hours."""
        days = {(EPOCH + hour * HOUR).date() for hour in hours}
        folders = self.spec.select((version or self.version()).folders, days)
        hours_sql = ", ".join(map(str, hours)) if folders else "NULL"
        return self._current_rows(folders, expr(f"{_HOUR_NO} IN ({hours_sql})"))

    def read_matching(
        self,
        keys_df: DataFrame,
        scope: PartitionScope = None,
        version: Version | None = None,
    ) -> DataFrame:
        """Read the rows matching ``keys_df``, which contains a subset of the key columns.

        The semi join runs before deduplication, so unmatched rows are never ranked.
        """
        folders = self.spec.select((version or self.version()).folders, scope)
        return self._current_rows(
            folders,
            narrow=lambda df: join_null_safe(df, keys_df, keys_df.columns, "semi"),
        )

    def scan(
        self, folders: Collection[str], predicate: Column | None = None
    ) -> DataFrame:
        """Read ``folders``, including superseded rows, optionally filtered by ``predicate``."""
        df = self._listed(tuple(sorted(folders)))
        return (df if predicate is None else df.where(predicate)).drop(_HOUR_NO)

    def time_span(self, df: DataFrame) -> TimeSpan:
        """Return a time range covering every row in ``df``."""
        start, end = df.agg(
            F.min(self.spec.time_column), F.max(self.spec.time_column)
        ).first()
        return start or EPOCH, end or EPOCH

    def partitions_of(self, df: DataFrame) -> list[date]:
        """Return the distinct partition values of ``df`` in ascending order."""
        return sorted(
            period for (period,) in df.select(self.spec.period()).distinct().collect()
        )

    def overwrite(
        self, df: DataFrame, scope: PartitionScope = None, **notes: Any
    ) -> None:
        """Overwrite ``scope`` with ``df``. Partitions in scope that receive no rows are emptied."""
        self._update(lambda _: self._write(df, scope, rebalance=True), scope, notes)

    def rewrite(
        self,
        scope: PartitionScope,
        change: Callable[[DataFrame], DataFrame],
        before_commit: Callable[[DataFrame, DataFrame], None] | None = None,
        rebalance: bool = True,
        **notes: Any,
    ) -> None:
        """Replace the existing rows in ``scope`` with ``change(existing_df)``.

        ``before_commit(existing_df, written_df)`` runs before the new rows become visible; raising
        aborts the commit. Both callbacks run again after a write conflict.
        ``rebalance`` can be disabled if ``change`` does not shuffle the rows.
        """

        def write(snapshot: Version) -> list[str]:
            existing_df = self.read(scope, snapshot)
            folders = self._write(change(existing_df), scope, rebalance)
            if before_commit:
                before_commit(existing_df, self.scan(folders))
            return folders

        self._update(write, scope, notes)

    def append(self, df: DataFrame, rebalance: bool = True, **notes: Any) -> None:
        """Append ``df`` without reading existing rows, so it cannot conflict with other writers.

        ``rebalance`` can be disabled if ``df`` is already partitioned by day.
        """
        folders = self._write(df, rebalance=rebalance)
        self._update(lambda _: folders, [], notes, is_blind=True)

    def merge_folders(self, select_folders: Callable[[Version], list[str]]) -> None:
        """Compact the selected folders to one per partition, dropping rows superseded in them."""
        snapshot = self.version()
        while source_folders := select_folders(snapshot):
            df = self._current_rows(source_folders)
            compacted_folders = self._write(df, rebalance=True)
            if not checksums_match(df, self.scan(compacted_folders)):
                raise OSError(
                    f"{self.spec.name}: merged folders differ from what they replace"
                )
            if self._commit(
                snapshot, compacted_folders, source_folders, {}, is_merge=True
            ):
                return
            snapshot = self.version()

    def last_with_rows_of(self, number: int) -> int:
        """Return the latest version number reached from ``number`` through compactions only."""
        version = self.version(number)
        for next_version in map(
            self.version, range(number + 1, self.version().number + 1)
        ):
            if not next_version.is_merge:
                break
            version = next_version
        return version.number

    def insert_new(
        self,
        df: DataFrame,
        key: Sequence[str],
        span: TimeSpan | None = None,
        **notes: Any,
    ) -> None:
        """Append the rows of ``df`` whose key is not yet in the table, so reruns are idempotent.

        If a key always has the same timestamp, pass a ``span`` covering ``df``. Only that range is
        then checked for existing keys, so the cost does not grow with the table.
        """

        def write(snapshot: Version) -> list[str]:
            existing_df = (
                self.read_span(span, snapshot) if span else self.read(None, snapshot)
            )
            new_df = join_null_safe(df, existing_df.select(*key), key, "left_anti")
            return self._write(new_df, rebalance=bool(self.spec.daily_by))

        self._update(write, [], notes)

    def insert_once(
        self, df: DataFrame, dedup_key: Sequence[str], span: TimeSpan
    ) -> None:
        """Like ``insert_new``, but also deduplicate the incoming rows on ``dedup_key``."""

        def write(snapshot: Version) -> list[str]:
            existing = self.read_span(span, snapshot)
            return self._write(
                deduplicate_new_rows(df, existing, dedup_key, self.spec.time_column)
            )

        self._update(write, [], {})

    def all_folders(self) -> set[str]:
        """Return every data folder under ``path``, whether or not a version references it."""
        write_dirs = files.list_folder(self.spark, self.path, _WRITE_PREFIX)
        return {
            folder for write_dir in write_dirs for folder in self._folders_of(write_dir)
        }

    def unused_folders(self, keep_from: int | None = None) -> list[str]:
        """Return unreferenced folders under ``path``: replaced, orphaned or still being written.

        If ``keep_from`` is set, folders in that version and all later ones count as referenced.
        """
        folders = self.all_folders()
        latest = self.version().number
        retained = range(latest if keep_from is None else keep_from, latest + 1)
        return sorted(
            folders.difference(*(self.version(number).folders for number in retained))
        )

    def remove_own_unused(self, keep_from: int | None = None) -> tuple[int, int]:
        """Delete unused folders written by this process and return their file and byte counts.

        Folders from other processes and in-progress writes are left untouched.
        """
        # Copy first: a write committed after this may be in a newer version than those read below.
        committed_writes = dict(_own_writes)
        freed_files = 0
        freed_bytes = 0
        for folder in self.unused_folders(keep_from):
            write_dir, _, partition = folder.partition("/")
            if managed_folder := committed_writes.get(f"{self.path}/{write_dir}"):
                freed_files += len(
                    files.list_folder(self.spark, f"{self.path}/{folder}", "part-")
                )
                freed_bytes += files.size_in_bytes(self.spark, f"{self.path}/{folder}")
                managed_folder.remove(partition)
        return freed_files, freed_bytes

    def _update(
        self,
        write: Callable[[Version], list[str] | None],
        overwrite_scope: PartitionScope,
        notes: dict,
        is_blind: bool = False,
    ) -> None:
        """Retry until the commit succeeds or ``write`` returns ``None``.

        A failed attempt means another writer committed, so some writer always makes progress.
        """
        backoff_seconds = 0.05
        while True:
            snapshot = self.version()
            added = write(snapshot)
            removed = self.spec.select(snapshot.folders, overwrite_scope)
            if added is None or self._commit(snapshot, added, removed, notes):
                return
            if not is_blind:
                backoff_seconds = min(2 * backoff_seconds, MAX_BACK_OFF_SECONDS)
                time.sleep(random.uniform(0, backoff_seconds))

    def _commit(
        self,
        snapshot: Version,
        added: list[str],
        removed: list[str],
        notes: dict,
        is_merge: bool = False,
    ) -> bool:
        committed = self._log.commit(snapshot, added, removed, notes, is_merge)
        for write_dir in (
            {folder.partition("/")[0] for folder in added} if committed else ()
        ):
            _own_writes[f"{self.path}/{write_dir}"] = self._unfinished.pop(write_dir)
        return committed

    def _write(
        self, df: DataFrame, scope: PartitionScope = None, rebalance: bool = False
    ) -> list[str]:
        df = df.select(*self.spec.schema.names)
        require_schema(df.schema, self.spec.schema, self.spec.name)
        partitioning = {_PERIOD: self.spec.period()} if self.spec.time_column else {}
        return self._write_files(df, partitioning, scope, rebalance)

    @contextmanager
    def _write_apart(
        self, df: DataFrame, predicate: Column, *extra_cols: str
    ) -> Iterator[tuple[list[str], DataFrame]]:
        """Write ``df`` in one pass, separating rows that match ``predicate`` from the rest.

        Yields the folders of the matching rows and a DataFrame of the unmatched rows with their
        underscore-prefixed ``extra_cols``. The DataFrame is readable only until the context exits.
        """
        cols = self.spec.schema.names
        require_schema(df.select(*cols).schema, self.spec.schema, self.spec.name)
        df = df.select(
            *cols, *extra_cols, when(predicate, self.spec.period()).alias(_PERIOD)
        )
        written = self._write_files(df, {_PERIOD: col(_PERIOD)})
        matched_folders = [
            folder for folder in written if not folder.endswith(NO_PARTITION)
        ]
        schema = df.drop(_PERIOD).schema
        if matched_folders == written:
            yield matched_folders, empty_dataframe(self.spark, schema)
            return
        target = self._unfinished[written[0].partition("/")[0]]
        unmatched_dir = f"{_PERIOD}={NO_PARTITION}"
        try:
            yield matched_folders, self.spark.read.schema(schema).parquet(
                f"{target.path}/{unmatched_dir}"
            )
        finally:
            target.remove(unmatched_dir)
            if not matched_folders:
                self._unfinished.pop(target.name).remove()

    def _write_files(
        self,
        df: DataFrame,
        partitioning: dict[str, Column],
        scope: PartitionScope = None,
        rebalance: bool = False,
    ) -> list[str]:
        target = files.ManagedFolder(self.spark, self.path, _WRITE_PREFIX)
        self._unfinished[target.name] = target
        time_column = self.spec.time_column
        df = df.withColumns(partitioning)
        if time_column and self.spec.schema[time_column].dataType == TIMESTAMP:
            df = df.withColumn(_HOUR_NO, hour_number(time_column))
        if rebalance:
            # Write each small partition as one file and split large partitions across tasks.
            df = df.hint("rebalance", *partitioning)
        df.write.partitionBy(*partitioning).parquet(target.path, compression="zstd")
        folders = self._folders_of(target.name)
        if self.spec.select(folders, scope) != folders:
            raise ValueError(
                f"{self.spec.name}: rows lie outside the partitions to replace"
            )
        if not folders:
            self._unfinished.pop(target.name).remove()
        return folders

    def _folders_of(self, write_dir: str) -> list[str]:
        if not self.spec.time_column:
            return [write_dir]
        partition_dirs = files.list_folder(
            self.spark, f"{self.path}/{write_dir}", f"{_PERIOD}="
        )
        return [f"{write_dir}/{name}" for name in partition_dirs]

    def _current_rows(
        self,
        folders: Sequence[str],
        predicate: Column | None = None,
        narrow: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        non_overlapping, overlapping = self.spec.split(folders)
        df = narrow(self.scan(non_overlapping, predicate))
        if not overlapping:
            return df
        return df.unionByName(
            self._without_superseded(narrow(self.scan(overlapping, predicate)))
        )

    def _without_superseded(self, df: DataFrame) -> DataFrame:
        """Return the latest rows for each key.

        Keys are unique within a write, so window size is bounded by the partition's write count.
        """
        if self.spec.time_column in self.spec.key:
            # Files are clustered by timestamp; preserving that gives much better compression.
            df = df.repartition(self.spec.time_column)
        ranked_df = df.withColumn("_rank", expr(self.spec.rank_sql()))
        return ranked_df.where("_rank = 1").drop("_rank")

    def _list(self, folders: tuple[str, ...]) -> DataFrame:
        schema = columns(self.spec.schema, **{_HOUR_NO: BIGINT})
        if not folders:
            return empty_dataframe(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{name}" for name in folders)
        )
