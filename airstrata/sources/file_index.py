"""Track which input files a job has processed and the time ranges each file contains.

Readings can arrive arbitrarily late, so directory names cannot be used to prune files by event
date. The index provides exact file skipping instead. Input files must be immutable once landed.
"""

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from airstrata.functions.clock import at, to_day, on_days, within
from airstrata.schemas import DATE, STRING, TIMESTAMP, columns
from airstrata.sources.inputs import API_PAGES, RAW_READINGS, Inputs
from airstrata.storage.lakehouse import Lakehouse, sql_text
from airstrata.storage.scratch import materialize
from airstrata.storage.tables import Table, TableSpec

# One row per file and day; the day is null for rows without a timestamp.
_ENTRY_SCHEMA = columns(file=STRING, day=DATE, first_ts=TIMESTAMP, last_ts=TIMESTAMP)
READING_FILES = TableSpec("files_of_readings", _ENTRY_SCHEMA)
TRANSFORMED_FILES = TableSpec("files_transformed", _ENTRY_SCHEMA)
LANDED_FILES = TableSpec("files_landed", _ENTRY_SCHEMA)
DIGESTED_FILES = TableSpec("files_digested", _ENTRY_SCHEMA)


class FileIndex:
    """An index of the files in ``path`` by ``ts_col``. ``df`` has their rows and a ``file`` column.

    Spark applies file name filters before opening any files. Only file names are collected to the
    driver, as in any Spark directory listing; data rows never are.
    """

    def __init__(
        self, lake: Lakehouse, spec: TableSpec, path: str, df: DataFrame, ts_col: str
    ) -> None:
        self.rows = df
        self._entries = Table(lake, spec)
        self._path = path
        self._ts = ts_col
        self._is_complete = False

    def unread(self) -> DataFrame:
        """Return the rows from files that have not been indexed yet."""
        listing = self.rows.sparkSession.read.format("binaryFile").load(self._path)
        files = listing.select(col("_metadata.file_path").alias("file"))
        return self._rows_in(files.join(self._entries.read(), "file", "left_anti"))

    def add(self, df: DataFrame, only_before: datetime | None = None) -> None:
        """Index the files of ``unread`` rows, except any with rows at or after ``only_before``."""
        entries = df.groupBy("file", to_day(self._ts).alias("day")).agg(
            F.min(self._ts).alias("first_ts"), F.max(self._ts).alias("last_ts")
        )
        entries = materialize(entries, "entries")
        if only_before:
            deferred = entries.where(col("last_ts") >= at(only_before))
            entries = entries.join(deferred.select("file"), "file", "left_anti")
        if not entries.isEmpty():
            self._entries.append(entries)
        self._is_complete = not only_before

    def days(self) -> list[date]:
        """Return the distinct days that have data."""
        return [
            day
            for (day,) in self._updated().select("day").dropna().distinct().collect()
        ]

    def on_days(self, days: Collection[date]) -> DataFrame:
        """Return the rows for the given days."""
        df = self._rows_where(on_days("day", days)).withColumn("_day", to_day(self._ts))
        return df.where(on_days("_day", days)).drop("_day")

    def between(self, start: datetime, end: datetime) -> DataFrame:
        """Return the rows with a timestamp in ``[start, end)``."""
        overlaps = (col("last_ts") >= at(start)) & (col("first_ts") < at(end))
        return self._rows_where(overlaps).where(within(self._ts, start, end))

    def _updated(self) -> DataFrame:
        if not self._is_complete:
            self.add(self.unread())
        return self._entries.read()

    def _rows_where(self, entry_filter: Column) -> DataFrame:
        return self._rows_in(self._updated().where(entry_filter)).drop("file")

    def _rows_in(self, files: DataFrame) -> DataFrame:
        names = ", ".join(
            sql_text(name) for (name,) in files.select("file").distinct().collect()
        )
        return self.rows.where(f"file IN ({names})" if names else "false")


def reading_file_index(lake: Lakehouse, inputs: Inputs) -> FileIndex:
    """Return the index of raw reading files by measurement time."""
    df = inputs.with_files("raw_readings", RAW_READINGS)
    return FileIndex(lake, READING_FILES, inputs.path("raw_readings"), df, "ts_utc")


def transformed_file_index(lake: Lakehouse, inputs: Inputs) -> FileIndex:
    """Return the index of raw reading files that the transform job has fully processed."""
    df = inputs.with_files("raw_readings", RAW_READINGS)
    return FileIndex(
        lake, TRANSFORMED_FILES, inputs.path("raw_readings"), df, "load_ts"
    )


def digested_file_index(lake: Lakehouse, inputs: Inputs) -> FileIndex:
    """Return the index of fetcher log files that the alert job has parsed."""
    df = inputs.with_files("api_pages", API_PAGES)
    return FileIndex(lake, DIGESTED_FILES, inputs.path("api_pages"), df, "load_ts")
