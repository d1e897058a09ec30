"""Landing zone reads for the ingest job. Corrupt lines are stored for inspection."""

from datetime import datetime

from pyspark.sql import DataFrame

from airstrata.schemas import BIGINT, STRING, columns
from airstrata.sources import landing
from airstrata.sources.file_index import LANDED_FILES, FileIndex
from airstrata.storage.lakehouse import Lakehouse
from airstrata.storage.scratch import materialize
from airstrata.storage.tables import Table, TableSpec

CORRUPT_LINES = TableSpec(
    "corrupt_landed_lines",
    columns(location_id=BIGINT, file=STRING, corrupt_line=STRING),
)


def scan_landing(lake: Lakehouse, folder: str) -> DataFrame:
    """Store the corrupt lines found in new files, then return all landed lines."""
    return _get_file_index(lake, folder).rows


def landed_pages(
    lake: Lakehouse, folder: str, start: datetime, end: datetime
) -> DataFrame:
    """Return the pages whose windows start in ``[start, end)``, materialized to avoid reparsing.

    Only new files and files that contain such windows are read.
    """
    return materialize(
        landing.readable_pages(_get_file_index(lake, folder).between(start, end)),
        "landed",
    )


def _get_file_index(lake: Lakehouse, folder: str) -> FileIndex:
    lines = landing.read_lines(lake.spark, folder)
    index = FileIndex(lake, LANDED_FILES, folder, lines, "window_start")
    new_lines = index.unread()
    Table(lake, CORRUPT_LINES).insert_new(landing.corrupt_lines(new_lines), ["file"])
    index.add(new_lines)
    return index
