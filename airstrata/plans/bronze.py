"""Ingest job that loads raw landed pages into bronze, one complete location window at a time."""

from collections.abc import Collection
from datetime import date, datetime
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lit

from airstrata.functions.clock import MICROSECOND, to_day, hour_number, within
from airstrata.ingest.fetches import (
    LOCATION_WINDOW_KEY,
    select_effective_requests,
    fetch_outcomes,
    get_fetch_pages,
)
from airstrata.operators.dedup import keep_max_per_key
from airstrata.operators.joins import broadcast_if_small
from airstrata.plans.circuit_breaker import validate_and_stage_pages
from airstrata.schemas import BIGINT, STRING, columns
from airstrata.sources.inputs import API_PAGES
from airstrata.storage.lakehouse import Lakehouse
from airstrata.storage.scratch import materialize
from airstrata.storage.tables import Table, TableSpec
from airstrata.storage.versions import Version, partition_of

_RECENCY_ORDER = ["run_id", "last_request_id", "page_count"]
_LOAD_KEY = [*LOCATION_WINDOW_KEY, "load_id"]

# Fetches are superseded as a whole, so ``newest_by`` refers to ``_summarise_fetches`` columns.
BRONZE_PAGES = TableSpec(
    "bronze_pages",
    columns(API_PAGES, records=BIGINT, load_id=STRING),
    daily_by="window_start",
    key=LOCATION_WINDOW_KEY,
    newest_by=[*_RECENCY_ORDER, "load_id"],
)
# This table note changes whenever a load adds records, signalling new data to the transform job.
ARRIVAL_NOTE = "arrival"
_LONG_WINDOW_NOTE = "long window"


class Bronze(Table):
    """The bronze pages table. Loads are append-only; reads return the latest fetch per window.

    No load rewrites another's pages, so concurrent loads never have to restart.
    """

    def __init__(self, lake: Lakehouse) -> None:
        super().__init__(lake, BRONZE_PAGES)

    def added_since(self, base_version: int, version: Version) -> DataFrame:
        """Return the pages in ``version`` that were written after ``base_version``."""
        new_folders = set(version.folders).difference(
            self.version(base_version).folders
        )
        days = set(map(partition_of, new_folders))
        _, layered = self.spec.split(self.spec.select(version.folders, days))
        pages = self.scan(new_folders)
        return (
            pages.join(self._superseded(self.scan(layered)), _LOAD_KEY, "anti")
            if layered
            else pages
        )

    def long_windows(self) -> list[tuple[date, date]]:
        """Return the first and last day of each multi-day window."""
        notes = (
            note for note in self.version().notes if note.startswith(_LONG_WINDOW_NOTE)
        )
        return [tuple(map(date.fromisoformat, note.split()[-2:])) for note in notes]

    def reaching(self, days: Collection[date]) -> DataFrame:
        """Return a superset of the pages whose windows overlap any of ``days``."""
        start_days = [
            a for a, b in self.long_windows() if any(a <= day <= b for day in days)
        ]
        return self.read([*start_days, *days])

    def _without_superseded(self, df: DataFrame) -> DataFrame:
        return df.join(self._superseded(df), _LOAD_KEY, "anti")

    def _superseded(self, pages: DataFrame) -> DataFrame:
        """Return the load keys of superseded fetches, without reading response bodies."""
        ranked = _summarise_fetches(pages).withColumn(
            "rank", expr(self.spec.rank_sql())
        )
        return broadcast_if_small(
            ranked.where("rank > 1").select(*_LOAD_KEY), "load_id"
        )


def ingest_window(
    lake: Lakehouse,
    pages: DataFrame,
    start: datetime,
    end: datetime,
    expected_fields: DataFrame | None = None,
) -> int:
    """Load the windows that start in ``[start, end)`` and return the number of records loaded.

    If ``expected_fields`` is given, runs that fail the schema drift check are excluded.
    """
    pages = pages.where(within("window_start", start, end))
    if expected_fields is not None:
        _, pages = validate_and_stage_pages(lake, pages, expected_fields)
    return load_bronze(lake, pages)


def load_bronze(lake: Lakehouse, pages: DataFrame) -> int:
    """Upsert successful fetches by location and window, and return the number of records loaded.

    ``pages`` must contain complete fetches. A fetch that failed or is no newer than the stored one
    leaves the window unchanged. An empty result does replace the window, because the source may
    have withdrawn its records.

    Loads may run concurrently. The latest run wins for each window, regardless of commit order.
    """
    bronze = Bronze(lake)
    requests = materialize(select_effective_requests(pages), "requests")
    incoming = fetch_outcomes(requests).where("succeeded")
    window_hours = requests.agg(collect_set(hour_number("window_start")))
    existing = bronze.read_hours(
        window_hours.first()[0] if bronze.version().folders else []
    )
    new_fetches = materialize(_select_newer_fetches(existing, incoming), "fetches")
    last_day = F.max(to_day(col("window_end") - MICROSECOND))
    day_stats = (
        new_fetches.groupBy(BRONZE_PAGES.period())
        .agg(last_day, F.sum("records"))
        .collect()
    )
    record_count = sum(count for _, _, count in day_stats)
    if day_stats:
        notes = {
            f"{_LONG_WINDOW_NOTE} {a} {b}": True for a, b, _ in day_stats if b and b > a
        }
        load_id = uuid4().hex
        arrival_note = {ARRIVAL_NOTE: load_id} if record_count else {}
        batch = get_fetch_pages(new_fetches, requests, pages).withColumn(
            "load_id", lit(load_id)
        )
        bronze.append(batch, **notes, **arrival_note)
    return record_count


def _summarise_fetches(pages: DataFrame) -> DataFrame:
    return pages.groupBy(*_LOAD_KEY, "run_id").agg(
        F.max("request_id").alias("last_request_id"), F.count("*").alias("page_count")
    )


def _select_newer_fetches(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the latest incoming fetch per location and window, if newer than any stored one."""
    candidates = incoming.withColumn("is_stored", lit(False)).unionByName(
        _summarise_fetches(existing).withColumn("is_stored", lit(True)),
        allowMissingColumns=True,
    )
    latest = keep_max_per_key(
        candidates,
        LOCATION_WINDOW_KEY,
        [*_RECENCY_ORDER, "is_stored"],
        ["records", "window_end"],
    )
    return latest.where(~col("is_stored"))
