"""Resumable backfill job that loads a long date range in monthly chunks."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, count, zeroifnull

from airstrata.functions.clock import days_in, month_chunks, month_of
from airstrata.operators.day_ranges import repartition_by_day_range
from airstrata.silver.layer import SilverLayer
from airstrata.sources.file_index import FileIndex
from airstrata.sources.inputs import RAW_READINGS
from airstrata.storage.lakehouse import Lakehouse
from airstrata.storage.tables import Table, TableSpec

Chunk = tuple[date, date]

BRONZE_READINGS = TableSpec("bronze_readings", RAW_READINGS, daily_by="ts_utc")


class Backfill:
    """Loads readings by event time into the raw, silver and quarantine tables."""

    def __init__(self, lake: Lakehouse, readings: FileIndex, rules: DataFrame) -> None:
        self.raw = Table(lake, BRONZE_READINGS)
        self._layer = SilverLayer(lake, rules)
        self.silver = self._layer.silver
        self._readings = readings

    def unfinished(self, start: date, end: date) -> list[Chunk]:
        """Return the monthly chunks of ``[start, end)`` that have not been fully loaded."""
        progress = self.silver.version().notes
        return [
            chunk
            for chunk in month_chunks(start, end)
            if _chunk_note_key(chunk) not in progress
        ]

    def run(
        self,
        start: date,
        end: date,
        chunks_per_step: int = 1,
        max_chunks: int | None = None,
    ) -> list[Chunk]:
        """Load up to ``max_chunks`` pending chunks of ``[start, end)`` and return them.

        Chunks in the same step share a scan and writes. An interruption loses at most one step.
        """
        pending = self.unfinished(start, end)[:max_chunks]
        for offset in range(0, len(pending), chunks_per_step):
            self.load(pending[offset : offset + chunks_per_step])
        return pending

    def load(self, chunks: Sequence[Chunk]) -> None:
        """Overwrite the chunks' raw partitions and merge them into silver, even if already loaded.

        The merge also marks the chunks as complete, so a chunk is never marked without its rows.
        """
        days = [day for chunk in chunks for day in days_in(*chunk)]
        deduplicated = repartition_by_day_range(
            self._readings.on_days(days), "ts_utc", ["reading_id"]
        ).distinct()
        self.raw.rewrite(days, lambda _: deduplicated, rebalance=False)
        progress = {_chunk_note_key(chunk): True for chunk in chunks}
        self._layer.load(self.raw.read(days), **progress)

    def summary(self) -> DataFrame:
        """Return raw and silver row counts and the sum of silver values, per month and station."""
        key = [month_of("ts_utc").alias("chunk_start"), "location_id"]
        silver_metrics = [
            count("*").alias("silver_rows"),
            F.sum("value").alias("sum_value"),
        ]
        raw = self.raw.read().groupBy(*key).agg(count("*").alias("raw_rows"))
        silver = self.silver.read().groupBy(*key).agg(*silver_metrics)
        return raw.join(silver, ["chunk_start", "location_id"], "left").select(
            "chunk_start",
            "location_id",
            add_months("chunk_start", 1).alias("chunk_end"),
            "raw_rows",
            zeroifnull("silver_rows").alias("silver_rows"),
            "sum_value",
        )


def _chunk_note_key(chunk: Chunk) -> str:
    start, end = chunk
    return f"backfilled {start} to {end}"
