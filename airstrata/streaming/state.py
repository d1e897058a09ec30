"""Streaming state that persists across micro-batches.

State that grows with the data is stored in tables rather than Spark's state store, which would
hold every key of a large catch-up batch on the executors, send all rows of a hot key to one task,
and drop rows that arrive behind the watermark.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit

from airstrata.functions.clock import month_of
from airstrata.operators.spans import merge_spans
from airstrata.storage.tables import Table


def has_batch(table: Table, batch_id: int) -> bool:
    """Return whether the batch is already committed. Each write must record its ``batch_id``."""
    return batch_id <= table.version().notes.get("batch_id", -1)


def deduplicate_batch(
    table: Table, batch_df: DataFrame, id_col: str, batch_id: int
) -> DataFrame:
    """Deduplicate a batch on ``id_col``, both within the batch and against earlier batches.

    Each unique row is stored in ``table`` with the ID of the first batch that contained it, so a
    replay returns the same rows. Only the batch's time range is checked for duplicates.
    """
    span = table.time_span(batch_df)
    tagged_df = batch_df.withColumn("batch_id", lit(batch_id).cast("bigint"))
    table.insert_once(tagged_df, [id_col], span)
    return table.read_span(span).where(col("batch_id") == batch_id).drop("batch_id")


class SessionStore:
    """Stores sessions in a table partitioned by the month of ``last_ts``.

    Unlike a session window, it needs no watermark: events may arrive out of order, and open
    sessions are visible. Each batch rewrites only the partitions it could affect.
    """

    def __init__(
        self,
        table: Table,
        key: Sequence[str],
        max_gap: timedelta,
        measures: Mapping[str, Callable[[str], Column]] | None = None,
    ) -> None:
        self.table = table
        self._key = key
        self._max_gap = max_gap
        self._measures = measures

    def clock(self) -> datetime | None:
        """Return the maximum event time seen so far, or ``None`` before the first event."""
        max_event_time = self.table.version().notes.get("clock")
        return datetime.fromisoformat(max_event_time) if max_event_time else None

    def open_since(self, event_time: datetime) -> DataFrame:
        """Return a superset of the sessions an event at or after ``event_time`` could extend."""
        return self.table.read(self._months_open_since(event_time))

    def extend(self, events_df: DataFrame, ts_col: str, batch_id: int) -> None:
        """Merge a batch of events into the sessions, unless the batch is already committed."""
        if has_batch(self.table, batch_id):
            return
        min_ts, max_ts, batch_months = events_df.agg(
            F.min(ts_col), F.max(ts_col), collect_set(month_of(ts_col))
        ).first()
        if min_ts is None:
            return
        new_df = events_df.withColumns(
            {"first_ts": col(ts_col), "last_ts": col(ts_col)}
        )

        def merge_sessions(existing_df: DataFrame) -> DataFrame:
            sessions_df = existing_df.unionByName(new_df.select(*existing_df.columns))
            return merge_spans(sessions_df, self._key, self._max_gap, self._measures)

        self.table.rewrite(
            [*self._months_open_since(min_ts), *batch_months],
            merge_sessions,
            batch_id=batch_id,
            clock=max(max_ts, self.clock() or max_ts).isoformat(),
        )

    def _months_open_since(self, event_time: datetime) -> list[date]:
        first_month = (event_time - self._max_gap).date().replace(day=1)
        return [
            month for month in self.table.version().partitions() if month >= first_month
        ]
