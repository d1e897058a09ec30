"""Streaming jobs that alert on inactive stations and bursts of task failures."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, concat_ws, format_string, lead

from airstrata.functions.clock import EPOCH, HOUR, MINUTE, at, elapsed
from airstrata.monitoring.alerts import (
    BURST_KEY,
    BURST_MEASURES,
    DATA_ALERTS,
    BURST_MAX_GAP,
    failures_to_bursts,
    final_failures,
    record_burst_alerts,
    record_data_alerts,
)
from airstrata.schemas import BIGINT, STRING, TIMESTAMP, columns
from airstrata.sources.inputs import TASK_ATTEMPTS
from airstrata.storage.lakehouse import Lakehouse
from airstrata.storage.tables import Table, TableSpec
from airstrata.streaming.job import StreamJob
from airstrata.streaming.state import SessionStore, deduplicate_batch

DELIVERY_SPANS = TableSpec(
    "station_delivery_spans",
    columns(location_id=BIGINT, first_ts=TIMESTAMP, last_ts=TIMESTAMP),
    monthly_by="last_ts",
)
FINAL_FAILURES = TableSpec(
    "final_failures",
    columns(
        attempt_id=BIGINT,
        client_id=BIGINT,
        job=STRING,
        failed_ts=TIMESTAMP,
        batch_id=BIGINT,
    ),
    monthly_by="failed_ts",
)
BURST_ALERTS = TableSpec(
    "burst_alerts",
    columns(
        client_id=BIGINT,
        job=STRING,
        first_ts=TIMESTAMP,
        last_ts=TIMESTAMP,
        failure_count=BIGINT,
        first_attempt_id=BIGINT,
    ),
    monthly_by="last_ts",
)


class InactivityMonitor(StreamJob):
    """Detects stations that have sent no data for longer than the ``patience`` timeout.

    Any row counts as activity. The latest load timestamp across all stations serves as the current
    time, so inactivity is reported as soon as other stations advance it past the timeout, and a
    replay produces the same results as the live stream.
    """

    name = "silence_watch"
    schema = columns(location_id=BIGINT, load_ts=TIMESTAMP)
    patience = 3 * HOUR

    def __init__(self, lake: Lakehouse, inbox: str) -> None:
        super().__init__(lake, inbox)
        self._spans = SessionStore(
            Table(lake, DELIVERY_SPANS), ["location_id"], self.patience
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._spans.extend(batch_df, "load_ts", batch_id)
        if now := self._spans.clock():
            self._alert_until(now)

    def result(self) -> DataFrame:
        """Return all inactivity periods so far; ``resumed_ts`` is null for ongoing ones."""
        now = at(self._spans.clock() or EPOCH)
        resumed_ts = lead("first_ts").over(
            Window.partitionBy("location_id").orderBy("first_ts")
        )
        gaps_df = self._spans.table.read().select(
            "location_id",
            col("last_ts").alias("silent_since"),
            (col("last_ts") + self.patience).alias("alert_ts"),
            resumed_ts.alias("resumed_ts"),
        )
        gap_minutes = elapsed("silent_since", coalesce("resumed_ts", now), MINUTE)
        return gaps_df.where(col("alert_ts") < now).withColumn(
            "silent_minutes", gap_minutes
        )

    def _alert_until(self, now: datetime) -> None:
        last_check = Table(self.lake, DATA_ALERTS).version().notes.get("silences_until")
        sessions_df = self._spans.open_since(
            datetime.fromisoformat(last_check) if last_check else EPOCH
        )
        last_seen = col("last_ts").cast("string")
        alerts_df = sessions_df.select(
            concat_ws("@", "location_id", last_seen).alias("about"),
            (col("last_ts") + self.patience).alias("alert_ts"),
            format_string(
                "Station %d is silent since %s", "location_id", last_seen
            ).alias("subject"),
        )
        due_df = alerts_df.where(col("alert_ts") < at(now))
        record_data_alerts(
            self.lake, "silent_station", due_df, silences_until=now.isoformat()
        )


class AlertThrottle(StreamJob):
    """Records one alert per burst, a series of a job's final failures at most ten minutes apart."""

    name = "alert_throttle"
    schema = TASK_ATTEMPTS

    def __init__(self, lake: Lakehouse, inbox: str) -> None:
        super().__init__(lake, inbox)
        self._failures = Table(lake, FINAL_FAILURES)
        self._bursts = SessionStore(
            Table(lake, BURST_ALERTS), BURST_KEY, BURST_MAX_GAP, BURST_MEASURES
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return final_failures(stream_df)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        new_df = deduplicate_batch(self._failures, batch_df, "attempt_id", batch_id)
        self._bursts.extend(failures_to_bursts(new_df), "first_ts", batch_id)
        min_ts, _ = self._failures.time_span(batch_df)
        record_burst_alerts(self.lake, self._bursts.open_since(min_ts))

    def result(self) -> DataFrame:
        """Return one row per burst, with its first and last failure times and failure count."""
        return self._bursts.table.read()
