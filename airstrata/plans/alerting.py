"""Alerting job that collects all operational alerts in a single outbox."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, format_string, when

from airstrata.ingest.fetches import PAGE_KEY
from airstrata.ingest.outcomes import run_outcomes
from airstrata.ingest.pages import with_record_count
from airstrata.monitoring import alerts
from airstrata.monitoring.alerts import DATA_ALERTS, record_data_alerts
from airstrata.monitoring.runs import overrunning_runs
from airstrata.operators.spans import merge_spans
from airstrata.schemas import BIGINT, columns
from airstrata.sources.file_index import digested_file_index
from airstrata.sources.inputs import API_PAGES, Inputs
from airstrata.storage.lakehouse import Lakehouse
from airstrata.storage.tables import Table, TableSpec

# The request fields needed for alerting. Duplicate rows do not affect the outcomes.
_DIGEST_FIELDS = [
    API_PAGES[name] for name in (*PAGE_KEY, "window_end", "request_id", "load_ts")
]
REQUEST_DIGESTS = TableSpec(
    "request_digests", columns(_DIGEST_FIELDS, records=BIGINT), monthly_by="load_ts"
)


def digest_requests(lake: Lakehouse, inputs: Inputs) -> DataFrame:
    """Update the digest table and return all requests with their ``records`` counts.

    Only response bodies in new files are parsed.
    """
    digests = Table(lake, REQUEST_DIGESTS)
    file_index = digested_file_index(lake, inputs)
    new_pages = file_index.unread()
    digests.append(with_record_count(new_pages))
    file_index.add(new_pages)
    return digests.read()


def record_alerts(lake: Lakehouse, attempts: DataFrame, pages: DataFrame) -> None:
    """Record one alert per burst of task failures, missed deadline and ingest run without data.

    ``pages`` may be raw pages or their digests. The individual failures in a burst are stored in
    ``task_alerts``.
    """
    alerts.record_task_alerts(lake, attempts)
    failures = alerts.failures_to_bursts(alerts.final_failures(attempts).distinct())
    bursts = merge_spans(
        failures, alerts.BURST_KEY, alerts.BURST_MAX_GAP, alerts.BURST_MEASURES
    )
    alerts.record_burst_alerts(lake, bursts)

    deadline_alerts = overrunning_runs(attempts).select(
        concat_ws("/", "job", "run_id").alias("about"),
        col("deadline_ts").alias("alert_ts"),
        format_string("%s: run %d missed its deadline", "job", "run_id").alias(
            "subject"
        ),
    )
    record_data_alerts(lake, "deadline", deadline_alerts)

    reason = when(col("status") == "all_failed", "every fetch failed").otherwise(
        "stale data"
    )
    no_data_runs = run_outcomes(pages).where("alert")
    no_data_alerts = no_data_runs.select(
        col("run_id").cast("string").alias("about"),
        col("started_ts").alias("alert_ts"),
        format_string("Ingest run %d: %s", "run_id", reason).alias("subject"),
    )
    record_data_alerts(lake, "no_data", no_data_alerts)


def outbox(lake: Lakehouse) -> DataFrame:
    """Return all recorded alerts, including those from the quality gate and circuit breaker.

    ``kind`` and ``about`` form a stable key that a notifier can use to track sent alerts.
    """
    return (
        Table(lake, DATA_ALERTS).read().select("kind", "about", "alert_ts", "subject")
    )
