"""Alert tables consumed by a downstream notifier. This module does not send notifications."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, concat_ws, format_string, lit

from airstrata.functions.clock import MINUTE
from airstrata.operators.dedup import keep_max_per_key
from airstrata.schemas import BIGINT, INT, STRING, TIMESTAMP, columns, from_values
from airstrata.storage.lakehouse import Lakehouse
from airstrata.storage.tables import Table, TableSpec

# One initial attempt plus two retries.
MAX_ATTEMPTS = 3
TASK_KEY = ["run_id", "task", "location_id"]
# A burst is a sequence of final failures for one client and job, with gaps within BURST_MAX_GAP.
BURST_KEY = ["client_id", "job"]
BURST_MEASURES = {"failure_count": F.sum, "first_attempt_id": F.min}
BURST_MAX_GAP = 10 * MINUTE

TASK_ALERTS = TableSpec(
    "task_alerts",
    columns(
        attempt_id=BIGINT,
        run_id=BIGINT,
        job=STRING,
        task=STRING,
        location_id=BIGINT,
        try_number=INT,
        error_kind=STRING,
        alert_ts=TIMESTAMP,
        subject=STRING,
    ),
    monthly_by="alert_ts",
)
# Data alerts. ``about`` identifies the run or station and is unique within a ``kind``.
DATA_ALERTS = TableSpec(
    "data_alerts",
    columns(about=STRING, alert_ts=TIMESTAMP, subject=STRING, kind=STRING),
    monthly_by="alert_ts",
)


def is_final_failure() -> Column:
    """Check whether an attempt failed with no retries left, ignoring ``no_data`` (empty window)."""
    return (
        (col("outcome") == "failed")
        & (col("try_number") >= MAX_ATTEMPTS)
        & ~col("error_kind").eqNullSafe("no_data")
    )


def failure_time() -> Column:
    """Return an attempt's end time, falling back to its start time if no end was recorded."""
    return coalesce("ended_ts", "started_ts")


def final_failures(attempts: DataFrame) -> DataFrame:
    """Return the attempts that are final failures, with their ``failed_ts``."""
    failures = attempts.where(is_final_failure())
    return failures.select("attempt_id", *BURST_KEY, failure_time().alias("failed_ts"))


def failures_to_bursts(failures: DataFrame) -> DataFrame:
    """Convert each ``final_failures`` row to a single-failure burst for later merging."""
    return failures.select(
        *BURST_KEY,
        col("failed_ts").alias("first_ts"),
        col("failed_ts").alias("last_ts"),
        lit(1).alias("failure_count"),
        col("attempt_id").alias("first_attempt_id"),
    )


def record_burst_alerts(lake: Lakehouse, bursts: DataFrame) -> None:
    """Insert an alert with the current failure count for each burst that does not have one."""
    subject = format_string(
        "%s: final task failures of client %d: %d", "job", "client_id", "failure_count"
    )
    alerts = bursts.select(
        concat_ws("/", *BURST_KEY, col("first_ts").cast("string")).alias("about"),
        col("first_ts").alias("alert_ts"),
        subject.alias("subject"),
    )
    record_data_alerts(lake, "tasks_failed", alerts)


def failed_tasks(attempts: DataFrame) -> DataFrame:
    """Build one alert row for each task whose latest attempt is a final failure."""
    # Filter before the shuffle: earlier attempts neither trigger alerts nor supersede later ones.
    final_attempts = attempts.where(col("try_number") >= MAX_ATTEMPTS)
    detail_cols = ["job", "outcome", "error_kind", "started_ts", "ended_ts"]
    latest_attempts = keep_max_per_key(
        final_attempts, TASK_KEY, ["try_number", "attempt_id"], detail_cols
    )
    subject = concat_ws(
        " ",
        format_string("%s: %s failed in run %d", "job", "task", "run_id"),
        concat(lit("for station "), "location_id"),
        concat(lit("("), "error_kind", lit(")")),
    )
    alerts = latest_attempts.withColumns(
        {"alert_ts": failure_time(), "subject": subject}
    )
    return alerts.where(is_final_failure()).select(*TASK_ALERTS.schema.names)


def record_task_alerts(lake: Lakehouse, attempts: DataFrame) -> DataFrame:
    """Insert an alert for each failed task that does not have one, and return all stored alerts."""
    table = Table(lake, TASK_ALERTS)
    table.insert_new(failed_tasks(attempts), TASK_KEY)
    return table.read()


def record_data_alerts(
    lake: Lakehouse, kind: str, alerts: DataFrame, **metadata: str
) -> None:
    """Insert alert rows (``about``, ``alert_ts``, ``subject``), skipping any that already exist."""
    labelled = alerts.withColumn("kind", lit(kind))
    Table(lake, DATA_ALERTS).insert_new(labelled, ["kind", "about"], **metadata)


def record_data_alert(
    lake: Lakehouse, kind: str, entity_id: str, alert_ts: datetime, subject: str
) -> None:
    """Insert a single alert unless it already exists."""
    alert = from_values(
        lake.spark, DATA_ALERTS.schema, [(entity_id, alert_ts, subject, kind)]
    )
    record_data_alerts(lake, kind, alert)
