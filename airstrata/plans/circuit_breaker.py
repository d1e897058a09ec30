"""Circuit breaker that blocks runs with schema drift from being loaded into bronze."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, format_string

from airstrata.ingest.drift import check_schema_drift
from airstrata.ingest.pages import with_record_count
from airstrata.monitoring.alerts import record_data_alerts
from airstrata.operators.joins import broadcast_if_small
from airstrata.storage.lakehouse import Lakehouse
from airstrata.storage.scratch import materialize


def validate_and_stage_pages(
    lake: Lakehouse, pages: DataFrame, expected_fields: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Check each run for schema drift, alert on failures, and stage passing runs for bronze.

    Returns the per-run results and the staged pages with their ``records`` counts. Invalid pages
    are kept with a null count, because the load uses them to detect failed fetches.
    """
    results = materialize(check_schema_drift(pages, expected_fields), "verdicts")
    subject = format_string(
        "Run %d was held back: %d of %d records break the agreed shape",
        *("run_id", "broken_records", "records"),
    )
    blocked_runs = results.where("tripped")
    alerts = blocked_runs.select(
        col("run_id").cast("string").alias("about"),
        col("last_load_ts").alias("alert_ts"),
        subject.alias("subject"),
    )
    record_data_alerts(lake, "schema_drift", alerts)
    accepted = pages.join(
        broadcast_if_small(blocked_runs.select("run_id")), "run_id", "left_anti"
    )
    return results.drop("last_load_ts"), materialize(
        with_record_count(accepted), "admitted"
    )
