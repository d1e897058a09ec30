"""Jobs that transform bronze into silver and gold, incrementally or as a full rebuild."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, when

from airstrata.ingest.pages import extract_page_records
from airstrata.plans.bronze import ARRIVAL_NOTE, Bronze
from airstrata.plans.transform import Transform
from airstrata.quality.checks import WARN, Check, run_checks
from airstrata.quality.gate import Audit, AuditLog, Run
from airstrata.silver.cleaning import PAGE_RECORDS, SILVER_KEY, get_valid_readings
from airstrata.silver.quarantine import quarantine_spec, rejected_readings
from airstrata.silver.store import SilverTable, silver_rows
from airstrata.storage.lakehouse import Lakehouse
from airstrata.storage.scratch import materialize
from airstrata.storage.tables import Table


def parse_readings(pages: DataFrame, *page_cols: str) -> DataFrame:
    """Parse pages into readings, materialized so that later stages do not reparse the bodies."""
    records = extract_page_records(
        pages, "request_id", "location_id", "sensor_id", "load_ts", *page_cols
    )
    return materialize(
        records.select(*PAGE_RECORDS.schema.names, *page_cols), "records"
    )


def transform_arrivals(lake: Lakehouse, rules: DataFrame, run: Run) -> Audit | None:
    """Incrementally transform any new bronze records, and complete any interrupted run.

    Returns ``None`` without writing if there is nothing to do.
    """
    transform = Transform(lake, rules, PAGE_RECORDS)
    bronze = Bronze(lake)
    current = bronze.version()
    progress = transform.silver.version().notes
    arrival = current.notes.get(ARRIVAL_NOTE)
    if arrival != progress.get("bronze_arrival"):
        readings = parse_readings(
            bronze.added_since(progress.get("bronze_version", 0), current)
        )
        transform.load(readings, bronze_arrival=arrival, bronze_version=current.number)
    return transform.release(run) if transform.pending_days() else None


def rebuild_silver(lake: Lakehouse, rules: DataFrame, run: Run) -> DataFrame:
    """Rebuild silver and quarantine from bronze, and return a diff against the previous silver.

    Merges never delete, so a record withdrawn by the source stays in silver until a rebuild. Each
    key is labelled ``same``, ``changed``, ``withdrawn`` or ``added``; the counts of the last three
    are stored as warnings. Gold is refreshed by the next transform run.
    """
    silver = SilverTable(lake, PAGE_RECORDS)
    quarantine = Table(lake, quarantine_spec(PAGE_RECORDS))
    before = silver.read()
    records = parse_readings(Bronze(lake).read())
    silver.overwrite(silver_rows(get_valid_readings(records, rules), PAGE_RECORDS))
    after = silver.read()
    quarantine.overwrite(rejected_readings(records, after, rules, PAGE_RECORDS))

    diff = materialize(_compare_silver(before, after), "silver_compared")
    checks = [
        Check(status, "value", WARN, count_if(col("status") == status))
        for status in ("changed", "withdrawn", "added")
    ]
    AuditLog(lake, "silver_rebuild").store(run, run_checks(diff, checks))
    return diff


def _compare_silver(before: DataFrame, after: DataFrame) -> DataFrame:
    merged = col("merged_value")
    rebuilt = col("rebuilt_value")
    status = (
        when(rebuilt.isNull(), "withdrawn")
        .when(merged.isNull(), "added")
        .when(merged == rebuilt, "same")
        .otherwise("changed")
    )
    return (
        before.select(*SILVER_KEY, col("value").alias("merged_value"))
        .join(
            after.select(*SILVER_KEY, col("value").alias("rebuilt_value")),
            SILVER_KEY,
            "full",
        )
        .withColumn("status", status)
    )
