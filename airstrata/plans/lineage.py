"""Lineage from each published daily aggregate to its source ingest runs and pages."""

from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_if, sort_array, when
from pyspark.sql.types import ArrayType

from airstrata.marts.aggregates import STATION_DAY_KEY
from airstrata.plans.bronze import Bronze
from airstrata.plans.gold import DailyGold
from airstrata.plans.publishing import audit_and_publish
from airstrata.quality.checks import ERROR, Check
from airstrata.quality.gate import Audit, Run
from airstrata.schemas import BIGINT, DATE, DOUBLE, STRING, columns
from airstrata.silver.cleaning import PAGE_RECORDS
from airstrata.silver.store import SilverTable
from airstrata.storage.lakehouse import Lakehouse
from airstrata.storage.tables import TableSpec

LINEAGE = TableSpec(
    "gold_lineage",
    columns(
        location_id=BIGINT,
        pollutant=STRING,
        day_utc=DATE,
        run_id=BIGINT,
        hour_count=BIGINT,
        request_ids=ArrayType(BIGINT),
        contribution=DOUBLE,
        gold_mean=DOUBLE,
    ),
    monthly_by="day_utc",
)


def publish_lineage(lake: Lakehouse, run: Run) -> Audit:
    """Publish the hour count, request IDs and contribution to the mean per gold row and ingest run.

    Lineage is derived from the silver version that gold was built from. Publishing is blocked
    unless each gold row's contributions sum to its published mean and every page is still in bronze.
    """
    gold = DailyGold(lake, PAGE_RECORDS)
    silver = SilverTable(lake, PAGE_RECORDS)
    gold_version = gold.version()
    gold_df = gold.read(version=gold_version).select(
        *STATION_DAY_KEY,
        col("hour_count").alias("all_hours"),
        col("mean_value").alias("gold_mean")
    )
    # Each gold row has at most 24 silver rows, which bounds the size of ``request_ids``.
    run_totals = (
        silver.read(version=silver.version(gold_version.notes.get("silver_version", 0)))
        .join(Bronze(lake).read().select("request_id", "run_id"), "request_id", "left")
        .groupBy(*STATION_DAY_KEY, "run_id")
        .agg(
            count("*").alias("hour_count"),
            sort_array(collect_set("request_id")).alias("request_ids"),
            F.sum("value").alias("total"),
        )
    )
    lineage_df = run_totals.join(gold_df, STATION_DAY_KEY, "full")
    lineage_df = lineage_df.withColumn("contribution", col("total") / col("all_hours"))

    mean = F.max("gold_mean")
    gold_key = tuple(STATION_DAY_KEY)
    matches_mean = F.abs(F.sum("contribution") - mean) <= 1e-9 * (1 + mean)
    checks = [
        Check(
            "adds_up",
            "contribution",
            ERROR,
            when(matches_mean, 0).otherwise(1),
            gold_key,
        ),
        Check(
            "in_bronze",
            "request_ids",
            ERROR,
            count_if(col("run_id").isNull()),
            gold_key,
        ),
    ]
    lineage_df = lineage_df.select(*LINEAGE.schema.names)
    return audit_and_publish(
        lake, LINEAGE, [*STATION_DAY_KEY, "run_id"], lineage_df, run, checks
    )
