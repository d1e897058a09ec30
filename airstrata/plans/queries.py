"""End-to-end scenarios for the batch jobs.

Each takes a Spark session and the input directory, simulates a production sequence of job runs in a
scratch lakehouse, and returns the final stored result.
"""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit

from airstrata.functions.clock import DAY, HOUR, at, to_day, with_hour, within
from airstrata.functions.numeric import nan_as_null
from airstrata.ingest.fetches import (
    LOCATION_WINDOW_KEY,
    select_effective_requests,
    fetch_outcomes,
    get_fetch_pages,
)
from airstrata.marts.overview import OVERVIEW_DAYS, STATION_OVERVIEW, station_overview
from airstrata.plans import alerting
from airstrata.plans.analyst_marts import MARTS, publish_analyst_marts
from airstrata.plans.backfill import Backfill
from airstrata.plans.bronze import Bronze, load_bronze
from airstrata.plans.circuit_breaker import validate_and_stage_pages
from airstrata.plans.from_bronze import (
    parse_readings,
    rebuild_silver,
    transform_arrivals,
)
from airstrata.plans.gold import PROVENANCE_COLUMNS, DailyGold
from airstrata.plans.lineage import LINEAGE, publish_lineage
from airstrata.plans.maintenance import maintain
from airstrata.plans.quality_marts import QUALITY_DAYS, publish_quality_marts
from airstrata.plans.reprocess import (
    reprocess,
    reprocess_from_bronze,
    create_station_tickets,
)
from airstrata.plans.station_dimension import StationDimension
from airstrata.plans.transform import Transform
from airstrata.plans.working_window import WorkingWindow
from airstrata.quality.gate import Run
from airstrata.silver.cleaning import (
    PAGE_RECORDS,
    SILVER_KEY,
    keep_latest,
    valid_readings_from_inputs,
    get_valid_readings,
)
from airstrata.silver.cover import with_reprocessed_flag
from airstrata.silver.layer import SilverLayer
from airstrata.silver.store import SilverTable
from airstrata.silver.timing import is_late
from airstrata.sources.deliveries import split_deliveries
from airstrata.sources.file_index import reading_file_index
from airstrata.sources.inputs import Inputs
from airstrata.storage.lakehouse import Lakehouse
from airstrata.storage.marts import Mart
from airstrata.storage.scratch import materialize
from airstrata.storage.tables import Table

YEAR_END = datetime(2026, 1, 1)


def ingest_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the earlier and later runs, replay the earlier ones, and return bronze."""
    lake = Lakehouse.scratch(spark, "ingest")
    earlier, later = split_deliveries(
        Inputs(spark, data_dir).api_pages, col("run_id"), 2
    )
    for batch in (earlier, later, earlier):
        load_bronze(lake, batch)
    return _bronze_contents(lake)


def concurrent_window_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the backfill runs and two groups of hourly runs concurrently, and return bronze."""
    pages = Inputs(spark, data_dir).api_pages
    lake = Lakehouse.scratch(spark, "concurrent")
    is_backfill = col("window_end") > col("window_start") + HOUR
    backfill_runs = materialize(
        pages.where(is_backfill).select("run_id").distinct(), "backfill_runs"
    )
    hourly_pages = pages.join(backfill_runs, "run_id", "left_anti")
    batches = [
        pages.join(backfill_runs, "run_id", "left_semi"),
        *split_deliveries(hourly_pages, col("run_id"), 2),
    ]
    with ThreadPoolExecutor(len(batches)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(load_bronze), lake, batch)
            for batch in batches
        ]
    for future in futures:
        future.result()
    return _bronze_contents(lake)


def drift_circuit_breaker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's malformed record count, circuit breaker status and admitted page count."""
    inputs = Inputs(spark, data_dir)
    lake = Lakehouse.scratch(spark, "breaker")
    run_results, admitted = validate_and_stage_pages(
        lake, inputs.api_pages, inputs.payload_fields
    )
    valid_pages = admitted.where(col("records").isNotNull())
    page_counts = valid_pages.groupBy("run_id").agg(
        count_distinct("request_id").alias("admitted_pages")
    )
    return run_results.join(page_counts, "run_id", "left").fillna({"admitted_pages": 0})


def transform_publish(
    spark: SparkSession, data_dir: str, as_of: datetime = YEAR_END
) -> DataFrame:
    """Run the transform once and return published daily gold, which is empty if the audit fails."""
    inputs = Inputs(spark, data_dir)
    transform = Transform(Lakehouse.scratch(spark, "transform"), inputs.unit_rules)
    transform.run(inputs.raw_readings, Run("full-load", as_of))
    return transform.gold.visible().drop(*PROVENANCE_COLUMNS)


def landing_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on landed pages as of their last window end, and return daily gold."""
    inputs = Inputs(spark, data_dir)
    lake = Lakehouse.scratch(spark, "chain")
    gold = DailyGold(lake, PAGE_RECORDS)
    if load_bronze(lake, inputs.api_pages):
        (as_of,) = inputs.api_pages.select(F.max("window_end")).first()
        transform_arrivals(lake, inputs.unit_rules, Run("full-load", as_of))
    return gold.visible().drop("min_value", "is_valid_day", *PROVENANCE_COLUMNS)


def rebuild_from_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare silver merged from every successful fetch with silver rebuilt from bronze alone."""
    inputs = Inputs(spark, data_dir)
    lake = Lakehouse.scratch(spark, "rebuild")
    pages, rules = inputs.api_pages, inputs.unit_rules
    load_bronze(lake, pages)
    requests = materialize(select_effective_requests(pages), "requests")
    successful_pages = get_fetch_pages(
        fetch_outcomes(requests).where("succeeded"), requests, pages
    )
    SilverTable(lake, PAGE_RECORDS).merge(
        get_valid_readings(parse_readings(successful_pages), rules)
    )
    return rebuild_silver(lake, rules, _historical_run("full-refresh"))


def silver_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert three batches in arrival order, replay the second, and return silver."""
    valid_readings = valid_readings_from_inputs(Inputs(spark, data_dir))
    july = date(2025, 7, 1)
    december = date(2025, 12, 1)
    first = valid_readings.where(col("load_ts") < at(july))
    second = valid_readings.where(within("load_ts", july, december))
    third = valid_readings.where(col("load_ts") >= at(december))
    silver = SilverTable(Lakehouse.scratch(spark, "merge"))
    for batch in (first, second, third, second):
        silver.merge(batch)
    value_columns = ["day_utc", "value", "reading_id", "sensor_id", "ts_utc", "load_ts"]
    return silver.read().select(*SILVER_KEY, *value_columns)


def quarantine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split all readings into clean and rejected rows, and return the quarantine table."""
    inputs = Inputs(spark, data_dir)
    transform = Transform(Lakehouse.scratch(spark, "quarantine"), inputs.unit_rules)
    transform.load(inputs.raw_readings)
    rejected = transform.quarantine.read().drop("sensor_id", "ts_local", "remark")
    return rejected.withColumn("raw_value", nan_as_null("raw_value"))


def gold_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    first_load_cutoff: datetime = datetime(2025, 10, 27, 12),
) -> DataFrame:
    """Return gold built from the early loads and incrementally refreshed with the later ones."""
    inputs = Inputs(spark, data_dir)
    transform = Transform(Lakehouse.scratch(spark, "refresh"), inputs.unit_rules)
    is_first_load = col("load_ts") < at(first_load_cutoff)
    for run_id, batch_filter in (("first", is_first_load), ("refresh", ~is_first_load)):
        transform.run(inputs.raw_readings.where(batch_filter), _historical_run(run_id))
    flagged = transform.gold.visible().withColumn(
        "refreshed", col("run_id") == "refresh"
    )
    return flagged.drop("min_value", "is_valid_day", *PROVENANCE_COLUMNS)


def backfill_year(spark: SparkSession, data_dir: str, year: int = 2025) -> DataFrame:
    """Summarize a one-year backfill that stops halfway, resumes, and then reloads January."""
    inputs = Inputs(spark, data_dir)
    lake = Lakehouse.scratch(spark, "backfill")
    job = Backfill(lake, reading_file_index(lake, inputs), inputs.unit_rules)
    start = date(year, 1, 1)
    end = date(year + 1, 1, 1)
    initial_chunks = job.run(start, end, chunks_per_step=6, max_chunks=6)
    job.run(start, end, chunks_per_step=6)
    job.load(initial_chunks[:1])
    return job.summary()


def rolling_window_refresh(
    spark: SparkSession, data_dir: str, as_of: datetime = YEAR_END
) -> DataFrame:
    """Return the 30-day working table, built four days before ``as_of`` and then advanced to it."""
    inputs = Inputs(spark, data_dir)
    lake = Lakehouse.scratch(spark, "working")
    window = WorkingWindow(lake, reading_file_index(lake, inputs), inputs.unit_rules)
    window.advance(as_of - 4 * DAY)
    window.advance(as_of)
    return window.read().select(*SILVER_KEY, "value", "reading_id", "load_ts")


def reprocess_requested_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the on-time readings, reprocess the operators' tickets, and return silver."""
    inputs = Inputs(spark, data_dir)
    lake = Lakehouse.scratch(spark, "reprocess")
    layer = SilverLayer(lake, inputs.unit_rules)
    layer.load(with_hour(inputs.raw_readings, "ts_utc").where(~is_late()))
    coverage = reprocess(layer, reading_file_index(lake, inputs), inputs.rerun_requests)
    flagged = with_reprocessed_flag(layer.silver.read(), coverage)
    return flagged.select(*SILVER_KEY, "value", "reading_id", "reprocessed")


def reprocess_bronze_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each window's first fetch, reprocess selected hours from bronze, and return silver.

    Reprocessing covers the operators' tickets and, for all stations, the morning of January 1.
    """
    inputs = Inputs(spark, data_dir)
    lake = Lakehouse.scratch(spark, "redo")
    pages, bronze = inputs.api_pages, Bronze(lake)
    load_bronze(lake, pages)
    requests = materialize(select_effective_requests(pages), "requests")
    successful_fetches = fetch_outcomes(requests).where("succeeded")
    first_fetches = successful_fetches.groupBy(*LOCATION_WINDOW_KEY).agg(
        F.min("run_id").alias("run_id")
    )
    transform = Transform(lake, inputs.unit_rules, PAGE_RECORDS)
    transform.run(
        parse_readings(get_fetch_pages(first_fetches, requests, pages)),
        _historical_run("first-fetches"),
    )

    morning_tickets = create_station_tickets(
        bronze.read(), YEAR_END, YEAR_END + 12 * HOUR
    )
    tickets = morning_tickets.union(
        inputs.rerun_requests.select(*morning_tickets.columns)
    )
    coverage = reprocess_from_bronze(transform, bronze, tickets)
    transform.release(_historical_run("reprocess"))
    flagged = with_reprocessed_flag(transform.silver.read(), coverage)
    return flagged.select(*SILVER_KEY, "value", "request_id", "reprocessed")


def gold_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source runs and pages of each daily aggregate published from the API pages."""
    inputs = Inputs(spark, data_dir)
    lake = Lakehouse.scratch(spark, "lineage")
    load_bronze(lake, inputs.api_pages)
    transform_arrivals(lake, inputs.unit_rules, _historical_run("full-load"))
    publish_lineage(lake, _historical_run("full-load"))
    return Mart(lake, LINEAGE).visible()


def quality_marts_publish(
    spark: SparkSession,
    data_dir: str,
    first_load_cutoff: datetime = datetime(2025, 7, 1, 12),
) -> DataFrame:
    """Load and publish two batches in turn, and return the outcome counts per station day."""
    inputs = Inputs(spark, data_dir)
    lake = Lakehouse.scratch(spark, "quality")
    readings = inputs.raw_readings
    layer = SilverLayer(lake, inputs.unit_rules)
    is_first_load = col("load_ts") < at(first_load_cutoff)
    layer.load(readings.where(is_first_load))
    publish_quality_marts(
        lake, readings.where(is_first_load), layer.rules, _historical_run("first")
    )
    layer.load(readings.where(~is_first_load))
    publish_quality_marts(lake, readings, layer.rules, _historical_run("second"))
    return Mart(lake, QUALITY_DAYS).visible()


def storage_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows visible before and after maintenance, and left on disk, per layer and day.

    Pages and readings are each loaded in three batches, and the second batch is replayed.
    """
    inputs = Inputs(spark, data_dir)
    lake = Lakehouse.scratch(spark, "maintenance")
    transform = Transform(lake, inputs.unit_rules)
    page_batches = split_deliveries(inputs.api_pages, col("run_id"), 3)
    reading_batches = split_deliveries(inputs.raw_readings, col("load_ts"), 3)
    for batch_index in (0, 1, 2, 1):
        load_bronze(lake, page_batches[batch_index])
        transform.run(
            reading_batches[batch_index], _historical_run(f"delivery-{batch_index}")
        )
    layers = {
        "bronze": (Bronze(lake), col("window_start")),
        "silver": (transform.silver, col("ts_utc")),
        "quarantine": (transform.quarantine, coalesce("ts_utc", "load_ts")),
        "gold": (transform.gold, col("day_utc")),
    }

    def count_rows(read_table: Callable[[Table], DataFrame], alias: str) -> DataFrame:
        layer_dfs = (
            read_table(table).select(
                lit(layer).alias("layer"), to_day(ts).alias("day_utc")
            )
            for layer, (table, ts) in layers.items()
        )
        grouped = reduce(DataFrame.union, layer_dfs).groupBy("layer", "day_utc")
        return grouped.agg(count("*").alias(alias))

    counts_before = materialize(count_rows(Table.read, "rows_before"), "before")
    maintain(lake, YEAR_END, kept_versions=1, max_writes=1)
    visible_counts = counts_before.join(
        count_rows(Table.read, "rows_after"), ["layer", "day_utc"], "full"
    )
    stored_counts = count_rows(
        lambda table: table.scan(table.all_folders()), "stored_rows"
    )
    return visible_counts.join(stored_counts, ["layer", "day_utc"], "full").fillna(0)


def station_dimension_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the station dimension, applying the last three days one by one and the last twice."""
    snapshots = Inputs(spark, data_dir).station_snapshots
    dimension = StationDimension(Lakehouse.scratch(spark, "stations"))
    recent_days = dimension.snapshots.partitions_of(snapshots)[-3:]
    dimension.load_history(snapshots.where(~col("snapshot_day").isin(recent_days)))
    for day in recent_days + recent_days[-1:]:
        dimension.run(snapshots, day)
    return dimension.stations.visible()


def dashboard_views(
    spark: SparkSession, data_dir: str, as_of: datetime = YEAR_END
) -> DataFrame:
    """Return the dashboard overview of each station for the last 30 days."""
    inputs = Inputs(spark, data_dir)
    recent = valid_readings_from_inputs(inputs).where(
        col("ts_utc") >= at(as_of - OVERVIEW_DAYS * DAY)
    )
    snapshots = inputs.station_snapshots
    limits = inputs.pollutant_limits
    mart = Mart(Lakehouse.scratch(spark, "dashboard"), STATION_OVERVIEW)
    mart.overwrite(station_overview(keep_latest(recent), snapshots, limits, as_of))
    return mart.visible()


def analyst_marts_publish(
    spark: SparkSession, data_dir: str, as_of: datetime = YEAR_END
) -> DataFrame:
    """Run the transform, publish the analyst marts, and return the row count of each."""
    inputs = Inputs(spark, data_dir)
    lake = Lakehouse.scratch(spark, "marts")
    run = Run("full-load", as_of)
    Transform(lake, inputs.unit_rules).run(inputs.raw_readings, run)
    publish_analyst_marts(lake, inputs, run)
    row_counts = [
        Mart(lake, mart.spec).visible().select(lit(name), count("*"))
        for name, mart in MARTS.items()
    ]
    return reduce(DataFrame.union, row_counts).toDF("mart", "row_count")


def alert_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts to send: failure bursts, missed deadlines and runs without data."""
    inputs = Inputs(spark, data_dir)
    lake = Lakehouse.scratch(spark, "outbox")
    alerting.record_alerts(
        lake, inputs.task_attempts, alerting.digest_requests(lake, inputs)
    )
    return alerting.outbox(lake)


def _historical_run(run_id: str) -> Run:
    """Create a run for historical data, with the freshness check disabled."""
    return Run(run_id, YEAR_END, max_age=None)


def _bronze_contents(lake: Lakehouse) -> DataFrame:
    return Bronze(lake).read().drop("client_id", "http_status", "payload", "load_id")
