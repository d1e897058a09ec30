"""Command-line interface with one subcommand per job, for use by a scheduler.

Every command is safe to rerun after an interruption. The exit code is 1 if an audit blocked publishing.
"""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from airstrata.functions.clock import DAY, days_in
from airstrata.named_queries import named_queries
from airstrata.plans import alerting, maintenance
from airstrata.plans.analyst_marts import MARTS, publish_analyst_marts
from airstrata.plans.backfill import Backfill
from airstrata.plans.bronze import Bronze, ingest_window
from airstrata.plans.from_bronze import rebuild_silver, transform_arrivals
from airstrata.plans.landing_scan import landed_pages
from airstrata.plans.lineage import publish_lineage
from airstrata.plans.quality_marts import publish_quality_marts
from airstrata.plans.reprocess import (
    reprocess,
    reprocess_from_bronze,
    create_station_tickets,
)
from airstrata.plans.restatement import roll_out_rules, get_active_rules
from airstrata.plans.station_dimension import StationDimension
from airstrata.plans.transform import Transform
from airstrata.plans.working_window import WORKING_DAYS, WorkingWindow
from airstrata.quality.gate import FAIL, Audit, Run
from airstrata.schemas import from_values
from airstrata.session import build_session
from airstrata.silver.cleaning import FEEDS, PAGE_RECORDS, READINGS
from airstrata.sources.file_index import reading_file_index
from airstrata.sources.inputs import RERUN_REQUESTS, UNIT_RULES, Inputs
from airstrata.storage.lakehouse import Lakehouse
from airstrata.streaming.pages import PageIngestJob
from airstrata.streaming.readings import (
    FeedHealth,
    LiveHourly,
    LoadDedup,
    TransformOnArrival,
)
from airstrata.streaming.watchdogs import AlertThrottle, InactivityMonitor

BASIC_STREAMING_JOBS = {
    job.name: job
    for job in (PageIngestJob, LoadDedup, InactivityMonitor, AlertThrottle)
}
CLEANING_STREAMING_JOBS = {
    job.name: job for job in (TransformOnArrival, LiveHourly, FeedHealth)
}

Command = Callable[[Lakehouse, Inputs, Namespace], int | None]


def run_ingest(lake: Lakehouse, inputs: Inputs, args: Namespace) -> None:
    """Load a time window's API pages into bronze, guarded by the schema drift circuit breaker."""
    window = (args.start, args.end)
    landing_dir = args.landing
    pages_df = (
        landed_pages(lake, landing_dir, *window)
        if landing_dir
        else inputs.pages_of_windows(*window)
    )
    expected_fields_df = None if args.ignore_drift else inputs.payload_fields
    print(
        f"{ingest_window(lake, pages_df, *window, expected_fields_df)} records loaded"
    )


def run_transform(lake: Lakehouse, inputs: Inputs, args: Namespace) -> int:
    """Clean new readings into silver, audit it, and publish daily gold if the audit passes."""
    transform = _build_transform(lake, inputs, args)
    run = _build_run(args)
    if transform.feed is PAGE_RECORDS:
        return _report_audit("silver", transform_arrivals(lake, transform.rules, run))
    return _report_audit("silver", transform.catch_up(inputs, run, args.loaded_since))


def run_audit(lake: Lakehouse, inputs: Inputs, args: Namespace) -> int:
    """Rerun only the audit stage of a transform run."""
    transform = _build_transform(lake, inputs, args)
    return _report_audit("silver", transform.audit(_build_run(args)))


def run_publish(lake: Lakehouse, inputs: Inputs, args: Namespace) -> None:
    """Rerun only the publish stage of a transform run."""
    transform = _build_transform(lake, inputs, args)
    print("gold published" if transform.publish(_build_run(args)) else "gold unchanged")


def run_marts(lake: Lakehouse, inputs: Inputs, args: Namespace) -> int:
    """Publish the dashboard and analyst marts from the latest audited data."""
    feed = FEEDS[args.feed]
    mart_names = args.only or MARTS
    audits = publish_analyst_marts(lake, inputs, _build_run(args), feed, mart_names)
    return max(_report_audit(name, audit) for name, audit in audits.items())


def run_quality(lake: Lakehouse, inputs: Inputs, args: Namespace) -> int:
    """Publish the data-quality marts from the silver and quarantine tables."""
    readings_df = inputs.readings_loaded(datetime.min, args.as_of)
    rules = get_active_rules(lake, inputs.unit_rules)
    audits = publish_quality_marts(lake, readings_df, rules, _build_run(args))
    return max(_report_audit(name, audit) for name, audit in audits.items())


def run_lineage(lake: Lakehouse, inputs: Inputs, args: Namespace) -> int:
    """Publish the lineage (source runs and pages) of each daily aggregate derived from bronze."""
    return _report_audit("lineage", publish_lineage(lake, _build_run(args)))


def run_learn(lake: Lakehouse, inputs: Inputs, args: Namespace) -> None:
    """Fit the per-series baselines that later audits use to score new hourly readings."""
    transform = _build_transform(lake, inputs, args)
    transform.learn_normal_levels(inputs.station_snapshots)


def run_snapshot(lake: Lakehouse, inputs: Inputs, args: Namespace) -> None:
    """Apply a daily station snapshot to the SCD type 2 dimension, or load all history if no day is given."""
    dimension = StationDimension(lake)
    if args.day:
        dimension.run(inputs.station_snapshots, args.day)
    else:
        dimension.load_history(inputs.station_snapshots)
    print(f"stations are as of {dimension.applied_day()}")


def run_backfill(lake: Lakehouse, inputs: Inputs, args: Namespace) -> None:
    """Backfill a date range in monthly chunks, skipping completed chunks."""
    job = Backfill(
        lake,
        reading_file_index(lake, inputs),
        get_active_rules(lake, inputs.unit_rules),
    )
    loaded_chunks = job.run(args.start, args.end, args.chunks_per_step, args.max_chunks)
    print(
        f"{len(loaded_chunks)} chunks loaded, {len(job.unfinished(args.start, args.end))} left"
    )


def run_working_window(lake: Lakehouse, inputs: Inputs, args: Namespace) -> None:
    """Advance the rolling working table."""
    file_index = reading_file_index(lake, inputs)
    rules = get_active_rules(lake, inputs.unit_rules)
    WorkingWindow(lake, file_index, rules).advance(args.as_of, args.days)


def run_reprocess(lake: Lakehouse, inputs: Inputs, args: Namespace) -> None:
    """Reprocess silver for the given station windows, defaulting to the operators' rerun requests."""
    transform = _build_transform(lake, inputs, args)
    requests_df = _build_fetch_tasks(lake, inputs, args)
    if transform.feed is PAGE_RECORDS:
        reprocess_from_bronze(transform, Bronze(lake), requests_df)
    else:
        reprocess(transform, reading_file_index(lake, inputs), requests_df)


def run_restate(lake: Lakehouse, inputs: Inputs, args: Namespace) -> int:
    """Restate historical data with a new version of the unit rules, which later runs also use."""
    new_rules_df = lake.spark.read.schema(UNIT_RULES).parquet(args.rules)
    run = replace(_build_run(args), max_age=None)
    return _report_audit(
        "silver",
        roll_out_rules(lake, inputs.unit_rules, new_rules_df, run, FEEDS[args.feed]),
    )


def run_rebuild(lake: Lakehouse, inputs: Inputs, args: Namespace) -> None:
    """Rebuild silver from bronze, removing records that were deleted at the source."""
    rules = get_active_rules(lake, inputs.unit_rules, PAGE_RECORDS)
    diff_df = rebuild_silver(lake, rules, Run(args.run_id, _utc_now()))
    diff_df.groupBy("status").count().orderBy("status").show()


def run_alerts(lake: Lakehouse, inputs: Inputs, args: Namespace) -> None:
    """Record alerts for bursts of failures, missed deadlines and ingest runs without data."""
    alerting.record_alerts(
        lake, inputs.task_attempts, alerting.digest_requests(lake, inputs)
    )
    alerting.outbox(lake).groupBy("kind").count().orderBy("kind").show()


def run_stream(lake: Lakehouse, inputs: Inputs, args: Namespace) -> None:
    """Process new files in an inbox directory, once or on a trigger interval."""
    if args.job in CLEANING_STREAMING_JOBS:
        rules = get_active_rules(lake, inputs.unit_rules)
        job = CLEANING_STREAMING_JOBS[args.job](lake, args.inbox, rules)
    else:
        job = BASIC_STREAMING_JOBS[args.job](lake, args.inbox)
    if args.every:
        query = job.start(processingTime=args.every)
        while not query.awaitTermination(int(DAY.total_seconds())):
            if args.keep_versions:
                maintenance.maintain(lake, _utc_now(), args.keep_versions)
    else:
        job.drain()


def run_query(lake: Lakehouse, inputs: Inputs, args: Namespace) -> None:
    """Run a named query over the input tables, and show or write its result."""
    result_df = named_queries()[args.name](lake.spark, inputs.folder)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)


def run_maintain(lake: Lakehouse, inputs: Inputs, args: Namespace) -> None:
    """Compact fragmented partitions and print the directories that no retained version references."""
    maintenance.maintain(lake, _utc_now(), args.keep_versions, args.max_writes)
    for path in maintenance.removable_folders(lake, args.keep_versions):
        print(path)


def utc_time(text: str) -> datetime:
    """Parse an ISO timestamp into a naive UTC datetime, assuming UTC if it has no offset."""
    ts = datetime.fromisoformat(text)
    return ts.astimezone(UTC).replace(tzinfo=None) if ts.tzinfo else ts


def build_parser() -> ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = ArgumentParser(prog="airstrata", description=__doc__)
    parser.add_argument("--inputs", required=True, help="folder of the input tables")
    parser.add_argument(
        "--lake", help="folder of the stored tables; without it, a scratch one"
    )
    parser.add_argument(
        "--namespace", default="air", help="catalog database of the views"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, command: Command) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    def add_feed_command(name: str, command: Command) -> ArgumentParser:
        subparser = add_command(name, command)
        subparser.add_argument(
            "--feed",
            choices=FEEDS,
            default=READINGS.name,
            help="raw readings or bronze's records",
        )
        return subparser

    def add_audited_command(name: str, command: Command) -> ArgumentParser:
        return add_run_arguments(add_feed_command(name, command))

    def add_run_arguments(subparser: ArgumentParser) -> ArgumentParser:
        subparser.add_argument(
            "--as-of", type=utc_time, required=True, help="the run's time"
        )
        subparser.add_argument(
            "--run-id", help="by default derived from the run's time"
        )
        return subparser

    ingest_parser = add_command("ingest", run_ingest)
    ingest_parser.add_argument("--start", type=utc_time, required=True)
    ingest_parser.add_argument("--end", type=utc_time, required=True, help="exclusive")
    ingest_parser.add_argument(
        "--landing", help="read JSON lines from here instead of api_pages"
    )
    ingest_parser.add_argument(
        "--ignore-drift", action="store_true", help="let all runs through"
    )

    transform_parser = add_audited_command("transform", run_transform)
    transform_parser.add_argument(
        "--loaded-since", type=utc_time, help="by default, since the last run"
    )
    add_audited_command("audit", run_audit)
    add_audited_command("publish", run_publish)
    add_audited_command("marts", run_marts).add_argument(
        "--only", nargs="+", choices=MARTS
    )
    add_run_arguments(add_command("quality", run_quality))
    add_run_arguments(add_command("lineage", run_lineage))
    add_feed_command("learn", run_learn)
    add_command("snapshot", run_snapshot).add_argument("--day", type=date.fromisoformat)

    backfill_parser = add_command("backfill", run_backfill)
    backfill_parser.add_argument("--start", type=date.fromisoformat, required=True)
    backfill_parser.add_argument(
        "--end", type=date.fromisoformat, required=True, help="exclusive"
    )
    backfill_parser.add_argument("--chunks-per-step", type=int, default=1)
    backfill_parser.add_argument("--max-chunks", type=int, help="stop after this many")

    window_parser = add_command("working-window", run_working_window)
    window_parser.add_argument("--as-of", type=utc_time, required=True)
    window_parser.add_argument("--days", type=int, default=WORKING_DAYS)

    reprocess_parser = add_feed_command("reprocess", run_reprocess)
    reprocess_parser.add_argument(
        "--window", nargs=3, action="append", metavar=("STATION", "START", "END")
    )
    reprocess_parser.add_argument(
        "--all-stations", nargs=2, type=utc_time, metavar=("START", "END")
    )
    restate_parser = add_audited_command("restate", run_restate)
    restate_parser.add_argument(
        "--rules", required=True, help="the new edition, as Parquet"
    )
    add_command("rebuild", run_rebuild).add_argument("--run-id", required=True)
    add_command("alerts", run_alerts)

    stream_parser = add_command("stream", run_stream)
    stream_parser.add_argument(
        "job", choices=[*BASIC_STREAMING_JOBS, *CLEANING_STREAMING_JOBS]
    )
    stream_parser.add_argument(
        "--inbox", required=True, help="folder in which Parquet files land"
    )
    stream_parser.add_argument(
        "--every", help="keep running, with an interval such as '1 minute'"
    )
    stream_parser.add_argument(
        "--keep-versions", type=int, help="with --every, also maintain daily"
    )

    query_parser = add_command("query", run_query)
    query_parser.add_argument(
        "name", choices=named_queries(), metavar="NAME", help="one of %(choices)s"
    )
    query_parser.add_argument("--output", help="a new folder for the result as Parquet")

    maintain_parser = add_command("maintain", run_maintain)
    maintain_parser.add_argument(
        "--keep-versions", type=int, default=maintenance.RETAINED_VERSIONS
    )
    maintain_parser.add_argument(
        "--max-writes", type=int, default=maintenance.MAX_WRITES_PER_PARTITION
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code."""
    args = build_parser().parse_args(argv)
    spark = spark or build_session()
    if args.lake:
        lake = Lakehouse(spark, args.namespace, args.lake)
    else:
        lake = Lakehouse.scratch(spark, args.namespace)
    return args.command(lake, Inputs(spark, args.inputs), args) or 0


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def _build_transform(lake: Lakehouse, inputs: Inputs, args: Namespace) -> Transform:
    feed = FEEDS[args.feed]
    return Transform(lake, get_active_rules(lake, inputs.unit_rules, feed), feed)


def _build_fetch_tasks(lake: Lakehouse, inputs: Inputs, args: Namespace) -> DataFrame:
    if not (args.window or args.all_stations):
        return inputs.rerun_requests
    request_rows = [
        (index, int(location_id), utc_time(start), utc_time(end), None)
        for index, (location_id, start, end) in enumerate(args.window or [])
    ]
    requests_df = from_values(lake.spark, RERUN_REQUESTS, request_rows)
    if not args.all_stations:
        return requests_df
    (start, end), transform = args.all_stations, _build_transform(lake, inputs, args)
    days = days_in(start.date(), end.date() + DAY)
    if transform.feed is PAGE_RECORDS:
        source_df = Bronze(lake).reaching(days)
    else:
        source_df = reading_file_index(lake, inputs).on_days(days)
    stations_df = source_df.select("location_id").union(
        transform.silver.read(days).select("location_id")
    )
    return requests_df.unionByName(
        create_station_tickets(stations_df, start, end), allowMissingColumns=True
    )


def _build_run(args: Namespace) -> Run:
    return Run(args.run_id or f"{args.as_of:%Y%m%dT%H%M%S}", args.as_of)


def _report_audit(dataset: str, audit: Audit | None) -> int:
    if audit is None:
        print(f"{dataset}: no new data")
        return 0
    print(f"{dataset}:", audit.verdict, *audit.failed_checks)
    return int(audit.verdict == FAIL)
