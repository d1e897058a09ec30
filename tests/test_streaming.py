import pytest
from pyspark.errors import StreamingQueryException

from airstrata.functions.clock import MICROSECOND, MINUTE
from airstrata.plans.alerting import outbox
from airstrata.streaming.pages import PageIngestJob
from airstrata.streaming.readings import (
    FeedHealth,
    LiveHourly,
    LoadDedup,
    TransformOnArrival,
)
from airstrata.streaming.watchdogs import AlertThrottle, InactivityMonitor
from tests.rows import (
    attempt,
    day,
    create_dataframe,
    hour,
    page,
    make_reading,
    record,
    values,
)
from tests.stops import Stopped, stop_before_commit


def write_input_batch(job, *rows):
    create_dataframe(job.lake.spark, job.schema, rows).coalesce(1).write.mode(
        "append"
    ).parquet(job.inbox)


def process_batch(job, *rows):
    write_input_batch(job, *rows)
    return job.drain()


def process_batch_with_replay(job, *rows):
    """Force a replay by failing after the batch is written but before Spark commits it."""
    original_process = job.process

    def process_and_fail(batch, batch_id):
        original_process(batch, batch_id)
        raise Stopped

    write_input_batch(job, *rows)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(job, "process", process_and_fail)
        with pytest.raises(StreamingQueryException, match="Stopped"):
            job.drain()
    job.drain()


def test_each_page_is_ingested_exactly_once(lake):
    job = PageIngestJob(lake, lake.path("inbox"))
    valid_page = page(1, 1, hour(0), [record(hour(0), 1)])
    error_page = page(2, 1, hour(0), [], http_status=503)
    write_input_batch(job, valid_page, valid_page, error_page)
    with stop_before_commit("rejected_pages", StreamingQueryException):
        job.drain()
    job.drain()
    process_batch_with_replay(job, valid_page, error_page, page(3, 2, hour(0), []))
    assert values(job.good.read(), "request_id", "records") == [(1, 1), (3, 0)]
    assert values(job.rejected.read(), "request_id") == [2]


def test_transform_processes_new_input_and_is_noop_without_it(lake, rules):
    job = TransformOnArrival(lake, lake.path("inbox"), rules)
    process_batch(job, make_reading(1, hour(0), 10.0), make_reading(2, hour(1), 20.0))
    process_batch_with_replay(
        job,
        make_reading(3, hour(0), 40.0, load_ts=hour(900)),
        make_reading(4, hour(2), None),
    )
    assert values(job.result(), "hour_count", "mean_value") == [(2, 30.0)]
    assert values(job.transform.quarantine.read(), "reading_id") == [1, 4]

    published_version = job.transform.gold.version()
    job.drain()
    assert job.transform.gold.version() == published_version


def test_live_hourly_excludes_duplicate_and_late_readings(lake, rules):
    job = LiveHourly(lake, lake.path("inbox"), rules)
    first_reading = make_reading(1, hour(0), 10.0)
    future_reading = make_reading(2, hour(9000), 1.0, load_ts=hour(1))
    process_batch(job, first_reading, first_reading, future_reading)
    assert values(job.result(), "hour_utc", "reading_count") == [
        (hour(0), 1),
        (hour(9000), 1),
    ]

    at_cutoff = make_reading(3, hour(0), 30.0, load_ts=hour(6))
    after_cutoff = make_reading(4, hour(0), 90.0, load_ts=hour(6) + MICROSECOND)
    process_batch_with_replay(job, first_reading, at_cutoff, after_cutoff)
    assert values(job.result(), "reading_count", "mean_value") == [(1, 1.0), (2, 20.0)]
    assert values(
        lake.spark.table(f"{lake.namespace}.live_hours"), "reading_count"
    ) == [1, 2]
    assert all(f"={day(0)}/" in file for file in job.result([day(0)]).inputFiles())


def test_deduplicates_across_out_of_order_batches_without_streaming_state(lake):
    job = LoadDedup(lake, lake.path("inbox"))
    process_batch(job, make_reading(1, hour(0), 1.0), make_reading(2, None, 2.0))
    duplicate = make_reading(3, hour(0), 3.0)
    restated = make_reading(4, hour(0), 4.0, load_ts=hour(2))
    process_batch_with_replay(job, duplicate, restated)
    process_batch(job, restated, make_reading(5, hour(-9000), 5.0, load_ts=hour(900)))
    query = process_batch(job, duplicate, make_reading(6, hour(1), 6.0))
    assert values(job.result(), "reading_id") == [1, 4, 5, 6]
    assert not query.lastProgress.stateOperators


def test_feed_health_accumulates_counts_across_out_of_order_batches(lake, rules):
    job = FeedHealth(lake, lake.path("inbox"), rules)
    process_batch(job, make_reading(1, hour(0), 1.0))
    process_batch_with_replay(
        job,
        make_reading(2, hour(0), -1.0),
        make_reading(3, hour(-5), 1.0, load_ts=hour(1)),
    )
    process_batch(job, make_reading(4, hour(900), 1.0))
    process_batch(job, make_reading(5, hour(0), 1.0))
    counts = values(
        job.result(), "load_hour", "row_count", "invalid_count", "late_count"
    )
    assert counts == [(hour(1), 4, 1, 1), (hour(901), 1, 0, 0)]


def test_ongoing_inactivity_is_reported_and_alerts_once(lake):
    def make_heartbeat(location_id, hour_offset):
        return {"location_id": location_id, "load_ts": hour(hour_offset)}

    job = InactivityMonitor(lake, lake.path("inbox"))
    process_batch(job, make_heartbeat(1, -1), make_heartbeat(2, 2))
    assert job.result().isEmpty()
    process_batch_with_replay(job, make_heartbeat(2, 4))
    inactivity_columns = ["location_id", "silent_since", "resumed_ts", "silent_minutes"]
    assert values(job.result(), *inactivity_columns) == [(1, hour(-1), None, 300)]
    assert values(outbox(lake), "kind", "alert_ts") == [("silent_station", hour(2))]

    process_batch(job, make_heartbeat(1, 6))
    assert values(job.result(), *inactivity_columns) == [(1, hour(-1), hour(6), 420)]
    assert outbox(lake).count() == 1


def test_late_arriving_failure_merges_bursts_across_month_boundary(lake):
    job = AlertThrottle(lake, lake.path("inbox"))
    first_failure = attempt(5, hour(0) - 10 * MINUTE)
    last_failure = attempt(6, hour(0) + 10 * MINUTE)
    ignored_attempts = [
        attempt(1, hour(0), try_number=2),
        attempt(2, hour(0), error_kind="no_data"),
    ]
    process_batch(job, first_failure, last_failure, *ignored_attempts)
    assert values(job.result(), "failure_count", "first_attempt_id") == [(1, 5), (1, 6)]
    process_batch_with_replay(job, first_failure, attempt(7, hour(0), error_kind=None))
    assert values(job.result(), "failure_count", "first_attempt_id") == [(3, 5)]
    assert values(outbox(lake), "kind") == ["tasks_failed"] * 2
