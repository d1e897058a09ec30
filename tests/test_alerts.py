from airstrata.monitoring.alerts import record_task_alerts
from airstrata.plans.alerting import digest_requests, outbox, record_alerts
from airstrata.sources.inputs import TASK_ATTEMPTS, Inputs
from tests.rows import (
    attempt,
    create_dataframe,
    hour,
    write_input_file,
    page,
    pages,
    record,
    corrupt_files,
    values,
)


def test_task_alert_fires_once_and_only_on_final_failure(spark, lake):
    attempts = [
        attempt(1, hour(0), try_number=2),
        attempt(2, hour(0), error_kind="no_data"),
        attempt(3, hour(0), location_id=30),
        attempt(4, hour(1), location_id=30, try_number=4, outcome="success"),
        attempt(5, hour(0), location_id=None, error_kind=None),
    ]
    failed_retry = attempt(6, hour(900), location_id=None, try_number=4)
    record_task_alerts(lake, create_dataframe(spark, TASK_ATTEMPTS, attempts * 2))
    alerts_df = record_task_alerts(
        lake, create_dataframe(spark, TASK_ATTEMPTS, [*attempts, failed_retry])
    )
    assert values(alerts_df, "attempt_id") == [5]
    assert values(alerts_df, "subject") == ["ingest: fetch_location failed in run 1"]


def test_outbox_deduplicates_alerts_and_ignores_single_empty_run(spark, lake):
    slow_run = [
        attempt(1, hour(0), try_number=1),
        attempt(2, hour(1), outcome="success"),
    ]
    pages_df = pages(
        spark,
        page(1, 1, hour(0), [record(hour(0), 1)]),
        page(2, 2, hour(1), []),
        page(3, 3, hour(2), []),
    )
    for _ in range(2):
        record_alerts(lake, create_dataframe(spark, TASK_ATTEMPTS, slow_run), pages_df)
    assert values(outbox(lake), "kind", "about") == [
        ("deadline", "ingest/1"),
        ("no_data", "3"),
    ]


def test_task_failures_are_grouped_into_one_alert_per_burst(spark, lake):
    failures = [attempt(i, hour(i / 60)) for i in range(30)] + [attempt(99, hour(5))]
    record_alerts(
        lake, create_dataframe(spark, TASK_ATTEMPTS, failures * 2), pages(spark)
    )
    assert values(
        outbox(lake).where("kind = 'tasks_failed'"), "alert_ts", "subject"
    ) == [
        (hour(0), "ingest: final task failures of client 1: 30"),
        (hour(5), "ingest: final task failures of client 1: 1"),
    ]


def test_alert_job_parses_each_file_once(spark, lake, tmp_path):
    inputs = Inputs(spark, str(tmp_path))
    first_file = write_input_file(
        tmp_path, "api_pages", "first", page(1, 1, hour(0), [record(hour(0), 1)])
    )
    digest_requests(lake, inputs)
    corrupt_files(first_file)
    write_input_file(tmp_path, "api_pages", "second", page(2, 2, hour(1), []))
    assert values(digest_requests(lake, inputs), "request_id", "records") == [
        (1, 1),
        (2, 0),
    ]
