from concurrent.futures import ThreadPoolExecutor

import pytest

from airstrata.ingest.drift import profile_fields, check_schema_drift
from airstrata.ingest.pages import extract_page_records, with_record_count
from airstrata.plans.alerting import outbox
from airstrata.plans.bronze import ARRIVAL_NOTE, Bronze, ingest_window, load_bronze
from airstrata.plans.circuit_breaker import validate_and_stage_pages
from airstrata.plans.from_bronze import rebuild_silver, transform_arrivals
from airstrata.plans.gold import DailyGold
from airstrata.plans.landing_scan import CORRUPT_LINES, landed_pages, scan_landing
from airstrata.quality.gate import PASS, AuditLog, Run
from airstrata.schemas import from_values
from airstrata.silver.cleaning import PAGE_RECORDS
from airstrata.silver.quarantine import quarantine_spec
from airstrata.sources import landing
from airstrata.sources.inputs import PAYLOAD_FIELDS
from airstrata.storage import files
from airstrata.storage.tables import Table
from tests.rows import hour, page, pages, record, values
from tests.stops import stop_before_commit

ONE_RECORD = [record(hour(0), 10)]
RUN = Run("test", hour(2))


@pytest.fixture
def fields(spark):
    return from_values(spark, PAYLOAD_FIELDS, [("value", "number", True)])


@pytest.fixture
def bronze(lake):
    return Bronze(lake)


def get_request_ids(table):
    return values(table.read(), "request_id")


def get_gold_means(lake):
    return values(DailyGold(lake, PAGE_RECORDS).visible(), "mean_value")


def test_refetch_overwrites_window_except_for_failed_locations(spark, lake, bronze):
    first_batch = [
        page(1, 1, hour(0), ONE_RECORD),
        page(2, 1, hour(0), ONE_RECORD, page=2),
        page(3, 1, hour(0), ONE_RECORD, location_id=2),
        page(4, 1, hour(1), ONE_RECORD),
    ]
    second_batch = [
        page(5, 2, hour(0), [], http_status=429),
        page(6, 2, hour(0), ONE_RECORD * 2),
        page(7, 2, hour(0), ONE_RECORD, location_id=2),
        page(8, 2, hour(0), [], location_id=2, page=2, http_status=None),
    ]
    assert load_bronze(lake, pages(spark, *first_batch)) == 4
    assert load_bronze(lake, pages(spark, *second_batch, *second_batch)) == 2
    assert get_request_ids(bronze) == [3, 4, 6]
    assert values(bronze.read().where("request_id = 6"), "payload") == [
        second_batch[1]["payload"]
    ]

    version_before_replay = bronze.version()
    assert load_bronze(lake, pages(spark, *first_batch, *second_batch)) == 0
    assert bronze.version() == version_before_replay


def test_empty_result_clears_window_without_updating_arrival_marker(
    spark, lake, bronze
):
    load_bronze(lake, pages(spark, page(1, 1, hour(0), ONE_RECORD)))
    arrival_marker = bronze.version().notes[ARRIVAL_NOTE]
    assert load_bronze(lake, pages(spark, page(2, 2, hour(0), []))) == 0
    assert values(bronze.read(), "request_id", "records") == [(2, 0)]
    assert bronze.version().notes[ARRIVAL_NOTE] == arrival_marker


def test_retry_in_same_run_replaces_earlier_pages(spark, lake, bronze):
    first_page = page(1, 1, hour(0), [])
    retry_page = page(2, 1, hour(0), ONE_RECORD)
    load_bronze(lake, pages(spark, first_page))
    load_bronze(lake, pages(spark, first_page, retry_page))
    assert get_request_ids(bronze) == [2]


def test_interrupted_load_can_be_retried(spark, lake, bronze):
    load_bronze(lake, pages(spark, page(1, 1, hour(0), ONE_RECORD)))
    batch_df = pages(
        spark, page(2, 2, hour(0), ONE_RECORD), page(3, 2, hour(24), ONE_RECORD)
    )
    with stop_before_commit("bronze_pages"):
        load_bronze(lake, batch_df)
    assert get_request_ids(bronze) == [1]
    load_bronze(lake, batch_df)
    assert get_request_ids(bronze) == [2, 3]


@pytest.mark.parametrize("slow_run", [1, 2])
def test_concurrent_loads_keep_latest_run_for_each_window(
    spark, lake, bronze, monkeypatch, slow_run
):
    pages_by_run = {
        1: [page(n, 1, hour(0), [], page=n) for n in (1, 2)]
        + [page(3, 1, hour(1), [])],
        2: [page(4, 2, hour(0), []), page(5, 2, hour(2), [])],
    }
    slow_batch, (fast_batch,) = pages_by_run.pop(slow_run), pages_by_run.values()

    def claim_after_concurrent_load(*args):
        monkeypatch.undo()
        load_bronze(lake, pages(spark, *fast_batch))
        return files.claim_folder(*args)

    monkeypatch.setattr(files, "claim_folder", claim_after_concurrent_load)
    load_bronze(lake, pages(spark, *slow_batch))
    assert get_request_ids(bronze) == [3, 4, 5]


def test_ingest_filters_to_window_and_blocks_run_with_schema_drift(
    spark, lake, bronze, fields
):
    pages_df = pages(
        spark,
        page(1, 1, hour(0), ONE_RECORD),
        page(2, 2, hour(1), [record(hour(1), "10")]),
        page(3, 3, hour(2), ONE_RECORD),
    )
    ingest_window(lake, pages_df, hour(0), hour(2), fields)
    assert get_request_ids(bronze) == [1]
    assert values(outbox(lake), "kind", "about") == [("schema_drift", "2")]


def test_circuit_breaker_trips_above_20_percent_and_alerts_once(spark, lake, fields):
    pages_df = pages(
        spark,
        page(1, 1, hour(0), [*ONE_RECORD * 3, record(hour(0), None), 7]),
        page(2, 2, hour(0), [*ONE_RECORD * 3, {}]),
    )
    for _ in range(2):
        validation_df, accepted_df = validate_and_stage_pages(lake, pages_df, fields)
        assert values(validation_df, "run_id", "tripped") == [(1, False), (2, True)]
        assert values(accepted_df, "request_id", "records") == [(1, 5)]
    assert outbox(lake).count() == 1


def test_transform_runs_only_when_bronze_has_new_records(spark, lake, rules):
    assert transform_arrivals(lake, rules, RUN) is None
    records = [record(hour(0), "12.5"), record(hour(0), "n/a"), "no object"]
    load_bronze(lake, pages(spark, page(1, 1, hour(0), records)))
    with stop_before_commit("gold_daily_records"):
        transform_arrivals(lake, rules, RUN)
    assert transform_arrivals(lake, rules, RUN).verdict == PASS
    assert get_gold_means(lake) == [12.5]
    assert values(
        Table(lake, quarantine_spec(PAGE_RECORDS)).read(), "record_no", "reasons"
    ) == [
        (1, "uncastable,null_value"),
        (2, "no_time,unknown_parameter,null_value"),
    ]

    load_bronze(lake, pages(spark, page(2, 2, hour(1), [])))
    assert transform_arrivals(lake, rules, RUN) is None


def test_rebuild_removes_records_deleted_at_source(spark, lake, rules):
    first_batch = [
        page(1, 1, hour(-1), [record(hour(-1), 30)]),
        page(2, 1, hour(0), ONE_RECORD),
    ]
    load_bronze(lake, pages(spark, *first_batch))
    transform_arrivals(lake, rules, RUN)
    load_bronze(lake, pages(spark, page(3, 2, hour(-1), [])))
    assert get_gold_means(lake) == [10.0, 30.0]

    assert values(rebuild_silver(lake, rules, RUN), "status") == ["same", "withdrawn"]
    warnings_df = (
        AuditLog(lake, "silver_rebuild").results(RUN).where("status != 'pass'")
    )
    assert values(warnings_df, "check_name", "status") == [("withdrawn", "warn")]
    assert values(rebuild_silver(lake, rules, RUN), "status") == ["same"]
    transform_arrivals(lake, rules, RUN)
    assert get_gold_means(lake) == [10.0]


def test_empty_landing_zone_has_no_pages(lake, tmp_path):
    assert landing.readable_pages(scan_landing(lake, str(tmp_path))).isEmpty()


def test_landed_pages_round_trip_and_corrupt_lines_are_quarantined(
    spark, lake, tmp_path
):
    pages_df = pages(
        spark,
        page(1, 1, hour(0), [], payload='a "quote"\n\r  é😀', load_ts=hour(1 / 7)),
        page(2, 1, hour(0), [], location_id=-2, payload=None, http_status=None),
    )
    landing.write_lines(
        pages_df.withColumn("line", landing.page_to_json()), str(tmp_path)
    )
    # These lines are intentionally malformed.
    malformed_lines = ['{"request_id": 3, "payl', '{"run_id": 1}']
    (tmp_path / "location_id=1" / "cut.txt").write_text("\n".join(malformed_lines))

    lines_df = scan_landing(lake, str(tmp_path))
    assert values(landing.readable_pages(lines_df), *pages_df.columns) == values(
        pages_df, *pages_df.columns
    )
    corrupt_df = Table(lake, CORRUPT_LINES).read()
    assert values(corrupt_df, "corrupt_line") == malformed_lines
    assert all(
        path.endswith("location_id=1/cut.txt") for path in values(corrupt_df, "file")
    )


def test_hourly_load_does_not_rewrite_or_reread_other_hours(spark, lake, rules, bronze):
    load_bronze(lake, pages(spark, page(1, 1, hour(0), ONE_RECORD)))
    first_version = bronze.version()
    load_bronze(lake, pages(spark, page(2, 2, hour(1), ONE_RECORD)))
    assert values(bronze.scan(bronze.all_folders()), "request_id") == [1, 2]
    assert values(
        bronze.added_since(first_version.number, bronze.version()), "request_id"
    ) == [2]


def test_concurrent_loads_of_different_hours_each_write_once(spark, lake, bronze):
    batches = [pages(spark, page(i, i, hour(i), [])) for i in range(12)]
    with ThreadPoolExecutor(len(batches)) as pool:
        list(pool.map(lambda batch_df: load_bronze(lake, batch_df), batches))
    assert get_request_ids(bronze) == list(range(12))
    assert bronze.all_folders() == set(bronze.version().folders)


def test_landing_scan_reads_only_new_or_in_window_files(spark, lake, tmp_path):
    def write_to_landing(*rows):
        lines_df = pages(spark, *rows).withColumn("line", landing.page_to_json())
        landing.write_lines(lines_df, str(tmp_path))

    write_to_landing(page(1, 1, hour(0), []))
    assert values(
        landed_pages(lake, str(tmp_path), hour(0), hour(1)), "request_id"
    ) == [1]
    (first_file,) = tmp_path.glob("*/part-*")
    write_to_landing(page(2, 2, hour(1), []))
    # Overwrite the first file with a sentinel page that would appear if the file were read again.
    first_file.write_text(
        f'{{"request_id": 3, "run_id": 3, "window_start": "{hour(1).isoformat()}"}}'
    )
    assert values(
        landed_pages(lake, str(tmp_path), hour(1), hour(2)), "request_id"
    ) == [2]


def test_parsing_rejects_malformed_json_but_allows_duplicate_keys_and_long_numbers(
    spark,
):
    # Synthetic payloads mapped to their expected record values, or None if malformed.
    cases = {
        '{"results":[{"value":1},{"value":2,"value":3}]}': [1.0, 3.0],
        '{"a": {"b": [{"c": "\\"c\\":"}], "b" : 1}, "results":[], "results":[{"value":4}]}': [
            4.0
        ],
        '{"results":[{"value":5,"notes":' + "9" * 1200 + "}]}": [5.0],
        '{"results":[{"value":0.25' + "0" * 1200 + "e1}]}": [2.5],
        '{"results":[]},"x":1': None,
        '{"results":[]}}] <html>': None,
        '{"results":[]}]': None,
        '{"a": nonsense, "a": 1, "results": []}': None,
    }
    pages_df = pages(
        spark, *(page(n, 1, hour(0), [], payload=body) for n, body in enumerate(cases))
    )
    expected = list(enumerate(cases.values()))
    counts = values(with_record_count(pages_df), "request_id", "records")
    assert counts == [(n, raw_values and len(raw_values)) for n, raw_values in expected]
    records = values(
        extract_page_records(pages_df, "request_id"), "request_id", "raw_value"
    )
    assert records == [
        (n, value) for n, raw_values in expected for value in raw_values or ()
    ]


def test_drift_detection_supports_wide_schemas(spark):
    expected_fields_df = from_values(
        spark, PAYLOAD_FIELDS, [(f"f{n}", "number", True) for n in range(1001)]
    )
    valid_record = {f"f{n}": n for n in range(1001)}
    pages_df = pages(
        spark, page(1, 1, hour(0), [valid_record, valid_record | {"f1000": "text"}])
    )
    assert values(
        check_schema_drift(pages_df, expected_fields_df), "records", "broken_records"
    ) == [(2, 1)]
    drifted_df = profile_fields(pages_df, expected_fields_df).where(
        "status != 'expected'"
    )
    assert values(drifted_df, "field_name", "status", "records") == [
        ("f1000", "retyped", 1)
    ]
