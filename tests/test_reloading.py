"""Tests for jobs that reload data: backfill, working window, reprocessing and restatement."""

from datetime import date
from itertools import permutations

import pytest
from pyspark.sql.functions import col

from airstrata.plans.backfill import Backfill
from airstrata.plans.bronze import Bronze, load_bronze
from airstrata.plans.from_bronze import transform_arrivals
from airstrata.plans.reprocess import reprocess, reprocess_from_bronze
from airstrata.plans.restatement import roll_out_rules
from airstrata.plans.transform import Transform
from airstrata.plans.working_window import WorkingWindow
from airstrata.quality.gate import PASS, Run
from airstrata.schemas import from_values
from airstrata.silver.cleaning import PAGE_RECORDS
from airstrata.silver.cover import with_reprocessed_flag
from airstrata.silver.layer import OutOfScopeChange, SilverLayer
from airstrata.silver.store import silver_rows
from airstrata.sources.file_index import reading_file_index
from airstrata.sources.inputs import RERUN_REQUESTS, UNIT_RULES, Inputs
from tests.rows import (
    day,
    hour,
    write_input_file,
    page,
    pages,
    make_reading,
    readings,
    record,
    corrupt_files,
    values,
)
from tests.stops import stop_before_commit

MARCH = date(2025, 3, 1)
APRIL = date(2025, 4, 1)
MAY = date(2025, 5, 1)
IN_APRIL = hour(31 * 24)
RUN = Run("test", hour(99), max_age=None)


@pytest.fixture
def source(spark, lake, tmp_path):
    """Return a factory that writes any given rows to an input folder and reopens its file index."""

    def open_file_index(*rows, folder=tmp_path):
        if rows:
            write_input_file(folder, "raw_readings", "given", *rows)
        return reading_file_index(lake, Inputs(spark, str(folder)))

    return open_file_index


def create_rerun_requests(spark, *windows):
    rows = [
        (n, 1, hour(start), hour(end), None) for n, (start, end) in enumerate(windows)
    ]
    return from_values(spark, RERUN_REQUESTS, rows)


def test_backfill_resumes_after_failure_without_duplicates(lake, rules, source):
    rows = [
        make_reading(1, hour(-1), 1.0),
        make_reading(2, hour(0), 2.0),
        make_reading(3, IN_APRIL, 3.0),
    ]
    file_index = source(
        *rows, *rows, make_reading(4, IN_APRIL, -1.0), make_reading(5, None, 5.0)
    )
    assert Backfill(lake, file_index, rules).run(MARCH, MAY, max_chunks=1) == [
        (MARCH, APRIL)
    ]
    with stop_before_commit("silver_readings"):
        Backfill(lake, file_index, rules).run(MARCH, MAY)

    job = Backfill(lake, file_index, rules)
    assert job.run(MARCH, MAY) == [(APRIL, MAY)]
    assert job.run(MARCH, MAY) == []
    job.load([(MARCH, APRIL)])
    summary = values(
        job.summary(), "chunk_start", "raw_rows", "silver_rows", "sum_value"
    )
    assert summary == [(MARCH, 1, 1, 2.0), (APRIL, 2, 1, 3.0)]
    assert values(SilverLayer(lake, rules).quarantine.read(), "reading_id") == [4]


def test_chunk_reload_drops_raw_partitions_deleted_from_source(
    lake, rules, source, tmp_path
):
    retained_row = make_reading(1, hour(0), 1.0)
    withdrawn_row = make_reading(2, hour(24), 2.0)
    Backfill(lake, source(retained_row, withdrawn_row), rules).run(MARCH, APRIL)
    job = Backfill(lake, source(retained_row, folder=tmp_path / "corrected"), rules)
    job.load([(MARCH, APRIL)])
    assert values(job.raw.read(), "reading_id") == [1]


def test_working_window_expires_inserts_and_updates_readings(lake, rules, source):
    rows = [
        make_reading(offset, hour(offset), 1.0)
        for offset in (0, 29, 30, 47, 60, 77, 78)
    ]
    file_index = source(*rows, make_reading(100, hour(30), 2.0, load_ts=hour(70)))
    window = WorkingWindow(lake, file_index, rules)
    window.advance(hour(48), days=2)
    assert values(window.read(), "reading_id") == [0, 29, 30]
    for _ in range(2):
        WorkingWindow(lake, file_index, rules).advance(hour(78), days=2)
        assert values(window.read(), "reading_id") == [47, 60, 100]
    assert window.version().partitions() == [day(1), day(2)]
    assert window.unused_folders() == []

    window.advance(hour(78), days=3)
    assert values(window.read(), "reading_id") == [29, 47, 60, 100]
    with pytest.raises(ValueError, match="cannot go back"):
        window.advance(hour(48))


def test_jobs_prune_indexed_files_outside_time_range(
    spark, lake, rules, source, tmp_path
):
    old_path = write_input_file(
        tmp_path,
        "raw_readings",
        "old",
        make_reading(1, hour(-2000), 1.0, load_ts=hour(5)),
    )
    source(make_reading(2, hour(0), 2.0)).days()
    corrupt_files(old_path)
    Backfill(lake, source(), rules).run(MARCH, APRIL)
    WorkingWindow(lake, source(), rules).advance(hour(48))
    layer = SilverLayer(lake, rules)
    reprocess(layer, source(), create_rerun_requests(spark, (0, 24)))
    assert values(layer.silver.read(), "reading_id") == [2]


@pytest.fixture
def layer(spark, lake, rules):
    """Return a silver layer loaded with hours 22 to 26 for station 1, all with value 1."""
    silver_layer = SilverLayer(lake, rules)
    silver_layer.load(
        readings(
            spark,
            *(make_reading(offset, hour(offset), 1.0) for offset in range(22, 27))
        )
    )
    return silver_layer


def test_reprocessing_changes_only_requested_hours(spark, layer, source):
    corrected_source = source(
        *(make_reading(offset, hour(offset), 2.0) for offset in (22, 23, 25, 26))
    )
    requests_df = create_rerun_requests(
        spark, (22.5, 25), (23, 25.25), (27, 20), (26, 26)
    )
    for _ in range(2):
        scope = reprocess(layer, corrected_source, requests_df)
        flagged_df = with_reprocessed_flag(layer.silver.read(), scope)
        assert values(flagged_df, "reading_id", "value", "reprocessed") == [
            (22, 1.0, False),
            (23, 2.0, True),
            (25, 2.0, True),
            (26, 1.0, False),
        ]
        assert values(layer.quarantine.read(), "reading_id", "reasons") == [
            (24, "withdrawn")
        ]
        assert layer.silver.version().number == 2


def test_reprocessing_rejects_out_of_scope_changes(spark, layer, source, monkeypatch):
    def make_out_of_scope_rows(valid_df, feed):
        return silver_rows(valid_df, feed).withColumn(
            "location_id", col("location_id") + 1
        )

    monkeypatch.setattr("airstrata.silver.layer.silver_rows", make_out_of_scope_rows)
    with pytest.raises(OutOfScopeChange):
        reprocess(
            layer,
            source(make_reading(23, hour(23), 2.0)),
            create_rerun_requests(spark, (23, 24)),
        )
    assert layer.silver.version().number == 1


@pytest.mark.parametrize(
    "order", permutations(["backfill", "transform", "reprocess"]), ids="-".join
)
def test_each_reading_is_in_exactly_one_table_for_any_job_order(
    spark, lake, rules, source, order
):
    on_time_rows = [make_reading(1, hour(0), 1.0), make_reading(2, hour(0), -1.0)]
    file_index = source(*on_time_rows, make_reading(3, hour(0), 3.0, load_ts=hour(50)))
    layer = SilverLayer(lake, rules)
    loaded_ids = set()
    jobs = {
        "backfill": lambda: Backfill(lake, file_index, rules).run(MARCH, APRIL),
        "transform": lambda: layer.load(readings(spark, *on_time_rows)),
        "reprocess": lambda: reprocess(
            layer, file_index, create_rerun_requests(spark, (0, 1))
        ),
    }
    for job_name in order:
        jobs[job_name]()
        loaded_ids |= {1, 2} if job_name == "transform" else {1, 2, 3}
        silver_df, quarantine_df = (
            table.read().select("reading_id") for table in get_output_tables(layer)
        )
        assert values(silver_df.union(quarantine_df), "reading_id") == sorted(
            loaded_ids
        )
    assert values(silver_df, "reading_id") == [3]


def get_output_tables(layer):
    return layer.silver, layer.quarantine


def test_reprocessing_from_bronze_drops_withdrawn_record_in_multi_day_window(
    spark, lake, rules
):
    records = [record(hour(30), 10), record(hour(31), 30), record(hour(32), 50)]
    load_bronze(lake, pages(spark, page(1, 1, hour(0), records, window_end=hour(72))))
    transform_arrivals(lake, rules, RUN)
    load_bronze(
        lake,
        pages(spark, page(2, 2, hour(0), [record(hour(31), 40)], window_end=hour(72))),
    )

    transform = Transform(lake, rules, PAGE_RECORDS)
    bronze_version = Bronze(lake).version()
    reprocess_from_bronze(
        transform, Bronze(lake), create_rerun_requests(spark, (30, 32))
    )
    transform.release(RUN)
    assert values(transform.silver.read(), "value") == [40.0, 50.0]
    assert values(transform.quarantine.read(), "raw_value") == [10.0, 30.0]
    assert values(transform.gold.visible(), "mean_value") == [45.0]
    assert Bronze(lake).version() == bronze_version


@pytest.mark.parametrize("stopped_table", ["silver_readings", "unit_rules_of_readings"])
def test_rollout_retried_after_failure_moves_readings_into_and_out_of_quarantine(
    spark, lake, rules, stopped_table
):
    transform = Transform(lake, rules)
    batch = [
        make_reading(1, hour(0), 10.0),
        make_reading(2, hour(0), 500.0, load_ts=hour(9)),
        *[make_reading(3, None, 1.0, parameter="co")] * 2,
        make_reading(4, hour(1), 7.0, parameter="co"),
        make_reading(5, hour(48), 5.0, parameter="o3"),
    ]
    transform.run(readings(spark, *batch), RUN)
    new_rules = [
        ("pm10", "µg/m³", "pm10", 2.0, 100.0),
        ("co", "µg/m³", "co", 1.0, 100.0),
    ]
    new_rules_df = from_values(spark, UNIT_RULES, new_rules)
    rollout_run = Run("new", hour(99), None)
    with stop_before_commit(stopped_table):
        roll_out_rules(lake, rules, new_rules_df, rollout_run)

    assert roll_out_rules(lake, rules, new_rules_df, rollout_run).verdict == PASS
    assert values(transform.silver.read(), "reading_id", "value") == [
        (1, 20.0),
        (4, 7.0),
    ]
    assert values(transform.gold.visible(), "mean_value") == [7.0, 20.0]
    assert values(transform.quarantine.read(), "reading_id", "copies", "reasons") == [
        (2, 1, "implausible"),
        (3, 2, "no_time"),
        (5, 1, "unknown_parameter"),
    ]
    versions = [table.version() for table in get_output_tables(transform)]
    assert roll_out_rules(lake, rules, new_rules_df, rollout_run).verdict == PASS
    assert [table.version() for table in get_output_tables(transform)] == versions
