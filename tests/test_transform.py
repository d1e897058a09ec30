import math
from itertools import permutations

import pytest
from pyspark.sql.functions import lit

from airstrata.functions.clock import to_day
from airstrata.plans.alerting import outbox
from airstrata.plans.gold import DailyGold
from airstrata.plans.maintenance import compact, removable_folders
from airstrata.plans.transform import (
    CANDIDATE_SCHEMA,
    Transform,
    audit_and_publish_candidate,
)
from airstrata.quality.gate import EMPTY, FAIL, PASS, Run
from airstrata.schemas import STRING, columns
from airstrata.silver.cleaning import get_valid_readings
from airstrata.silver.store import SilverTable
from airstrata.sources.inputs import Inputs
from airstrata.storage.lakehouse import Lakehouse
from airstrata.storage.tables import Table, TableSpec
from tests.rows import (
    day,
    hour,
    write_input_file,
    create_station_snapshots,
    make_reading,
    readings,
    corrupt_files,
    values,
)
from tests.stops import stop_before_commit

FIRST_RUN = Run("first", hour(2))
SECOND_RUN = Run("second", hour(3))


@pytest.fixture
def transform(lake, rules):
    return Transform(lake, rules)


@pytest.fixture
def published(spark, transform):
    """Return a transform that has published one day with a mean of 15."""
    batch = readings(
        spark,
        make_reading(1, hour(0), 10.0, remark="kept"),
        make_reading(2, hour(1), 20.0),
    )
    assert transform.run(batch, FIRST_RUN).verdict == PASS
    return transform


def get_gold_means(transform):
    return values(transform.gold.visible(), "mean_value")


def test_invalid_rows_are_quarantined_with_all_reasons_and_rerun_is_idempotent(
    spark, transform
):
    batch = readings(
        spark,
        make_reading(1, hour(0), 10.0),
        make_reading(2, hour(0.5), 0.02, parameter="PM10", unit="mg/m³"),
        *[make_reading(3, hour(1), math.nan)] * 2,
        make_reading(4, None, -1.0, unit="ppb"),
        make_reading(5, hour(1), 1000.5),
        make_reading(6, hour(1), None, parameter=None),
    )
    for _ in range(2):
        assert transform.run(batch, FIRST_RUN).verdict == PASS
        assert values(transform.silver.read(), "reading_id", "value") == [(2, 20.0)]
        assert get_gold_means(transform) == [20.0]
        assert values(
            transform.quarantine.read(), "reading_id", "copies", "reasons"
        ) == [
            (1, 1, "duplicate"),
            (3, 2, "null_value"),
            (4, 1, "no_time,unknown_unit,negative"),
            (5, 1, "implausible"),
            (6, 1, "unknown_parameter,null_value"),
        ]


def test_restatement_replaces_hourly_reading_only_if_valid(spark, published):
    restated = [
        make_reading(3, hour(0), 40.0, load_ts=hour(900)),
        make_reading(4, hour(1), -5.0),
    ]
    published.run(readings(spark, *restated), SECOND_RUN)
    assert get_gold_means(published) == [30.0]
    assert values(published.quarantine.read(), "reading_id", "reasons", "remark") == [
        (1, "duplicate", "kept"),
        (4, "negative", None),
    ]
    assert set(values(published.audits.results(FIRST_RUN), "status")) == {"pass"}


def test_merge_is_order_independent_and_preserves_other_partitions(spark, rules):
    rows = [
        make_reading(1, hour(0), 1.0),
        make_reading(2, hour(0), 2.0, load_ts=hour(9)),
    ]
    for ordered_rows in permutations(rows):
        silver = SilverTable(Lakehouse.scratch(spark, "order"))
        silver.merge(
            get_valid_readings(readings(spark, make_reading(3, hour(24), 3.0)), rules)
        )
        for row in ordered_rows:
            silver.merge(get_valid_readings(readings(spark, row), rules))
        assert values(silver.read(), "value") == [2.0, 3.0]
        assert silver.version().changed_since(1) == [day(0)]


def test_stale_data_is_not_published_until_later_run_passes_audit(
    spark, lake, published
):
    late_run = Run("late", hour(5.01))
    for _ in range(2):
        audit = published.run(readings(spark, make_reading(3, hour(2), 60.0)), late_run)
    assert (audit.verdict, audit.failed_checks) == (FAIL, ("freshness",))
    assert not published.publish(late_run)
    assert get_gold_means(published) == [15.0]
    assert values(outbox(lake), "kind", "about") == [
        ("audit_failed", "silver_readings/late")
    ]

    published.run(
        readings(spark, make_reading(4, hour(24), 7.0)), Run("next", hour(27))
    )
    assert get_gold_means(published) == [7.0, 30.0]


@pytest.mark.parametrize(
    ("check", "changes"),
    [
        ("unique", {}),
        ("accepted_range", {"location_id": 2, "value": 5000.0}),
        ("accepted_values", {"pollutant": "xenon"}),
        ("not_null", {"location_id": None}),
    ],
)
def test_constraint_violation_blocks_gold_publish(published, check, changes):
    reading_df = published.silver.read().where("reading_id = 1")
    invalid_columns = {
        name: lit(value).cast(reading_df.schema[name].dataType)
        for name, value in changes.items()
    }
    published.silver.append(reading_df.withColumns(invalid_columns))
    assert published.release(SECOND_RUN).failed_checks == (check,)
    assert get_gold_means(published) == [15.0]


def test_schema_mismatch_blocks_gold_publish(lake, published):
    spec = published.silver.spec
    widened_table = Table(
        lake, TableSpec(spec.name, columns(spec.schema, extra=STRING), spec.daily_by)
    )
    widened_table.overwrite(published.silver.read().withColumn("extra", lit("x")))
    assert published.release(SECOND_RUN).failed_checks == ("schema",)
    assert values(published.gold.visible(), "run_id") == ["first"]


def test_batch_without_valid_rows_neither_publishes_nor_alerts(spark, lake, published):
    version_before = published.gold.version()
    audit = published.run(
        readings(spark, make_reading(3, hour(50), None)), Run("idle", hour(99))
    )
    assert audit.verdict == EMPTY
    assert published.gold.version() == version_before
    assert outbox(lake).isEmpty()
    assert values(published.quarantine.read(), "reading_id") == [3]


@pytest.mark.parametrize(
    "table",
    ["quarantined_readings", "silver_readings", "audit_results", "gold_daily_readings"],
)
def test_rerun_completes_interrupted_run(spark, lake, rules, published, table):
    batch = readings(spark, make_reading(3, hour(0), 40.0, load_ts=hour(9)))
    with stop_before_commit(table):
        published.run(batch, SECOND_RUN)
    assert get_gold_means(published) == [15.0]
    assert published.silver.read().count() == 2

    restarted = Transform(lake, rules)
    restarted.run(batch, SECOND_RUN)
    assert get_gold_means(restarted) == [30.0]
    assert values(restarted.quarantine.read(), "reading_id") == [1]


def test_stages_run_independently_and_publish_only_audited_version(spark, lake, rules):
    Transform(lake, rules).load(readings(spark, make_reading(1, hour(0), 10.0)))
    assert not Transform(lake, rules).publish(FIRST_RUN)
    assert Transform(lake, rules).audit(FIRST_RUN).verdict == PASS
    Transform(lake, rules).load(readings(spark, make_reading(2, hour(1), 20.0)))

    publisher = Transform(lake, rules)
    assert publisher.publish(FIRST_RUN)
    assert not publisher.publish(FIRST_RUN)
    assert get_gold_means(publisher) == [10.0]
    assert publisher.pending_days() == [day(0)]


def test_published_silver_version_is_retained_until_next_gold_publish(
    spark, lake, published
):
    (folder,) = published.silver.version().folders
    path = f"{published.silver.path}/{folder}"
    published.load(readings(spark, make_reading(3, hour(2), 30.0)))
    compact(published.silver, max_writes=1)
    assert path not in removable_folders(lake)
    published.release(SECOND_RUN)
    assert path in removable_folders(lake)


def test_catch_up_reads_only_data_loaded_since_last_run(spark, transform, tmp_path):
    input_dir = tmp_path / "raw_readings.parquet"
    history = readings(
        spark, make_reading(1, hour(0), 10.0), make_reading(2, hour(48), 20.0)
    )
    history.withColumn("load_day", to_day("load_ts")).write.parquet(
        str(input_dir), None, "load_day"
    )
    transform.catch_up(
        Inputs(spark, str(tmp_path)), Run("first", hour(24), max_age=None)
    )
    assert get_gold_means(transform) == [10.0]

    # Corrupt the first day's file to verify that it is not read again.
    next(input_dir.glob(f"load_day={day(0)}/*.parquet")).write_text("ruined")
    transform.catch_up(Inputs(spark, str(tmp_path)), Run("next day", hour(50)))
    assert values(transform.gold.visible(), "run_id") == ["first", "next day"]


def test_seasonal_anomaly_warns_without_blocking_publish(spark, transform):
    baseline_readings = [
        make_reading(hours_ago, hour(-hours_ago), 20.0 + hours_ago % 2)
        for hours_ago in range(60)
    ]
    transform.run(readings(spark, *baseline_readings), FIRST_RUN)
    transform.learn_normal_levels(create_station_snapshots(spark))
    assert (
        transform.run(
            readings(spark, make_reading(99, hour(1), 400.0)), SECOND_RUN
        ).verdict
        == PASS
    )
    warnings = transform.audits.results(SECOND_RUN).where("status = 'warn'")
    assert values(warnings, "check_name", "failed_rows") == [("seasonal_anomaly", 1)]


def test_candidate_replaces_gold_only_if_audit_passes(spark, lake, rules):
    valid_df = get_valid_readings(
        readings(spark, make_reading(1, hour(0), 10.0)), rules
    )
    candidate_df = valid_df.select(*CANDIDATE_SCHEMA.names)
    assert (
        audit_and_publish_candidate(
            lake, candidate_df.limit(0), rules, FIRST_RUN
        ).verdict
        == EMPTY
    )
    assert (
        audit_and_publish_candidate(
            lake, candidate_df.drop("value"), rules, FIRST_RUN
        ).verdict
        == FAIL
    )
    assert DailyGold(lake).visible().isEmpty()
    assert (
        audit_and_publish_candidate(lake, candidate_df, rules, FIRST_RUN).verdict
        == PASS
    )
    assert values(DailyGold(lake).visible(), "mean_value") == [10.0]


def test_run_recomputes_and_writes_only_affected_station_days(spark, transform):
    initial_readings = [make_reading(1, hour(0), 10.0), make_reading(2, hour(1), 20.0)]
    transform.run(
        readings(
            spark, *initial_readings, make_reading(3, hour(0), 5.0, location_id=2)
        ),
        FIRST_RUN,
    )
    for _ in range(2):
        transform.run(
            readings(spark, make_reading(4, hour(0), 40.0, load_ts=hour(9))), SECOND_RUN
        )
        gold_df = transform.gold.visible()
        assert values(gold_df, "location_id", "hour_count", "mean_value", "run_id") == [
            (1, 2, 30.0, "second"),
            (2, 1, 5.0, "first"),
        ]
        assert count_all_written_rows(transform.gold) == 3


def count_all_written_rows(table):
    return table.scan(table.all_folders()).count()


def test_hourly_merges_avoid_write_amplification_and_replay_is_noop(spark, lake, rules):
    silver, input_row_count = SilverTable(lake), 0
    for hour_offset in range(24):
        batch = [
            make_reading(100 * hour_offset + n, hour(hour_offset), 1.0, location_id=n)
            for n in range(5)
        ]
        batch += [
            make_reading(
                100 * hour_offset + 10 + lag_hours,
                hour(hour_offset - lag_hours),
                2.0,
                load_ts=hour(hour_offset + 1),
            )
            for lag_hours in (3, 30, 70)
        ]
        silver.merge(get_valid_readings(readings(spark, *batch), rules))
        input_row_count += len(batch)
    assert count_all_written_rows(silver) == input_row_count
    assert silver.read().count() == input_row_count - 21

    folders = silver.all_folders()
    version = silver.version()
    silver.merge(get_valid_readings(readings(spark, *batch), rules))
    assert (silver.all_folders(), silver.version()) == (folders, version)


def test_repeated_run_or_audit_preserves_passing_audit_results(
    spark, transform, tmp_path
):
    write_input_file(tmp_path, "raw_readings", "first", make_reading(1, hour(0), 10.0))
    for _ in range(2):
        assert (
            transform.catch_up(Inputs(spark, str(tmp_path)), FIRST_RUN).verdict == PASS
        )
        assert transform.audit(FIRST_RUN).verdict == PASS
    assert set(values(transform.audits.results(FIRST_RUN), "status")) == {"pass"}


def test_late_arriving_file_is_read_regardless_of_load_timestamp(
    spark, transform, tmp_path
):
    inputs = Inputs(spark, str(tmp_path))
    first_file = write_input_file(
        tmp_path, "raw_readings", "on time", make_reading(1, hour(0), 10.0)
    )
    transform.catch_up(inputs, FIRST_RUN)
    corrupt_files(first_file)
    write_input_file(
        tmp_path,
        "raw_readings",
        "delayed",
        make_reading(2, hour(1), 20.0, load_ts=hour(1.99)),
    )
    transform.catch_up(inputs, SECOND_RUN)
    assert get_gold_means(transform) == [15.0]
