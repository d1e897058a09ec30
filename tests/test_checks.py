from pyspark.sql.functions import col, lit

from airstrata.quality import checks
from airstrata.quality.checks import WARN, run_checks
from airstrata.quality.gate import FAIL, PASS, AuditLog, Run
from tests.rows import hour, make_reading, readings, values


def test_checks_count_failed_rows_and_report_by_severity(spark):
    df = readings(
        spark,
        *[make_reading(1, hour(0), -1.0)] * 3,
        make_reading(2, hour(0.5), None, unit="ppb"),
        make_reading(3, hour(24), 1.0, unit=None),
        *[make_reading(None, None, 1.0)] * 2,
    )
    results_df = run_checks(
        df,
        [
            checks.not_null("raw_value", WARN),
            checks.accepted_values("unit", col("unit") == "µg/m³"),
            checks.accepted_range("raw_value", col("raw_value") >= 0),
            checks.unique(["reading_id"]),
            checks.unique_hours(["location_id"], "ts_utc", WARN),
            checks.freshness("ts_utc", hour(24)),
            checks.not_empty(),
        ],
    )
    assert values(results_df, "check_name", "failed_rows", "status") == [
        ("accepted_range", 3, "fail"),
        ("accepted_values", 1, "fail"),
        ("freshness", 0, "pass"),
        ("not_empty", 0, "pass"),
        ("not_null", 1, "warn"),
        ("unique", 2, "fail"),
        ("unique", 3, "warn"),
    ]


def test_empty_input_passes_uniqueness_and_fails_freshness(spark):
    quality_checks = [
        checks.unique(["reading_id"]),
        checks.freshness("ts_utc", hour(0)),
    ]
    results_df = run_checks(readings(spark), quality_checks)
    assert values(results_df, "check_name", "status") == [
        ("freshness", "fail"),
        ("unique", "pass"),
    ]


def test_schema_check_reports_missing_extra_and_retyped_columns(spark):
    df = readings(spark)
    drifted_df = df.drop("unit").withColumns({"extra": lit(1), "raw_value": lit("1")})
    result_df = checks.check_schema(drifted_df, df.schema)
    assert values(result_df, "column_name", "failed_rows") == [
        ("extra,raw_value,unit", 3)
    ]


def test_rerun_overwrites_only_its_own_audit_results(spark, lake):
    def run_null_checks(value):
        df = readings(spark, make_reading(1, hour(0), value))
        return run_checks(
            df, [checks.not_null("raw_value"), checks.not_null("remark", WARN)]
        )

    first_run = Run("one", hour(0))
    second_run = Run("two", hour(0))
    raw_log = AuditLog(lake, "raw")
    other_log = AuditLog(lake, "other")
    for log, run in (
        (raw_log, first_run),
        (raw_log, second_run),
        (other_log, first_run),
    ):
        log.store(run, run_null_checks(None))
    raw_log.store(first_run, run_null_checks(1.0))
    assert values(raw_log.results(first_run), "status") == ["pass", "warn"]
    assert raw_log.verdict(first_run).verdict == PASS
    assert (
        raw_log.verdict(second_run).verdict
        == other_log.verdict(first_run).verdict
        == FAIL
    )
