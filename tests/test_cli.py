import pytest

from airstrata import cli
from airstrata.cross_checks import load_cross_check_sql
from airstrata.plans.maintenance import TABLES
from airstrata.plans.working_window import WORKING_READINGS
from airstrata.silver.store import SilverTable
from airstrata.sources import landing
from airstrata.sources.inputs import Inputs
from airstrata.storage import files
from airstrata.storage.tables import Table
from airstrata.streaming.watchdogs import AlertThrottle
from tests.comparing import assert_same_rows, run_sql
from tests.rows import values


@pytest.fixture
def command(spark, lake, tiny_dir):
    """Yield a CLI runner, then check that every table written is registered for maintenance."""
    common_args = [
        "--inputs",
        tiny_dir,
        "--lake",
        lake.location,
        "--namespace",
        lake.namespace,
    ]
    yield lambda command_line: cli.main([*common_args, *command_line.split()], spark)
    written_tables = set(files.list_folder(spark, lake.location, "")) - {"_streams"}
    assert written_tables <= {spec.name for spec in TABLES}


@pytest.fixture
def assert_equals_sql(tiny_dir):
    def check(df, query_name):
        expected = run_sql(load_cross_check_sql(query_name), tiny_dir)
        assert_same_rows(df.select(*expected.column_names).toArrow(), expected)

    return check


def test_backfill_transform_and_marts(
    spark, lake, command, assert_equals_sql, capsys, monkeypatch
):
    assert (
        command("backfill --start 2024-12-01 --end 2025-07-01 --chunks-per-step 7") == 0
    )
    assert command("audit --as-of 2026-01-01") == 1
    command("publish --as-of 2026-01-01")
    assert spark.table(f"{lake.namespace}.gold_daily_readings").isEmpty()

    assert command("transform --as-of 2026-03-01 --loaded-since 2025-06-01") == 1
    command("marts --as-of 2026-01-01 --only gold_seasonality")
    assert spark.table(f"{lake.namespace}.gold_seasonality").isEmpty()

    assert command("audit --as-of 2026-01-01T01:00+01:00") == 0
    command("publish --as-of 2026-01-01")
    assert (
        command(
            "marts --as-of 2026-01-01 --only gold_seasonality gold_station_overview"
        )
        == 0
    )
    assert_equals_sql(
        spark.table(f"{lake.namespace}.gold_daily_readings"), "transform_publish"
    )
    assert_equals_sql(spark.table(f"{lake.namespace}.gold_seasonality"), "seasonality")
    assert_equals_sql(
        spark.table(f"{lake.namespace}.gold_station_overview"), "dashboard_views"
    )

    capsys.readouterr()
    # Simulate a new process: with no record of earlier writes, it lists their folders but deletes none.
    monkeypatch.setattr("airstrata.storage.tables._own_writes", {})
    command("maintain --keep-versions 1 --max-writes 1")
    unused_folders = capsys.readouterr().out.splitlines()
    assert unused_folders and all(
        files.exists(spark, folder) for folder in unused_folders
    )


def test_ingest_transform_and_rebuild(
    lake, command, assert_equals_sql, tiny_dir, tmp_path, capsys
):
    spark = lake.spark
    pages_df = Inputs(spark, tiny_dir).api_pages
    landing.write_lines(
        pages_df.withColumn("line", landing.page_to_json()), str(tmp_path)
    )
    (as_of,) = pages_df.selectExpr("max(window_end)").first()
    command(
        f"ingest --start 2025-01-01 --end 2027-01-01 --landing {tmp_path} --ignore-drift"
    )
    for _ in range(2):
        assert command(f"transform --feed records --as-of {as_of.isoformat()}") == 0
    assert capsys.readouterr().out.endswith("silver: PASS\nsilver: no new data\n")
    assert_equals_sql(
        spark.table(f"{lake.namespace}.gold_daily_records"), "landing_to_gold"
    )
    assert command(f"lineage --as-of {as_of.isoformat()}") == 0
    command("reprocess --feed records --all-stations 2026-01-01T00:00 2026-01-01T02:00")
    command("rebuild --run-id refresh")
    assert "withdrawn" not in capsys.readouterr().out


def test_snapshot_and_working_window(spark, lake, command, assert_equals_sql):
    command("snapshot")
    command("snapshot --day 2025-12-31")
    assert_equals_sql(
        spark.table(f"{lake.namespace}.gold_stations"), "station_dimension_daily"
    )
    command("working-window --as-of 2026-01-01")
    assert_equals_sql(Table(lake, WORKING_READINGS).read(), "rolling_window_refresh")


def test_reprocess_accepts_window_argument(lake, command):
    command("reprocess --window 777 2025-12-31T00:00 2025-12-31T06:00")
    silver_df = SilverTable(lake).read()
    assert not silver_df.isEmpty()
    assert silver_df.where("location_id != 777 OR hour(hour_utc) >= 6").isEmpty()


def test_new_rules_version_applies_to_later_commands(
    spark, lake, command, rules, tmp_path
):
    rules.where("pollutant = 'no2'").write.parquet(f"{tmp_path}/edition")
    assert command(f"restate --rules {tmp_path}/edition --as-of 2025-01-01") == 0
    command("transform --as-of 2025-01-01")
    assert values(
        SilverTable(lake).read().select("pollutant").distinct(), "pollutant"
    ) == ["no2"]
    assert command("quality --as-of 2025-01-01") == 0
    assert set(
        values(spark.table(f"{lake.namespace}.gold_quality_days"), "balanced")
    ) == {True}


def test_stream_alerts_and_query(
    spark, lake, command, assert_equals_sql, tiny_dir, tmp_path
):
    Inputs(spark, tiny_dir).task_attempts.write.parquet(f"{tmp_path}/inbox")
    command(f"stream alert_throttle --inbox {tmp_path}/inbox")
    assert_equals_sql(
        AlertThrottle(lake, f"{tmp_path}/inbox").result(), "stream_alert_throttle"
    )
    assert command("alerts") == 0
    command(f"query rate_limit_audit --output {tmp_path}/result")
    assert_equals_sql(spark.read.parquet(f"{tmp_path}/result"), "rate_limit_audit")
