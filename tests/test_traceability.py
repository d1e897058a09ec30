"""Tests for jobs that read from persisted layers: marts, lineage and maintenance."""

from pathlib import Path

from airstrata.marts.cycles import SEASONALITY
from airstrata.marts.geography import REGION_RANKS
from airstrata.marts.ozone import OZONE_FITS
from airstrata.plans.analyst_marts import publish_analyst_marts
from airstrata.plans.bronze import load_bronze
from airstrata.plans.from_bronze import transform_arrivals
from airstrata.plans.lineage import publish_lineage
from airstrata.plans.maintenance import maintain, removable_folders
from airstrata.plans.quality_marts import publish_quality_marts
from airstrata.plans.transform import Transform
from airstrata.quality.gate import PASS, Run
from airstrata.silver.layer import SilverLayer
from airstrata.sources.inputs import Inputs
from tests.rows import (
    day,
    hour,
    page,
    pages,
    make_reading,
    readings,
    record,
    corrupt_files,
    values,
)
from tests.stops import stop_before_commit

RUN = Run("test", hour(99), max_age=None)


def view(lake, view_name, *columns):
    df = lake.spark.table(f"{lake.namespace}.{view_name}")
    return values(df, *columns or df.columns)


def test_deleted_reading_fails_reconciliation_for_its_station_day(spark, lake, rules):
    raw_readings = readings(
        spark,
        *[make_reading(1, hour(0), 1.0)] * 2,
        make_reading(2, hour(0), 2.0, load_ts=hour(9)),
        make_reading(3, hour(1), -1.0),
        make_reading(4, hour(3), 4.0),
        make_reading(5, None, None, location_id=2, unit="ppb"),
    )
    layer = SilverLayer(lake, rules)
    layer.load(raw_readings)
    publish_quality_marts(lake, raw_readings, rules, RUN)
    assert view(lake, "gold_quality_days") == [
        (1, "pm10", day(0), 4, 2, 0, 0, 0, 1, 1, 2 / 24, True),
        (2, "unknown", day(0), 1, 0, 1, 0, 0, 0, 0, 0.0, True),
    ]
    assert view(lake, "gold_quality_reconciliation") == [(day(0), 6, 5, 2, 1, 2, True)]
    assert view(lake, "gold_quality_scorecard")[0] == (1, 2, 1, 1, 1, 0.75, 0.5)
    assert view(lake, "gold_quality_outcomes")[0] == (day(0), "pm10", "clean", 2, 0.5)

    layer.silver.rewrite(None, lambda existing_df: existing_df.where("reading_id != 4"))
    publish_quality_marts(lake, raw_readings, rules, RUN)
    assert view(lake, "gold_quality_days", "location_id", "balanced") == [
        (1, False),
        (2, True),
    ]
    assert view(lake, "gold_quality_reconciliation", "balanced") == [False]


def test_lineage_splits_mean_by_run_and_is_not_published_if_page_is_missing(
    spark, lake, rules
):
    fetched_pages = [
        page(n, 1 + n // 2, hour(n), [record(hour(n), 30 * n)]) for n in range(3)
    ]
    load_bronze(lake, pages(spark, *fetched_pages))
    transform_arrivals(lake, rules, RUN)
    assert publish_lineage(lake, RUN).verdict == PASS

    load_bronze(lake, pages(spark, page(9, 9, hour(0), [])))
    assert "in_bronze" in publish_lineage(lake, RUN).failed_checks
    assert view(
        lake, "gold_lineage", "run_id", "request_ids", "contribution", "gold_mean"
    ) == [
        (1, [0, 1], 10.0, 30.0),
        (2, [2], 20.0, 30.0),
    ]


def test_maintenance_recovers_from_interruption_and_is_idempotent(spark, lake, rules):
    transform = Transform(lake, rules)
    for reading_id in (1, 2):
        transform.run(
            readings(spark, make_reading(reading_id, hour(0), 10.0 * reading_id)), RUN
        )
    assert maintain(lake, hour(100)).isEmpty()
    with stop_before_commit("gold_daily_readings"):
        maintain(lake, hour(100), kept_versions=1, max_writes=1)
    assert view(lake, "gold_daily_readings", "mean_value") == [20.0]

    cleanup_report = maintain(lake, hour(100), kept_versions=1, max_writes=1)
    assert ("gold_daily_readings", 2) in values(
        cleanup_report, "table_name", "freed_files"
    )
    assert maintain(lake, hour(101), kept_versions=1, max_writes=1).isEmpty()
    assert removable_folders(lake) == []
    assert values(
        transform.silver.scan(transform.silver.all_folders()), "reading_id"
    ) == [2]

    transform.run(readings(spark, make_reading(3, hour(1), 40.0)), RUN)
    assert view(lake, "gold_daily_readings", "mean_value") == [30.0]


def test_analyst_marts_do_not_read_silver_for_unchanged_months(
    spark, lake, rules, awkward_dir
):
    transform = Transform(lake, rules)
    inputs = Inputs(spark, awkward_dir)
    mart_names = [SEASONALITY.name, OZONE_FITS.name, REGION_RANKS.name]
    transform.run(readings(spark, make_reading(1, hour(-1000), 30.0)), RUN)
    publish_analyst_marts(lake, inputs, RUN, names=mart_names[:2])
    corrupt_files(*Path(transform.silver.path.removeprefix("file:")).rglob("part-*"))
    transform.run(readings(spark, make_reading(2, hour(3000), 10.0)), RUN)
    publish_analyst_marts(lake, inputs, RUN, names=mart_names)
    assert view(lake, SEASONALITY.name, "winter_ratio") == [3.0]
