"""Test report edge cases on small synthetic datasets with hand-calculated expected results."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from airstrata.functions.clock import MINUTE, SECOND
from airstrata.named_queries import named_queries
from airstrata.sources import inputs
from tests.rows import (
    RULES,
    create_arrow_table,
    attempt,
    day,
    hour,
    make_station_snapshot,
    page,
    make_reading,
    record,
    values,
)

LIMITS = [
    {"pollutant": "pm10", "daily_limit": 50.0, "annual_limit": 40.0, "allowed_days": 1}
]


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a query on the given tables and collects the named columns."""

    def run_report(query_name, columns, **tables):
        for table_name, rows in (
            {"unit_rules": RULES, "pollutant_limits": LIMITS} | tables
        ).items():
            if table_name == "raw_readings":
                rows = [
                    row | {"reading_id": reading_id}
                    for reading_id, row in enumerate(rows)
                ]
            arrow_table = create_arrow_table(getattr(inputs, table_name.upper()), rows)
            pq.write_table(arrow_table, tmp_path / f"{table_name}.parquet")
        return values(
            named_queries()[query_name](spark, str(tmp_path)), *columns.split()
        )

    return run_report


def make_daily_readings(*daily_values, station=1, hours=18, first_day=0):
    """Build hourly readings for a station on consecutive days, with one constant value per day."""
    return [
        make_reading(
            0, hour(24 * day_offset + hour_offset), float(value), location_id=station
        )
        for day_offset, value in enumerate(daily_values, first_day)
        for hour_offset in range(hours)
    ]


def test_daily_exceedance_requires_mean_above_limit_and_eighteen_hours(report):
    rows = (
        make_daily_readings(50, 51, 70)
        + make_daily_readings(99, hours=17, first_day=3)
        + make_daily_readings(60, first_day=4)
    )
    annual_summary = report(
        "exceedance_days",
        "valid_days days_over worst_mean breach_day",
        raw_readings=rows,
    )
    assert annual_summary == [(4, 3, 70.0, day(2))]
    assert report("exceedance_episodes", "first_day day_count mean_value peak_day") == [
        (day(1), 2, 60.5, day(2)),
        (day(4), 1, 60.0, day(4)),
    ]


def test_annual_mean_at_limit_is_compliant_and_coverage_handles_leap_years(report):
    rows = [
        make_reading(0, datetime(2024, 12, 31, 23), 40.0),
        make_reading(0, datetime(2025, 1, 1), 40.5),
    ]
    actual = report(
        "annual_mean_vs_limit", "year_utc coverage exceeded", raw_readings=rows
    )
    assert actual == [(2024, 1 / 8784, False), (2025, 1 / 8760, True)]


def test_tied_stations_share_rank_and_cities_count_distinct_days(report):
    values_by_station = {
        1: (60, 60),
        2: (60, 10),
        3: (10, 60),
        4: (10, 10),
        5: (10, 10),
    }
    rows = [
        row
        for station, daily_values in values_by_station.items()
        for row in make_daily_readings(*daily_values, station=station)
    ]
    rank_columns = "location_id days_over station_rank dense_station_rank quartile"
    assert report("station_exceedance_ranking", rank_columns, raw_readings=rows) == [
        (1, 2, 1, 1, 1),
        (2, 1, 2, 2, 1),
        (3, 1, 2, 2, 2),
        (4, 0, 4, 3, 3),
        (5, 0, 4, 3, 4),
    ]
    cities = {1: "Łąka", 2: " ŁĄKA ", 3: "Alton", 4: ""}
    snapshots = [
        make_station_snapshot(station, day(0), station, city=city)
        for station, city in cities.items()
    ]
    columns = "city station_count days_over city_rank"
    actual = report("city_exceedance_ranking", columns, station_snapshots=snapshots)
    assert actual == [("alton", 1, 1, 2), ("łąka", 2, 2, 1)]


def test_region_ranking_weights_hours_equally_and_ties_share_both_ranks(report):
    rows = make_daily_readings(10, hours=3) + make_daily_readings(
        50, station=2, hours=1
    )
    rows += (
        make_daily_readings(20, station=3)
        + make_daily_readings(5, station=4)
        + make_daily_readings(99, station=5)
    )
    regions = {1: "North", 2: "North", 3: "South", 4: "West", 5: None}
    snapshots = [
        make_station_snapshot(station, day(0), station, region=name)
        for station, name in regions.items()
    ]
    columns = "region mean_value dirtiest_rank cleanest_rank"
    actual = report(
        "region_ranking", columns, raw_readings=rows, station_snapshots=snapshots
    )
    assert actual == [("North", 20.0, 1, 2), ("South", 20.0, 1, 2), ("West", 5.0, 3, 1)]


def test_seasonality_and_diurnal_profile_use_local_time(report):
    # In local time: the last hour of February and the first hours of March and June (a Sunday).
    values_by_ts = {hour(-2): 60.0, hour(-1): 40.0, datetime(2025, 5, 31, 22): 20.0}
    rows = [make_reading(0, ts, value) for ts, value in values_by_ts.items()]
    columns = "region winter_hours summer_hours winter_ratio"
    actual = report("seasonality", columns, raw_readings=rows, station_snapshots=[])
    assert actual == [("unknown", 1, 1, 3.0)]
    diurnal_profile = report("diurnal_profile", "day_type local_hour mean_value")
    assert diurnal_profile == [("weekday", 23, 60.0), ("weekend", 0, 30.0)]


def test_gaps_and_rolling_means_use_time_ranges_not_row_offsets(report):
    values_by_hour = {0: 10.0, 3: -1.0, 7: 20.0, 8: 60.0}
    rows = [
        make_reading(0, hour(offset), value) for offset, value in values_by_hour.items()
    ]
    gaps = report("series_gaps", "gap_start gap_end missing_hours", raw_readings=rows)
    assert gaps == [(hour(1), hour(7), 6)]
    means = report("rolling_means", "mean_8h count_8h mean_24h")
    assert means == [(10.0, 1, 10.0), (15.0, 2, 15.0), (40.0, 2, 30.0)]


def test_page_audit_detects_missing_short_and_empty_pages_and_duplicates(report):
    first = record(hour(0), 1)
    second = record(hour(0.5), 2)
    api_pages = [
        page(1, 1, hour(0), [first], page_limit=2),
        page(2, 1, hour(0), [first, second], page_limit=2, page=3),
        page(3, 2, hour(0), [first, second], page_limit=2),
        page(4, 2, hour(0), [], http_status=503),
        page(5, 3, hour(0), []),
    ]
    columns = "run_id missing_pages short_pages records repeated_records status"
    assert report("page_audit", columns, api_pages=api_pages) == [
        (1, 1, 1, 3, 1, "incomplete"),
        (2, 0, 0, 2, 0, "complete"),
        (3, 0, 0, 0, 0, "empty"),
    ]


def test_rate_limit_allows_at_most_sixty_requests_per_minute(report):
    api_pages = [
        page(n, 1, hour(0), [], load_ts=hour(0) + (n >= 60) * MINUTE)
        for n in range(121)
    ]
    columns = "request_count peak_minute_count minutes_over hour_over"
    assert report("rate_limit_audit", columns, api_pages=api_pages + api_pages[:5]) == [
        (121, 61, 1, False)
    ]


def test_adjacent_runs_do_not_overlap_and_ending_at_deadline_is_on_time(report):
    spans = {
        1: (hour(0), hour(0.5)),
        2: (hour(0.5), hour(1) + SECOND),
        3: (hour(1), hour(1.25)),
    }
    attempts = [
        attempt(run_id, end, run_id=run_id, started_ts=start)
        for run_id, (start, end) in spans.items()
    ]
    overlaps = report(
        "run_overlaps_and_retries", "run_id overlap_count", task_attempts=attempts
    )
    assert overlaps == [(1, 0), (2, 1), (3, 1)]
    assert report("deadline_overruns", "run_id overrun_seconds") == [(2, 1)]


def test_tenfold_conversion_error_in_most_common_unit_flags_only_that_unit(report):
    factors = {"common": 10.0, "rare": 1.0, "rarer": 1.0, "rarest": 1.0}
    rules = [
        RULES[0] | {"unit": unit, "factor": factor} for unit, factor in factors.items()
    ]
    measurements = [("common", 120.0)] * 50 + [
        ("rare", 60.0),
        ("rarer", 100.0),
        ("rarest", 150.0),
    ]
    rows = [
        make_reading(0, hour(0), value, unit=unit)
        for unit, value in (*measurements, ("new", 1.0))
    ]
    actual = report(
        "unit_conversion_audit", "verdict unit", raw_readings=rows, unit_rules=rules
    )
    plausible_rows = [("plausible", unit) for unit in ("rare", "rarer", "rarest")]
    assert actual == [("no_rule", "new"), *plausible_rows, ("too_high", "common")]
