"""Tests for the monthly aggregates used to compute seasonal and daily cycles."""

from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from airstrata.functions.clock import is_weekend, local_hour, month_of, season
from airstrata.marts.aggregates import hourly_mean
from airstrata.marts.cycles import CYCLE_CELLS, cycle_cells
from airstrata.silver.cleaning import SERIES, get_valid_readings
from tests.rows import hour, make_reading, readings, values
from tests.shuffles import get_shuffle_row_counts


def series(spark, rules, hour_offsets):
    rows = [
        make_reading(offset, hour(offset), float(offset % 97))
        for offset in hour_offsets
    ]
    return get_valid_readings(readings(spark, *rows), broadcast(rules)).coalesce(2)


def test_one_day_of_readings_shuffles_one_row_per_partition(spark, rules):
    cells_df = cycle_cells(series(spark, rules, range(24)), "UTC")
    assert get_shuffle_row_counts(cells_df) == [2]
    assert values(cells_df, "hour_utc", "mean_value") == [
        (hour(n), float(n)) for n in range(24)
    ]


def test_cycle_cells_match_group_by_across_gaps_months_and_dst_changes(spark, rules):
    silver_df = series(spark, rules, range(0, 9000, 5))
    time_keys = (
        extract("hour_utc") for extract in (month_of, season, is_weekend, local_hour)
    )
    expected_df = silver_df.groupBy(*SERIES, *time_keys).agg(
        F.min("hour_utc").alias("hour_utc"), *hourly_mean()
    )
    columns = CYCLE_CELLS.schema.names
    assert values(cycle_cells(silver_df), *columns) == values(expected_df, *columns)
