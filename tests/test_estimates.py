"""Compare sketch-based estimates with exact counts and ranks."""

from bisect import bisect_left, bisect_right

import pytest

from airstrata.cross_checks import load_cross_check_sql
from airstrata.marts.distributions import PERCENTILES
from airstrata.marts.queries import distinct_counts_approx, value_percentiles_approx
from tests.comparing import run_sql


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def index_by_pollutant_and_period(table):
    return {(row["pollutant"], row["period"]): row for row in table.to_pylist()}


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    estimates = index_by_pollutant_and_period(
        distinct_counts_approx(spark, data_dir).toArrow()
    )
    exact = index_by_pollutant_and_period(
        run_sql(load_cross_check_sql("exact_distinct_counts"), data_dir)
    )
    assert estimates.keys() == exact.keys()
    for key, estimate in estimates.items():
        assert estimate["day_count"] == exact[key]["day_count"]
        for column in ("station_count", "sensor_count", "station_hours"):
            assert estimate[column] == pytest.approx(
                exact[key][column], rel=0.05, abs=2
            )


def test_approx_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    estimates = index_by_pollutant_and_period(
        value_percentiles_approx(spark, data_dir).toArrow()
    )
    exact = index_by_pollutant_and_period(
        run_sql(load_cross_check_sql("sorted_values"), data_dir)
    )
    assert estimates.keys() == exact.keys()
    for key, estimate in estimates.items():
        sorted_values = exact[key]["ascending"]
        assert estimate["hour_count"] == len(sorted_values)
        for column, quantile in PERCENTILES.items():
            assert (
                bisect_left(sorted_values, estimate[column])
                <= (quantile + 0.005) * len(sorted_values) + 1
            )
            assert (
                bisect_right(sorted_values, estimate[column])
                >= (quantile - 0.005) * len(sorted_values) - 1
            )
