"""Boundary tests for the anomaly detectors, using synthetic time series."""

from statistics import stdev

import pytest

from airstrata.anomalies import detectors
from airstrata.silver.cleaning import keep_latest, get_valid_readings
from tests.rows import hour, make_reading, readings, values


@pytest.fixture
def series(spark, rules):
    """Return a factory for silver DataFrames with one value per hour; ``None`` leaves a gap."""

    def create_silver_df(hourly_values):
        rows = [
            make_reading(i, hour(i), value) for i, value in enumerate(hourly_values)
        ]
        return keep_latest(get_valid_readings(readings(spark, *rows), rules))

    return create_silver_df


@pytest.mark.parametrize(("usual", "odd"), [(6.4, 7.0), (9.2, 9.8), (730.1, 730.7)])
def test_rolling_zscore_uses_exact_stddev_at_minimum_threshold(series, usual, odd):
    baseline = [usual] * 18 + [odd] + [usual] * 17
    assert stdev(baseline) == pytest.approx(detectors.MIN_STANDARD_DEVIATION)
    outliers = values(
        detectors.rolling_zscore_outliers(series([*baseline, 900.0])), "value"
    )
    assert outliers == (
        [900.0] if stdev(baseline) >= detectors.MIN_STANDARD_DEVIATION else []
    )


def test_gap_ends_flatline(series):
    flatlines_df = detectors.flatlines(
        series([0.0] * 6 + [None] + [0.0] * 5 + [1.0] * 7)
    )
    assert values(flatlines_df, "first_hour", "hour_count", "value") == [
        (hour(0), 6, 0),
        (hour(12), 7, 1),
    ]


def test_sigma_clipping_removes_outlier_masked_by_larger_one(series):
    baselines_df = detectors.sigma_clipped_baselines(
        series([10.0, 12.0] * 20 + [40.0, 900.0])
    )
    actual = values(
        baselines_df, "removed_count", "round_count", "kept_mean", "kept_max"
    )
    assert actual == [(2, 2, 11.0, 12.0)]


def test_near_constant_month_has_no_mad_outliers(series):
    assert detectors.mad_outliers(series([5.0] * 30 + [900.0])).isEmpty()
    assert values(
        detectors.mad_outliers(series([4.0, 6.0] * 15 + [900.0])), "value"
    ) == [900.0]
