"""Evaluate trained models on held-out data and synthetic series with injected anomalies."""

import math
from itertools import count, product
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import ArrayType

from airstrata.cross_checks import load_cross_check_sql
from airstrata.functions.clock import at
from airstrata.models.normal_levels import fit_baselines, score_readings
from airstrata.models.queries import (
    anomaly_seasonal_model,
    o3_model,
    station_profile_clusters,
)
from airstrata.models.station_types import cluster_profiles
from airstrata.schemas import BIGINT, DOUBLE, columns, from_values
from airstrata.silver.cleaning import keep_latest, get_valid_readings
from tests.comparing import assert_same_rows, run_sql
from tests.rows import (
    day,
    hour,
    make_station_snapshot,
    create_station_snapshots,
    make_reading,
    readings,
    values,
)


@pytest.mark.parametrize("tables", ["tiny_dir", "sample_dir"])
def test_ozone_model_outperforms_linear_baseline_on_held_out_days(
    request, spark, tables
):
    data_dir = request.getfixturevalue(tables)
    pairs = run_sql(load_cross_check_sql("o3_no2_pairs"), data_dir).to_pandas()
    is_held_out = pairs.hour_utc.dt.day % 3 == 0
    baseline_coeffs = np.polyfit(
        pairs.no2_value[~is_held_out], pairs.o3_value[~is_held_out], 1
    )

    predictions = o3_model(spark, data_dir).toArrow().to_pandas()
    assert len(predictions) == is_held_out.sum()
    assert (
        np.isfinite(predictions.predicted_o3).all()
        and (predictions.predicted_o3 >= 0).all()
    )
    model_mae = (predictions.predicted_o3 - predictions.o3_value).abs().mean()
    baseline_mae = (
        (np.polyval(baseline_coeffs, predictions.no2_value) - predictions.o3_value)
        .abs()
        .mean()
    )
    assert model_mae <= 0.8 * baseline_mae


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_stations_are_assigned_to_nearest_centroid(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    stations = run_sql(load_cross_check_sql("daily_no2_curves"), data_dir)
    curves = np.array(stations["curve"].to_pylist())
    profiles = curves / curves.mean(axis=1, keepdims=True)

    actual = (
        station_profile_clusters(spark, data_dir)
        .toArrow()
        .sort_by("location_id")
        .to_pandas()
    )
    assert list(actual.location_id) == stations["location_id"].to_pylist()
    assert list(actual.peak_hour) == list(profiles.round(6).argmax(axis=1))
    assert set(actual.cluster_no) == {0, 1, 2}
    centroids = np.array(
        [profiles[actual.cluster_no == label].mean(axis=0) for label in range(3)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert list(actual.distance) == pytest.approx(
        distances[actual.index, actual.cluster_no]
    )
    assert (distances.min(axis=1) >= 0.95 * actual.distance - 1e-12).all()


@pytest.mark.parametrize(
    ("peaks", "clusters"), [([], 0), ([8, 8], 1), ([8] * 50 + [17], 2)]
)
def test_cluster_count_does_not_exceed_distinct_profiles(spark, peaks, clusters):
    schema = columns(location_id=BIGINT, profile=ArrayType(DOUBLE))
    rows = [
        (n, [24.0 * (h == peak) for h in range(24)]) for n, peak in enumerate(peaks)
    ]
    clustered_df = cluster_profiles(from_values(spark, schema, rows))
    assert set(values(clustered_df, "cluster_no", "distance")) == {
        (n, 0.0) for n in range(clusters)
    }


def test_flags_isolated_spikes_but_not_rush_hour_or_regional_smog(spark, rules):
    rng, ids = Random(4), count()
    smog_hour = 250
    spike = (1, 255)
    drop = (2, 260)
    new_station = 9
    sparse_station = 8
    weather_effects = [rng.gauss(0, 0.4) for _ in range(264)]
    weather_effects[smog_hour] = 1.5
    rows = [
        make_reading(next(ids), hour(245), 500.0, location_id=new_station),
        make_reading(
            next(ids),
            hour(246),
            20 * math.exp(weather_effects[246]),
            location_id=new_station,
        ),
        *(
            make_reading(next(ids), hour(n), 20.0, location_id=sparse_station)
            for n in range(3)
        ),
        make_reading(next(ids), hour(243), 500.0, location_id=sparse_station),
        make_reading(next(ids), hour(245), 500.0, parameter="o3"),
    ]
    for station, offset in product(range(6), range(264)):
        baseline = 60 if offset % 24 == 7 else 20
        anomaly_factor = {spike: 5, drop: 0.1}.get((station, offset), 1)
        value = (
            baseline
            * anomaly_factor
            * math.exp(weather_effects[offset] + rng.gauss(0, 0.1))
        )
        rows.append(make_reading(next(ids), hour(offset), value, location_id=station))
    silver_df = keep_latest(get_valid_readings(readings(spark, *rows), rules))
    snapshots_df = create_station_snapshots(
        spark,
        *(make_station_snapshot(station, day(0), station) for station in range(6))
    )

    is_held_out = col("hour_utc") >= at(hour(240))
    model = fit_baselines(silver_df.where(~is_held_out), snapshots_df)
    scored = score_readings(model, silver_df.where(is_held_out)).collect()
    assert len(scored) == 6 * 24 + 4
    flagged = {(row.location_id, row.hour_utc) for row in scored if row.is_anomaly}
    expected_anomalies = (spike, drop, (new_station, 245), (sparse_station, 243))
    assert flagged == {
        (station, hour(offset)) for station, offset in expected_anomalies
    }
    unseen_pollutant_scores = [
        (row.score, row.is_anomaly) for row in scored if row.pollutant == "o3"
    ]
    assert unseen_pollutant_scores == [(None, None)]


def test_scores_all_new_hours_with_low_anomaly_rate(spark, sample_dir):
    new_hours = run_sql(load_cross_check_sql("hours_to_score"), sample_dir)
    result = anomaly_seasonal_model(spark, sample_dir).toArrow()
    assert_same_rows(result.select(new_hours.column_names), new_hours)
    predictions = result.to_pandas()
    assert 0 < predictions.is_anomaly.mean() < 0.03

    scored = predictions.dropna(subset="score")
    medians = scored.groupby(["location_id", "pollutant"]).value.transform("median")
    assert (scored.value - scored.expected_value).abs().mean() < (
        scored.value - medians
    ).abs().mean()
