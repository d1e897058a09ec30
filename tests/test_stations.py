import pytest

from airstrata.plans.station_dimension import StationDimension
from airstrata.sources.inputs import Inputs
from airstrata.stations.history import (
    TRACKED_ATTRIBUTES,
    build_history,
    explain_versions,
)
from airstrata.stations.sites import group_into_sites
from tests.rows import day, make_station_snapshot, create_station_snapshots, values
from tests.stops import stop_before_commit


@pytest.fixture
def dimension(lake):
    return StationDimension(lake)


def spans(history):
    return values(history, "location_id", "valid_from", "valid_to")


def test_coordinate_jitter_and_sensor_order_do_not_create_new_version(spark):
    sensors = [{"sensor_id": 10}, {"sensor_id": 11}]
    snapshots = create_station_snapshots(
        spark,
        make_station_snapshot(1, day(0), lat=50.0000001, sensors=sensors),
        make_station_snapshot(
            2, day(1), lat=49.9999999, sensors=[*reversed(sensors), *sensors, None]
        ),
        make_station_snapshot(3, day(5), lat=50.0001, sensors=sensors),
    )
    assert spans(build_history(snapshots)) == [(1, day(0), day(5)), (1, day(5), None)]


def test_incremental_load_matches_full_rebuild_when_station_reappears(spark, dimension):
    day_station_pairs = [(0, 1), (0, 2), (1, 2), (3, 1), (3, 2)]
    snapshots = create_station_snapshots(
        spark,
        *(
            make_station_snapshot(n, day(d), s)
            for n, (d, s) in enumerate(day_station_pairs)
        ),
    )
    for day_offset in (0, 1, 2, 3, 3):
        dimension.run(snapshots, day(day_offset))
    expected = [(1, day(0), day(1)), (1, day(3), None), (2, day(0), None)]
    assert (
        spans(dimension.stations.visible())
        == spans(build_history(snapshots))
        == expected
    )
    assert dimension.snapshots.read().count() == len(day_station_pairs)


def test_correcting_latest_snapshot_reverts_its_changes(spark, dimension):
    dimension.load_history(
        create_station_snapshots(
            spark,
            make_station_snapshot(1, day(0)),
            make_station_snapshot(2, day(1), city="Typo"),
        )
    )
    dimension.run(
        create_station_snapshots(spark, make_station_snapshot(3, day(1))), day(1)
    )
    assert spans(dimension.stations.visible()) == [(1, day(0), None)]


def test_late_arriving_snapshot_is_inserted_into_history(spark, dimension):
    dimension.load_history(
        create_station_snapshots(
            spark, make_station_snapshot(1, day(0)), make_station_snapshot(2, day(2))
        )
    )
    dimension.run(
        create_station_snapshots(
            spark, make_station_snapshot(3, day(1), status="closed")
        ),
        day(1),
    )
    assert values(dimension.stations.visible(), "valid_from") == [
        day(0),
        day(1),
        day(2),
    ]
    assert dimension.applied_day() == day(2)


def test_interrupted_load_is_atomic_and_next_run_catches_up(spark, dimension):
    snapshots = create_station_snapshots(
        spark, *(make_station_snapshot(n, day(n), city=f"Town {n}") for n in range(3))
    )
    dimension.run(snapshots, day(0))
    with stop_before_commit("gold_stations"):
        dimension.run(snapshots, day(1))
    assert spans(dimension.stations.visible()) == [(1, day(0), None)]
    dimension.run(snapshots, day(2))
    assert spans(dimension.stations.visible()) == spans(build_history(snapshots))


def test_interrupted_historical_correction_is_applied_by_next_run(spark, dimension):
    dimension.load_history(
        create_station_snapshots(
            spark, make_station_snapshot(1, day(0)), make_station_snapshot(2, day(1))
        )
    )
    with stop_before_commit("gold_stations"):
        dimension.run(
            create_station_snapshots(
                spark, make_station_snapshot(3, day(0), status="closed")
            ),
            day(0),
        )
    dimension.run(
        create_station_snapshots(spark, make_station_snapshot(4, day(2))), day(2)
    )
    assert values(dimension.stations.visible(), "valid_from") == [day(0), day(1)]


def test_hashes_match_if_and_only_if_attributes_match(spark, awkward_dir):
    history = build_history(Inputs(spark, awkward_dir).station_snapshots)
    versions = history.join(
        explain_versions(history), ["location_id", "valid_from"]
    ).collect()
    pairs = {
        (row.attr_hash, repr([row[name] for name in TRACKED_ATTRIBUTES.names]))
        for row in versions
    }
    hashes, attribute_values = zip(*pairs, strict=True)
    assert len(set(hashes)) == len(set(attribute_values)) == len(pairs) < len(versions)


def test_groups_sites_across_antimeridian_and_pole(spark):
    coordinates = [
        (0.0, 179.999),
        (0.0, -179.999),
        (89.999, 0.0),
        (89.999, 180.0),
        (None, 0.0),
    ]
    rows = [
        make_station_snapshot(n, day(0), n, lat=lat, lon=lon)
        for n, (lat, lon) in enumerate(coordinates)
    ]
    sites = group_into_sites(create_station_snapshots(spark, *rows))
    assert values(sites, "location_id", "site_id") == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 2),
        (4, 4),
    ]
