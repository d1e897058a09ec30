"""Compare generic operators with brute-force results on random data with one hot key."""

import math
import os
from itertools import pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, input_file_name

from airstrata.functions.clock import HOUR
from airstrata.operators.compare import checksums_match
from airstrata.operators.components import connected_components
from airstrata.operators.dedup import keep_max_per_key
from airstrata.operators.proximity import cluster_by_proximity
from airstrata.operators.quantiles import exact_quantiles
from airstrata.operators.running import with_running_aggregates
from airstrata.operators.spans import merge_spans
from airstrata.schemas import BIGINT, DOUBLE, STRING, TIMESTAMP, columns, from_values
from airstrata.storage.scratch import materialize
from tests.rows import hour

KEYED_SCHEMA = columns(key=STRING, id=BIGINT, value=BIGINT)


@pytest.fixture(scope="module")
def keyed():
    rng = Random(1)
    keys = rng.choices(["hot", "a", "b", None], (6, 2, 1, 1), k=400)
    return [(key, n, rng.randrange(200)) for n, key in enumerate([*keys, "single"])]


def group_nodes_by_label(node_labels):
    """Group ``(node, label)`` pairs into one set of nodes per label."""
    return {
        frozenset(node for node, node_label in node_labels if node_label == label)
        for _, label in node_labels
    }


def find_connected_components(nodes, edges):
    """Compute connected components by merging node sets one edge at a time."""
    components = {frozenset([node]) for node in nodes}
    for edge in edges:
        to_merge = {
            component for component in components if component.intersection(edge)
        }
        components = components - to_merge | {frozenset().union(*to_merge)}
    return components


def test_keep_max_per_key(spark, keyed):
    deduplicated_df = keep_max_per_key(
        from_values(spark, KEYED_SCHEMA, keyed), ["key"], ["value", "id"]
    )
    expected = {
        key: max((v, n) for k, n, v in keyed if k == key) for key, _, _ in keyed
    }
    assert {
        row.key: (row.value, row.id) for row in deduplicated_df.collect()
    } == expected


def test_running_sums_accumulate_across_range_partitions(spark, keyed):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "7")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    actual = with_running_aggregates(
        from_values(session, KEYED_SCHEMA, keyed), ["key"], ["value"], ["id"]
    ).collect()
    assert len(actual) == len(keyed)
    for row in actual:
        group = [(n, value) for key, n, value in keyed if key == row.key]
        assert row.running_id == sum(n for n, value in group if value <= row.value)
        assert row.total_id == sum(n for n, _ in group)


def test_exact_quantiles(spark, keyed):
    quantiles = {"least": 0.0, "median": 0.5, "high": 0.98, "greatest": 1.0}
    df = from_values(spark, KEYED_SCHEMA, [*keyed, ("a", -1, None)])
    actual = exact_quantiles(df, ["key"], "value", quantiles).collect()
    assert len(actual) == 5
    for row in actual:
        group = [value for key, _, value in keyed if key == row.key]
        assert row.value_count == len(group)
        expected = np.quantile(group, list(quantiles.values()))
        assert [row[name] for name in quantiles] == pytest.approx(expected)


def test_incremental_span_merge_matches_full_merge(spark, keyed):
    schema = columns(key=STRING, first_ts=TIMESTAMP, last_ts=TIMESTAMP, events=BIGINT)
    events = [(key, hour(value), hour(value), 1) for key, _, value in keyed]

    def merge(spans_df):
        return merge_spans(spans_df, ["key"], 2 * HOUR, {"events": F.sum})

    expected = set()
    for key in {event[0] for event in events}:
        times = sorted(event[1] for event in events if event[0] == key)
        boundaries = [
            n for n in range(1, len(times)) if times[n] - times[n - 1] > 2 * HOUR
        ]
        for start, stop in pairwise([0, *boundaries, len(times)]):
            expected.add((key, times[start], times[stop - 1], stop - start))

    first_df = from_values(spark, schema, events[:200])
    second_df = from_values(spark, schema, events[200:])
    assert set(merge(first_df.union(second_df)).collect()) == expected
    assert set(merge(merge(second_df).union(first_df)).collect()) == expected


def test_connected_components_on_chain_star_and_random_edges(spark):
    rng = Random(2)
    edges = [
        *pairwise(rng.sample(range(100), 100)),
        *((100, leaf) for leaf in range(101, 150)),
        *(tuple(rng.sample(range(200, 300), 2)) for _ in range(50)),
    ]
    labels = connected_components(
        from_values(spark, columns(a=BIGINT, b=BIGINT), edges)
    ).collect()
    assert group_nodes_by_label(labels) == find_connected_components(
        {node for edge in edges for node in edge}, edges
    )


def test_proximity_clustering_handles_dense_and_duplicate_points(spark):
    rng = Random(3)
    scattered = [tuple(rng.uniform(-4, 4) for _ in "xyz") for _ in range(150)]
    jittered = [tuple(rng.gauss(1, 0.05) for _ in "xyz") for _ in range(50)]
    points = dict(enumerate([*scattered, *jittered, *[(0.0, 0.0, 0.0)] * 100]))
    schema = columns(id=BIGINT, x=DOUBLE, y=DOUBLE, z=DOUBLE)
    points_df = from_values(spark, schema, [(n, *point) for n, point in points.items()])
    actual = cluster_by_proximity(points_df, 1.0).collect()

    edges = [
        (a, b) for a in points for b in range(a) if math.dist(points[a], points[b]) <= 1
    ]
    assert group_nodes_by_label(
        [(row.id, row.cluster) for row in actual]
    ) == find_connected_components(points, edges)
    assert all(
        row.neighbour_count == sum(row.id in edge for edge in edges) for row in actual
    )


def test_checksums_account_for_duplicates_and_nulls_but_ignore_row_order(spark):
    def create_df(*rows):
        return from_values(spark, columns(a=BIGINT, b=BIGINT), rows)

    assert checksums_match(create_df(), create_df())
    assert checksums_match(create_df((1, 2), (3, None)), create_df((3, None), (1, 2)))
    assert not checksums_match(create_df((1, None)), create_df((None, 1)))
    assert not checksums_match(create_df((1, 1), (1, 1)), create_df((2, 2), (2, 2)))


def test_dense_cell_comparisons_are_distributed_across_tasks(spark, monkeypatch):
    materialized_dfs = {}

    def materialize_and_capture(df, label):
        return materialized_dfs.setdefault(label, materialize(df, label))

    monkeypatch.setattr(
        "airstrata.operators.proximity.materialize", materialize_and_capture
    )
    dense_df = spark.range(2000).select(
        *((col("id") / 1e4).alias(axis) for axis in "xyz")
    )
    assert cluster_by_proximity(dense_df, 1.0).first().neighbour_count == 1999
    rows_per_task_df = materialized_dfs["boxes"].groupBy(input_file_name()).count()
    assert rows_per_task_df.agg(F.max("count")).first()[0] <= 3 * 2000 / min(
        os.cpu_count(), 8
    )
