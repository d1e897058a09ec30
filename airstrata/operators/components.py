"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from airstrata.storage.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with a ``component`` (a member's ID).

    Each iteration merges every node into its lowest-hash neighbour, which may be itself. The hash
    is reseeded each time, which shrinks even a long chain by a constant factor, so the number of
    iterations is logarithmic. Nodes that only have self-loops are excluded.
    """
    mappings = []
    active_edges = _materialize_edges(edges)
    for seed in count():
        if active_edges.isEmpty():
            break
        hashed_endpoints = [
            struct(xxhash64(endpoint, lit(seed)), col(endpoint).alias("id"))
            for endpoint in "ab"
        ]
        representative = F.min(least(*hashed_endpoints))["id"]
        mapping = active_edges.groupBy(col("a").alias("node")).agg(
            representative.alias("component")
        )
        # Materialize so AQE can split partitions skewed by high-degree nodes in the joins below.
        mapping = materialize(mapping, "merge")
        mappings.append(mapping)
        active_edges = _materialize_edges(
            _relabel_endpoint(
                _relabel_endpoint(active_edges, "a", mapping), "b", mapping
            )
        )

    labels = active_edges.select(col("a").alias("node"), col("a").alias("component"))
    for mapping in reversed(mappings):
        final_labels = labels.toDF("component", "final")
        labels = mapping.join(final_labels, "component", "left").select(
            "node", coalesce("final", "component").alias("component")
        )
    return labels


def _materialize_edges(edges: DataFrame) -> DataFrame:
    """Materialize the distinct edges in both directions, dropping self-loops."""
    forward = struct("a", "b")
    reverse = struct(col("b").alias("a"), col("a").alias("b"))
    symmetric_edges = edges.where(col("a") != col("b")).select(
        inline(array(forward, reverse))
    )
    return materialize(symmetric_edges.distinct(), "links")


def _relabel_endpoint(edges: DataFrame, endpoint: str, mapping: DataFrame) -> DataFrame:
    joined = edges.join(mapping.withColumnRenamed("node", endpoint), endpoint)
    return joined.drop(endpoint).withColumnRenamed("component", endpoint)
