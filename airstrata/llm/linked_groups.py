"""Group linked documents into connected components."""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from airstrata.llm.tasks import ship_library
from airstrata.operators.components import connected_components
from airstrata.operators.joins import aggregate_for_skew_join
from airstrata.storage.scratch import materialize


def smallest_linked(edges: DataFrame, edges_per_task: int) -> DataFrame:
    """Map each ``node`` of the edges ``(a, b)`` to its ``root``, its component's smallest node.

    Edges are range-partitioned by ``b`` and then ``a`` into partitions of about ``edges_per_task``,
    which keeps small star subgraphs together and splits large ones. Each task runs union-find on
    its partition. Nodes that appear in multiple partitions bridge their local components, and only
    these bridges go through distributed connected components. A single partition needs no shuffle
    and has no bridges.
    """
    ship_library(edges.sparkSession)
    edges = materialize(edges, "links")
    n_partitions = ceil(edges.count() / edges_per_task)
    if n_partitions <= 1:
        return _partition_roots(edges.coalesce(1))

    local_roots = _partition_roots(edges.repartitionByRange(n_partitions, "b", "a"))
    min_roots = aggregate_for_skew_join(
        local_roots, "node", F.min("root").alias("lowest")
    )
    bridges = (
        local_roots.join(min_roots, "node")
        .where("lowest < root")
        .select("root", "lowest")
    )
    components = materialize(connected_components(bridges.toDF("a", "b")), "components")
    global_roots = aggregate_for_skew_join(
        components, "component", F.min("node").alias("root")
    )
    root_map = components.join(global_roots, "component").select(
        col("node").alias("lowest"), "root"
    )
    root = coalesce("root", "lowest").alias("root")
    return materialize(
        min_roots.join(root_map, "lowest", "left").select("node", root), "roots"
    )


def _partition_roots(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its partition-local connected component."""
    return materialize(
        edges.mapInArrow(_union_find_roots, "node long, root long"), "roots"
    )


def _union_find_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = [
        np.empty((2, 0), np.int64),
        *(np.array([batch["a"], batch["b"]]) for batch in batches),
    ]
    nodes, endpoints = np.unique(np.hstack(edges), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    yield pa.record_batch({"node": nodes, "root": nodes[roots]})
