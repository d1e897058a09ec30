"""Fixed-radius neighbour search and clustering without an all-pairs comparison.

Space is divided into a grid of cubic cells small enough that all points in a cell are within the
radius of each other. Each point is compared with a nearby cell's bounding box rather than with its
points: a box fully inside the radius is counted in one step, and a box fully outside is pruned.
Only partially overlapping boxes are subdivided and checked again. A dense cluster at one location
therefore costs one comparison per point, and the counts remain exact.
"""

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
)

from airstrata.operators.components import connected_components
from airstrata.storage.scratch import materialize

_AXES = ("x", "y", "z")
# Cells at each level have a quarter of the side length of their parent. Level 0 is the base grid.
_SPLIT_FACTOR = 4
# At this depth the cell size reaches the floating-point error of the coordinates.
_MAX_DEPTH = 20
_MAX_SALTS = 64


def cluster_by_proximity(points: DataFrame, radius: float) -> DataFrame:
    """Add ``neighbour_count`` and ``cluster`` to rows with coordinates ``x``, ``y`` and ``z``.

    ``neighbour_count`` is the number of other rows within ``radius``. Two rows have the same
    ``cluster`` if and only if they are in the same connected component of the neighbour graph.
    """
    cell_side = 0.99 * radius / math.sqrt(len(_AXES))
    unique_points = materialize(
        points.groupBy(*_AXES).agg(count("*").alias("weight")), "spots"
    )
    matches = _boxes_within_radius(unique_points, radius, cell_side)

    point_cell = _grid_cell(cell_side, 0)
    counts = matches.groupBy(*_AXES).agg((F.sum("weight") - 1).alias("neighbour_count"))
    edges = matches.select(
        point_cell.alias("a"), _grid_cell(cell_side, 0, "min_").alias("b")
    )
    # Assign cluster labels while the coordinates are still deduplicated.
    labelled = (
        counts.withColumn("node", point_cell)
        .join(connected_components(edges), "node", "left")
        .select(
            *_AXES, "neighbour_count", coalesce("component", "node").alias("cluster")
        )
    )
    return points.join(labelled, list(_AXES))


def _boxes_within_radius(
    points: DataFrame, radius: float, cell_side: float
) -> DataFrame:
    """Pair each point with disjoint boxes that contain exactly the points within ``radius``.

    A dense cell is expensive to process but small in bytes, so AQE would not treat it as skewed.
    The points are therefore salted, and the boxes are replicated for each salt.
    """
    num_partitions = points.sparkSession.sparkContext.defaultParallelism
    num_salts = min(4 * num_partitions, _MAX_SALTS)
    join_key = ["parent", "salt"]
    point_salt = pmod(F.hash(*_AXES), lit(num_salts))
    all_salts = explode(sequence(lit(0), lit(num_salts - 1)))
    probes = _neighbouring_cells(points, radius, cell_side * _SPLIT_FACTOR)
    matches = []
    for level in range(_MAX_DEPTH + 1):
        min_dist_sq = _squared_distance(
            lambda below, above: greatest(below, above, lit(0.0))
        )
        max_dist_sq = _squared_distance(least) if level < _MAX_DEPTH else min_dist_sq
        boxes = _bounding_boxes(points, cell_side, level).withColumn("salt", all_salts)
        candidates = (
            probes.withColumn("salt", point_salt)
            .repartition(num_partitions, *join_key)
            .join(boxes.repartition(num_partitions, *join_key), join_key)
            .where(min_dist_sq <= radius**2)
            .withColumn("is_whole", max_dist_sq <= radius**2)
            .select(*_AXES, *(f"min_{axis}" for axis in _AXES), "weight", "is_whole")
        )
        candidates = materialize(candidates, "boxes")
        matches.append(candidates.where("is_whole"))
        partial_matches = candidates.where(~col("is_whole"))
        if partial_matches.isEmpty():
            break
        probes = partial_matches.select(
            *_AXES, _grid_cell(cell_side, level, "min_").alias("parent")
        )
    return reduce(DataFrame.unionByName, matches)


def _grid_cell(cell_side: float, level: int, prefix: str = "") -> Column:
    """Return the grid cell at ``level`` for the coordinates in ``<prefix>x`` to ``<prefix>z``."""
    side = cell_side / _SPLIT_FACTOR**level
    return struct(*(floor(col(prefix + axis) / side).alias(axis) for axis in _AXES))


def _neighbouring_cells(points: DataFrame, radius: float, side: float) -> DataFrame:
    """Pair each point with the cells (at most eight) that its search radius may overlap."""
    for axis in _AXES:
        first, last = (
            floor((col(axis) + offset) / side) for offset in (-radius, radius)
        )
        points = points.withColumn(f"cube_{axis}", explode(sequence(first, last)))
    parent = struct(*(col(f"cube_{axis}").alias(axis) for axis in _AXES))
    return points.select(*_AXES, parent.alias("parent"))


def _bounding_boxes(points: DataFrame, cell_side: float, level: int) -> DataFrame:
    """Return the bounding box and weight of each non-empty cell, at most 64 per ``parent``."""
    boxes = points.groupBy(_grid_cell(cell_side, level).alias("cube")).agg(
        F.sum("weight").alias("weight"),
        *(F.min(axis).alias(f"min_{axis}") for axis in _AXES),
        *(F.max(axis).alias(f"max_{axis}") for axis in _AXES),
    )
    return boxes.withColumn("parent", _grid_cell(cell_side, level - 1, "min_"))


def _squared_distance(select_offset: Callable[[Column, Column], Column]) -> Column:
    """Sum the squared per-axis offsets between a point and a bounding box.

    ``select_offset`` receives how far the point lies below the box's minimum and above its maximum.
    """
    offsets = [
        select_offset(col(f"min_{axis}") - col(axis), col(axis) - col(f"max_{axis}"))
        for axis in _AXES
    ]
    return sum(offset * offset for offset in offsets)
