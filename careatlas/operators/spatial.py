"""Exact spatial joins between a set of origins and a large table of points, without a cross join.

Origins have a unique ``origin`` with ``origin_latitude`` and ``origin_longitude``; points have ``latitude``
and ``longitude``. Distances are great-circle kilometres.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    explode,
    floor,
    hypot,
    lit,
    radians,
    sequence,
    shiftleft,
    struct,
)

from careatlas.functions.geo import EARTH_RADIUS_KM, distance_km, position_km
from careatlas.operators.skew import lookup_join
from careatlas.session import checkpoint_to_shared_dir

_AXES = ("cube_x", "cube_y", "cube_z")

# Grid pyramid for ``find_nearest_points``: level 0 has 64-degree cells, and each subsequent level splits every
# cell into a 4x4 grid, down to about 30 metres.
_TOP_CELL_DEGREES = 64
_GRID_LEVELS = 10
_GRID_SUBDIVISIONS = 4
# The search starts at the deepest level with at most this many occupied cells, and compares individual
# points once no cell holds more than this many.
_LEAF_SIZE = 32
# Tolerance for floating-point error in distance comparisons.
_TOLERANCE_KM = 1e-6


def _origin_distance_km() -> Column:
    return distance_km("origin_latitude", "origin_longitude", "latitude", "longitude")


def join_within_radius(
    origins: DataFrame, points: DataFrame, radius_km: float
) -> DataFrame:
    """Return all origin-point pairs at most ``radius_km`` apart.

    The join key is a 3D grid cell as wide as the radius. Each origin is replicated to every cell its bounding box
    overlaps, so the larger points table needs only one cell per row. Dense cells are spread across tasks.
    """
    if radius_km <= 0:
        raise ValueError(f"the radius must be positive, not {radius_km}")
    padded_radius = radius_km + _TOLERANCE_KM
    for axis, centre in zip(_AXES, position_km("origin_latitude", "origin_longitude")):
        cell_range = sequence(
            floor((centre - padded_radius) / radius_km),
            floor((centre + padded_radius) / radius_km),
        )
        origins = origins.withColumn(axis, explode(cell_range))
    point_cell = array(
        *[
            floor(coordinate / radius_km)
            for coordinate in position_km("latitude", "longitude")
        ]
    )
    origins = origins.withColumn("cube", array(*_AXES)).drop(*_AXES)
    candidates = lookup_join(points.withColumn("cube", point_cell), origins, ["cube"])
    return candidates.drop("cube").filter(_origin_distance_km() <= radius_km)


def find_nearest_points(
    origins: DataFrame, points: DataFrame, point_id: str
) -> DataFrame:
    """Return each origin's nearest point, at any distance, as ``(origin, point_id, distance_km)``.

    Runs a branch-and-bound search over a grid pyramid. At each level, a cell is pruned if its lower distance
    bound exceeds the origin's best upper bound. Most points are never compared, even if a third of them are
    in one city. Ties go to the smallest id. If there are no points, the id and distance are null.
    """
    locations = checkpoint_to_shared_dir(
        points.groupBy("latitude", "longitude").agg(F.min(point_id).alias(point_id))
    ).dropna()
    pyramid = checkpoint_to_shared_dir(_build_grid_pyramid(locations))
    level_stats = (
        pyramid.groupBy("level")
        .agg(count("*").alias("squares"), F.max("sites").alias("fullest"))
        .collect()
    )
    leaf_level = min(
        (row.level for row in level_stats if row.fullest <= _LEAF_SIZE),
        default=_GRID_LEVELS - 1 if level_stats else 0,
    )
    start_level = max(
        (
            row.level
            for row in level_stats
            if row.squares <= _LEAF_SIZE and row.level <= leaf_level
        ),
        default=0,
    )

    cells_by_level = {
        level: pyramid.filter(col("level") == level)
        for level in range(start_level, leaf_level + 1)
    }
    root_ids = cells_by_level[start_level].agg(collect_set("parent")).first()[0]
    frontier = origins.withColumn("parent", explode(lit(root_ids).cast("array<long>")))
    for cells in cells_by_level.values():
        frontier = (
            frontier.join(cells, "parent")
            .withColumn("distance", _origin_distance_km())
            .withColumn(
                "enough",
                F.min(col("distance") + col("radius")).over(
                    Window.partitionBy("origin")
                ),
            )
            .filter(col("distance") - col("radius") <= col("enough") + _TOLERANCE_KM)
            .select(*origins.columns, col("square").alias("parent"))
        )

    candidates = frontier.join(
        locations.withColumn("parent", _grid_cell_id(lit(leaf_level))), "parent"
    )
    nearest = candidates.groupBy("origin").agg(
        F.min(struct(_origin_distance_km().alias("distance_km"), point_id)).alias(
            "best"
        )
    )
    return origins.join(nearest, "origin", "left").select(
        "origin", f"best.{point_id}", "best.distance_km"
    )


def _grid_cell_id(level: Column) -> Column:
    """Return the id of the grid cell containing the point at ``level``; level -1 is the root level."""
    cell_degrees = _TOP_CELL_DEGREES / F.pow(lit(_GRID_SUBDIVISIONS), level)
    return shiftleft(floor((col("latitude") + 90) / cell_degrees), 32) + floor(
        (col("longitude") + 180) / cell_degrees
    )


def _build_grid_pyramid(locations: DataFrame) -> DataFrame:
    """Return the occupied grid cells at every level, each with a bounding circle around its locations."""
    level = col("level")
    height, width = (F.max(axis) - F.min(axis) for axis in ("latitude", "longitude"))
    return (
        locations.withColumn("level", explode(sequence(lit(0), lit(_GRID_LEVELS - 1))))
        .groupBy(
            level,
            _grid_cell_id(level - 1).alias("parent"),
            _grid_cell_id(level).alias("square"),
        )
        .agg(
            count("*").alias("sites"),
            *[
                ((F.min(axis) + F.max(axis)) / 2).alias(axis)
                for axis in ("latitude", "longitude")
            ],
            (EARTH_RADIUS_KM * radians(hypot(height, width)) / 2).alias("radius"),
        )
    )
