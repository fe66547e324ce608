"""Single-linkage clustering of points on the globe with a distance threshold.

Points are bucketed into a 3D grid of cubes small enough that all points in a cube are linked. The graph
then has one node per cube and a few edges per node, regardless of point density.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from voltscout.functions.geo import (
    AXES,
    EARTH_RADIUS_KM,
    chord_distance,
    arc_to_chord_km,
)
from voltscout.functions.sql import literal, named_columns
from voltscout.operators.boxes import TOLERANCE_KM
from voltscout.operators.graph import connected_components, relabel
from voltscout.operators.groups import skew_safe_join
from voltscout.operators.proximity import (
    DEFAULT_SEARCH_SIZES,
    SearchSizes,
    find_nearest,
)
from voltscout.workspace import checkpoint

# Bits per axis when a cube's three grid indices are packed into one bigint.
_CUBE_BITS = 21
# Width, in cubes, of the blocks used as the join key for finding neighbouring cubes.
_BLOCK_CUBES = 8


def cube_id(max_km: float) -> str:
    """Build SQL for the id of the cube containing ``point``. All points in a cube are within ``max_km`` of each other.

    Ids are spatially ordered, so a range of edges covers a contiguous slice of the globe.
    """
    x, y, z = (
        f"floor(point.{axis} / {literal(_compute_cube_side(max_km))})" for axis in AXES
    )
    return f"(({x} * {2**_CUBE_BITS} + {y}) * {2**_CUBE_BITS} + {z})"


def with_component(
    df: DataFrame, max_km: float, sizes: SearchSizes = DEFAULT_SEARCH_SIZES
) -> DataFrame:
    """Add a connected ``component`` id, linking rows whose ``point`` values are within ``max_km``. Scans ``df`` repeatedly.

    Most edges are resolved from each cube's bounding box and one representative point. The rest need a
    nearest-neighbour search over the cubes' points, which runs only for edges between different components.
    """
    cube_sql = cube_id(max_km)
    points = df.selectExpr(f"{cube_sql} AS cube", "point")
    pairs = checkpoint(
        _find_cube_pairs(
            points, arc_to_chord_km(max_km), _compute_cube_side(max_km) * _BLOCK_CUBES
        )
    )
    components = connected_components(pairs.filter("linked"))
    labelled = relabel(
        df.selectExpr("*", f"{cube_sql} AS component"), "component", components
    )

    candidate_edges = pairs.filter("NOT linked").selectExpr(
        "src", "dst", "src AS cube", "dst AS other"
    )
    candidate_edges = checkpoint(
        relabel(relabel(candidate_edges, "src", components), "dst", components).filter(
            "src <> dst"
        )
    )
    if candidate_edges.isEmpty():
        return labelled
    candidate_cubes = candidate_edges.selectExpr("explode(array(cube, other)) AS cube")
    points = checkpoint(
        skew_safe_join(
            points, candidate_cubes.distinct(), ["cube"], "left_semi"
        ).distinct()
    )
    targets = points.selectExpr("cube AS other", "point", "true AS value")
    confirmed_edges = find_nearest(
        skew_safe_join(points, candidate_edges, ["cube"]),
        targets,
        max_km,
        ["other"],
        sizes,
    )
    return relabel(
        labelled,
        "component",
        connected_components(
            checkpoint(confirmed_edges.select("src", "dst").distinct())
        ),
    )


def _compute_cube_side(max_km: float) -> float:
    side = arc_to_chord_km(max_km) / math.sqrt(3) - TOLERANCE_KM
    if side * 2 ** (_CUBE_BITS - 1) <= EARTH_RADIUS_KM:
        raise ValueError(
            f"The link distance must be at least 11 metres, not {max_km} km"
        )
    return side


def _find_cube_pairs(
    points: DataFrame, max_chord_km: float, block_side: float
) -> DataFrame:
    """Return the cube pairs whose bounding boxes are within ``max_chord_km``.

    ``linked`` is true if their representative points are also within that distance.
    """
    cube_aggs = {
        name: "struct("
        + ", ".join(f"{agg_func}(point.{axis}) AS {axis}" for axis in AXES)
        + ")"
        for name, agg_func in [("point", "first"), ("low", "min"), ("high", "max")]
    }
    cubes = checkpoint(points.groupBy("cube").agg(*named_columns(**cube_aggs)))
    threshold, margin, block_size = map(
        literal, (max_chord_km, max_chord_km + TOLERANCE_KM, block_side)
    )

    indexed_cubes = cubes.selectExpr(
        "struct(*) AS b",
        *(f"floor(point.{axis} / {block_size}) AS {axis}" for axis in AXES),
    )
    replicated_cubes = cubes.selectExpr("struct(*) AS a")
    for axis in AXES:
        block_range = f"sequence(floor((a.low.{axis} - {margin}) / {block_size}), floor((a.high.{axis} + {margin}) / {block_size}))"
        replicated_cubes = replicated_cubes.selectExpr(
            "*", f"explode({block_range}) AS {axis}"
        )
    squared_gaps = (
        f"pow(greatest(b.low.{axis} - a.high.{axis}, a.low.{axis} - b.high.{axis}, 0D), 2)"
        for axis in AXES
    )
    return (
        replicated_cubes.join(indexed_cubes, list(AXES))
        .filter(f"a.cube < b.cube AND sqrt({' + '.join(squared_gaps)}) <= {threshold}")
        .selectExpr(
            "a.cube AS src",
            "b.cube AS dst",
            f"{chord_distance('a.point', 'b.point')} <= {threshold} AS linked",
        )
    )
