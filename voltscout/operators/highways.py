"""Fast-charger coverage along roads and the gaps between chargers.

A road is a polyline of great-circle arcs. Arcs and chargers are equi-joined on the cells (cubes) of a 3D grid,
so each charger is compared only with nearby arcs. To limit skew, dense cells are split into tiles with a bounded
number of roads and chargers, and each tile emits only one distance per road and charger.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from voltscout.functions.geo import (
    AXES,
    EARTH_RADIUS_KM,
    chord_distance,
    arc_to_chord_km,
    chord_to_arc_km,
    has_valid_coordinates,
    to_cartesian,
)
from voltscout.functions.sql import literal, named_columns
from voltscout.operators.cleaning import IS_FAST, filter_located_stations
from voltscout.operators.groups import with_running_window, get_shuffle_partitions
from voltscout.operators.proximity import POSITION_COLUMNS, aggregate_by_position
from voltscout.workspace import checkpoint

# Tolerance within which road points are treated as equidistant from a charger.
_TIE_KM = 1e-9
_RADIUS = literal(EARTH_RADIUS_KM)
# Maximum number of roads and charger positions per tile.
_TILE_ROADS = 32
_TILE_CHARGERS = 1024


def compute_charging_gaps(
    roads: DataFrame, raw: DataFrame, reach_km: float
) -> DataFrame:
    """Return each road's ``length_km``, ``fast_stations`` within ``reach_km`` and ``longest_gap_km``.

    Each charger is projected onto the nearest point of the road, with ties going to the earliest point. The road's
    endpoints bound the first and last gap. Vertices with invalid coordinates are skipped; a road needs two valid ones.
    """
    arcs = checkpoint(_build_arcs(roads))
    chargers = aggregate_by_position(
        filter_located_stations(raw.filter(IS_FAST)), n_rows="count(*)"
    )
    sections = checkpoint(
        _sections(
            _group_into_tiles(arcs, chargers, reach_km),
            dict(roads.dtypes)["road_id"],
            reach_km,
        )
    )
    ordered_sections = with_running_window(
        sections, ["first"], ["road_id"], previous={"before": "last"}
    )
    gap_aggs = named_columns(
        n_rows="sum(n_rows)",
        widest="max(greatest(gap, first - coalesce(before, 0D)))",
        last="max(last)",
    )
    return (
        arcs.groupBy("road_id", "road_name")
        .agg(*named_columns(length_km="max(end_km)"))
        .join(ordered_sections.groupBy("road_id").agg(*gap_aggs), "road_id", "left")
        .selectExpr(
            *(
                "road_id",
                "road_name",
                "length_km",
                "coalesce(n_rows, 0) AS fast_stations",
            ),
            "least(greatest(widest, length_km - coalesce(last, 0D)), length_km) AS longest_gap_km",
        )
    )


def _vector_sql(component: Callable[[str], str]) -> str:
    return (
        "named_struct("
        + ", ".join(f"'{axis}', {component(axis)}" for axis in AXES)
        + ")"
    )


def _dot_product_sql(first: str, second: str) -> str:
    return " + ".join(f"{first}.{axis} * {second}.{axis}" for axis in AXES)


def _point_on_arc_sql(offset_km: str) -> str:
    """Build SQL for the Cartesian point ``offset_km`` along an arc from its midpoint."""
    angle = f"({offset_km}) / {_RADIUS}"
    return _vector_sql(
        lambda axis: f"{_RADIUS} * (middle.{axis} * cos({angle}) + heading.{axis} * sin({angle}))"
    )


def _build_arcs(roads: DataFrame) -> DataFrame:
    """Split roads into arcs with ``middle`` and ``heading`` unit vectors, length ``arc_km`` and cumulative ``end_km``."""
    vertex_coords = ("vertex.latitude", "vertex.longitude")
    points = f"transform(filter(path, vertex -> {has_valid_coordinates(*vertex_coords)}), vertex -> {to_cartesian(*vertex_coords)})"
    endpoints = "zip_with(points, slice(points, 2, size(points)), (a, b) -> named_struct('a', a, 'b', b))"
    return (
        roads.filter("path IS NOT NULL")
        .selectExpr("road_id", "road_name", f"{points} AS points")
        .selectExpr("road_id", "road_name", f"posexplode({endpoints}) AS (arc, ends)")
        .selectExpr("road_id", "road_name", "arc", "ends.*")
        .filter("b IS NOT NULL")
        .selectExpr(
            "*",
            f"{chord_distance('a', 'b')} AS span",
            f"{_vector_sql(lambda axis: f'a.{axis} + b.{axis}')} AS both",
        )
        .selectExpr(
            *("road_id", "road_name", "arc", f"{chord_to_arc_km('span')} AS arc_km"),
            _vector_sql(
                lambda axis: f"try_divide(both.{axis}, sqrt({_dot_product_sql('both', 'both')}))"
            )
            + " AS middle",
            _vector_sql(
                lambda axis: f"coalesce(try_divide(b.{axis} - a.{axis}, span), 0D)"
            )
            + " AS heading",
        )
        .selectExpr(
            "*", "sum(arc_km) OVER (PARTITION BY road_id ORDER BY arc) AS end_km"
        )
    )


def _group_into_tiles(
    arcs: DataFrame, chargers: DataFrame, reach_km: float
) -> DataFrame:
    """Return one row per tile, with arrays of ``arcs`` and ``chargers``.

    For any charger and road, all arcs within ``reach_km`` are in the same row as the charger.
    """
    # Sample points along each arc so that any charger in range is within half a cube of one of them.
    step_km = 2 * max(reach_km, 1.0)
    cube_side = literal(2 * reach_km + step_km)
    n_samples = f"int(arc_km / {literal(step_km)}) + 1"
    sample_point = _point_on_arc_sql(
        f"((number - 0.5D) / ({n_samples}) - 0.5D) * arc_km"
    )
    neighbour_cube = ", ".join(
        f"floor(mark.{axis} / {cube_side} - 0.5D) + getbit(corner, {bit})"
        for bit, axis in enumerate(AXES)
    )
    indexed_arcs = (
        arcs.drop("road_name")
        .selectExpr("*", f"explode(sequence(1, {n_samples})) AS number")
        .selectExpr("*", f"{sample_point} AS mark", "explode(sequence(0, 7)) AS corner")
        .selectExpr(
            "* EXCEPT (number, mark, corner)", f"xxhash64({neighbour_cube}) AS cube"
        )
    )
    charger_cube = ", ".join(f"floor(point.{axis} / {cube_side})" for axis in AXES)
    indexed_chargers = chargers.selectExpr("*", f"xxhash64({charger_cube}) AS cube")
    charger_lists = (
        with_running_window(indexed_chargers, POSITION_COLUMNS, ["cube"])
        .groupBy(
            "cube", *named_columns(charger_part=f"(rank - 1) DIV {_TILE_CHARGERS:d}")
        )
        .agg(*named_columns(chargers="collect_list(struct(n_rows, point.*))"))
    )
    arc_lists = (
        indexed_arcs.selectExpr(
            "*", "dense_rank() OVER (PARTITION BY cube ORDER BY road_id) AS road"
        )
        .groupBy("cube", *named_columns(road_part=f"(road - 1) DIV {_TILE_ROADS:d}"))
        .agg(
            *named_columns(
                arcs="sort_array(collect_set((road, end_km, arc_km, middle, heading, road_id)))"
            )
        )
    )
    tiles = charger_lists.join(arc_lists.hint("merge"), "cube")
    return tiles.repartition(
        get_shuffle_partitions(arcs), "cube", "charger_part", "road_part"
    ).select("arcs", "chargers")


def _sections(tiles: DataFrame, id_type: str, reach_km: float) -> DataFrame:
    """Aggregate chargers per 1 km road section: ``n_rows``, ``first`` and ``last`` position and largest ``gap``."""
    schema = f"road_id {id_type}, section double, n_rows bigint, kms array<double>"
    max_gap = "array_max(zip_with(kms, slice(kms, 2, size(kms)), (here, next) -> next - here))"
    return (
        tiles.mapInArrow(partial(_project_chargers, reach_km), schema)
        .repartition("road_id", "section")
        .groupBy("road_id", "section")
        .agg(
            *named_columns(
                n_rows="sum(n_rows)", kms="sort_array(flatten(collect_list(kms)))"
            )
        )
        .selectExpr(
            "road_id",
            "n_rows",
            "kms[0] AS first",
            "element_at(kms, -1) AS last",
            f"{max_gap} AS gap",
        )
    )


def _project_chargers(
    reach_km: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Project chargers onto roads, yielding their positions (``kms``) and ``n_rows`` per tile, road and ``section``."""
    for batch in batches:
        for arcs, chargers in zip(batch["arcs"], batch["chargers"]):
            arcs, (n_rows, *coords) = arcs.values, (
                field.to_numpy() for field in chargers.values.flatten()
            )
            arc_idx, charger_idx, position_km = _nearest_on_roads(
                arcs, np.stack(coords), reach_km
            )
            if len(position_km):
                road = arcs.field("road").to_numpy()[arc_idx]
                order = np.lexsort((np.floor(position_km), road))
                section = np.floor(position_km[order])
                run_starts = _find_run_starts(road[order], section)
                yield pa.record_batch(
                    {
                        "road_id": arcs.field("road_id").take(
                            arc_idx[order[run_starts]]
                        ),
                        "section": section[run_starts],
                        "n_rows": np.add.reduceat(
                            n_rows[charger_idx[order]], run_starts
                        ),
                        "kms": pa.ListArray.from_arrays(
                            np.append(run_starts, len(position_km)).astype(np.int32),
                            position_km[order],
                        ),
                    }
                )


def _nearest_on_roads(
    arcs: pa.StructArray, points: np.ndarray, reach_km: float
) -> tuple[np.ndarray, ...]:
    """Project each point onto every road within ``reach_km``.

    Returns, per road and point, the index of one of the road's arcs, the point index and the km along the road.
    """
    road, end_km, arc_km = (
        arcs.field(name).to_numpy() for name in ("road", "end_km", "arc_km")
    )
    middle, heading = (
        np.stack([axis.to_numpy() for axis in arcs.field(n).flatten()])
        for n in ("middle", "heading")
    )
    # Prefilter candidates by distance to the arc's midpoint. The 10 m margin covers rounding error.
    max_angle = np.minimum((arc_km / 2 + reach_km + 0.01) / EARTH_RADIUS_KM, np.pi)
    middle_dots = points.T @ middle
    point_idx, arc_idx = np.nonzero(middle_dots >= EARTH_RADIUS_KM * np.cos(max_angle))

    candidates = points.take(point_idx, 1)
    tangents = heading.take(arc_idx, 1)
    half_km = arc_km[arc_idx] / 2
    offset_km = np.clip(
        EARTH_RADIUS_KM
        * np.arctan2(
            (candidates * tangents).sum(axis=0), middle_dots[point_idx, arc_idx]
        ),
        -half_km,
        half_km,
    )
    angle = offset_km / EARTH_RADIUS_KM
    projections = EARTH_RADIUS_KM * (
        middle.take(arc_idx, 1) * np.cos(angle) + tangents * np.sin(angle)
    )
    distance_km = np.sqrt(((candidates - projections) ** 2).sum(axis=0))
    in_range = distance_km <= arc_to_chord_km(reach_km) + _TIE_KM
    point_idx, arc_idx, position_km = (
        point_idx[in_range],
        arc_idx[in_range],
        (end_km[arc_idx] - half_km + offset_km)[in_range],
    )

    run_starts = _find_run_starts(point_idx, road[arc_idx])
    rounded_distance = np.rint(distance_km[in_range] / _TIE_KM)
    min_distance = np.repeat(
        np.minimum.reduceat(rounded_distance, run_starts),
        np.diff(np.append(run_starts, len(position_km))),
    )
    return (
        arc_idx[run_starts],
        point_idx[run_starts],
        np.minimum.reduceat(
            np.where(rounded_distance == min_distance, position_km, np.inf), run_starts
        ),
    )


def _find_run_starts(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal ``(first, second)`` pairs."""
    is_run_start = np.ones(len(first), bool)
    is_run_start[1:] = (first[1:] != first[:-1]) | (second[1:] != second[:-1])
    return np.flatnonzero(is_run_start)
