"""Spatial clustering of stations into physical sites, fast-charging corridors and metropolitan areas.

Each cluster is identified by the coordinates of its southernmost row, with ties going to the westernmost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from voltscout.functions.cells import number
from voltscout.functions.sql import named_columns
from voltscout.operators import proximity
from voltscout.operators.cleaning import IS_FAST, filter_located_stations
from voltscout.operators.groups import skew_safe_join, union_by_name
from voltscout.operators.linking import cube_id, with_component
from voltscout.operators.proximity import POINT, POSITION_COLUMNS, aggregate_by_position
from voltscout.operators.states import IS_KNOWN_STATE, resolve_states
from voltscout.workspace import checkpoint

SITE_MERGE_KM = 0.025


def merge_into_sites(
    raw_stations: DataFrame, max_km: float = SITE_MERGE_KM
) -> DataFrame:
    """Merge listings into physical sites by single-linkage clustering with a distance threshold of ``max_km``."""
    stations = filter_located_stations(raw_stations).selectExpr(
        *POSITION_COLUMNS, "id", f"{number('power_kw')} AS kw", f"{IS_FAST} AS fast"
    )
    return _aggregate_components(
        stations,
        max_km,
        n_rows="count(*)",
        ids="count(DISTINCT id)",
        max_power_kw="max(kw)",
        has_fast="bool_or(fast)",
    )


def find_corridors(
    raw_stations: DataFrame, aliases: DataFrame, hop_km: float = 50.0
) -> DataFrame:
    """Find networks of fast chargers connected by hops of at most ``hop_km``, with their bounding boxes."""
    stations = filter_located_stations(
        resolve_states(raw_stations.filter(IS_FAST), aliases)
    )
    return _aggregate_components(
        stations.selectExpr(
            *POSITION_COLUMNS, f"IF({IS_KNOWN_STATE}, state, NULL) AS state"
        ),
        hop_km,
        north="max(latitude)",
        west="min(longitude)",
        east="max(longitude)",
        n_rows="count(*)",
        states="count(DISTINCT state)",
    )


def _aggregate_components(
    stations: DataFrame, max_km: float, **aggregates: str
) -> DataFrame:
    return (
        with_component(checkpoint(stations.selectExpr("*", POINT)), max_km)
        .groupBy("component")
        .agg(*named_columns(corner="min((latitude, longitude))", **aggregates))
        .select("corner.*", *aggregates)
    )


def find_dense_areas(
    raw_stations: DataFrame, radius_km: float = 2.0, min_rows: int = 20
) -> DataFrame:
    """Find areas of high station density using exact DBSCAN on the sphere.

    A row with at least ``min_rows`` rows within the radius is a core point. Connected components of core
    points form the areas, and any other row joins the area of the nearest core point within the radius.
    """
    flagged = checkpoint(
        _with_core_flag(
            aggregate_by_position(
                filter_located_stations(raw_stations), n_rows="count(*)"
            ),
            radius_km,
            min_rows,
        )
    )
    core_points = checkpoint(with_component(flagged.filter("is_core"), radius_km))
    targets = core_points.selectExpr(
        "point", "(latitude, longitude, component) AS value"
    )
    border_points = proximity.find_nearest(
        flagged.filter("NOT is_core"), targets, radius_km
    )
    aggregates = {
        "core_rows": "sum(n_rows) FILTER (WHERE is_core)",
        "n_rows": "sum(n_rows)",
        "mean_latitude": "sum(latitude * n_rows) / sum(n_rows)",
        "mean_longitude": "sum(longitude * n_rows) / sum(n_rows)",
    }
    return (
        union_by_name(
            [core_points, border_points.select(*flagged.columns, "value.component")]
        )
        .groupBy("component")
        .agg(
            *named_columns(
                corner="min((latitude, longitude)) FILTER (WHERE is_core)", **aggregates
            )
        )
        .select("corner.*", *aggregates)
    )


def _with_core_flag(positions: DataFrame, radius_km: float, min_rows: int) -> DataFrame:
    """Add ``is_core``. All points in a grid cube with at least ``min_rows`` rows are core and skip the neighbour count."""
    with_cube = positions.selectExpr("*", f"{cube_id(radius_km)} AS cube")
    dense_cubes = (
        with_cube.groupBy("cube")
        .agg(*named_columns(total="sum(n_rows)"))
        .filter(f"total >= {min_rows:d}")
    )
    with_cube_total = skew_safe_join(with_cube, dense_cubes, ["cube"], "left").drop(
        "cube"
    )
    targets = positions.selectExpr("point", "n_rows AS value")
    neighbour_counts = proximity.sum_within_radius(
        with_cube_total.filter("total IS NULL").drop("total"),
        targets,
        radius_km,
        min_rows,
    )
    return union_by_name(
        [with_cube_total.filter("total IS NOT NULL"), neighbour_counts]
    ).selectExpr(*positions.columns, f"total >= {min_rows:d} AS is_core")
