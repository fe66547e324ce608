"""Investment analysis of the fitted clusters: rank regions by priority and assign each a strategy."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from voltscout.functions.geo import (
    EARTH_RADIUS_KM,
    chord_distance,
    has_valid_coordinates,
    to_cartesian,
)
from voltscout.functions.numeric import percent_of
from voltscout.functions.sql import literal, literals, named_columns
from voltscout.operators import clusters
from voltscout.operators.cleaning import filter_located_stations
from voltscout.operators.clusters import CENTROID_COLUMNS, Centroid
from voltscout.operators.coverage import with_nearest_town
from voltscout.operators.demand import with_units_sold
from voltscout.operators.groups import (
    skew_safe_join,
    outer_join_aggregates,
    union_by_name,
    with_group_aggregates,
)
from voltscout.workspace import checkpoint

# A station's setting is metropolitan near a large city, emerging near any other town, and highway otherwise.
# It is misplaced if it is so far from every town that its coordinates must be wrong.
METRO_POPULATION = 300_000
METRO_KM = 25
TOWN_KM = 10
REMOTE_KM = 300

# Stations are classified per grid cell. The margin bounds the distance from a cell's centre to any point in it.
_CELL_DEGREES = 0.02
_CELL_COLUMNS = round(360 / _CELL_DEGREES) + 1
_CELL_MARGIN_KM = 0.71 * math.radians(_CELL_DEGREES) * EARTH_RADIUS_KM
# Maximum number of cell ids to broadcast to the executors.
_BROADCAST_CELLS = 1_000_000

STRATEGIES = {
    "metropolitan": "Add capacity at the busiest sites and sell workplace and overnight charging.",
    "highway": "Close the longest gaps with high-power chargers so that long trips need no detour.",
    "emerging": "Enter early with a few inexpensive chargers per town and follow sales as they grow.",
    "misplaced": "Correct the coordinates of these stations before drawing any conclusion from them.",
}


def rank_priority_regions(
    model: DataFrame, raw_df: DataFrame, towns: DataFrame, sales_df: DataFrame
) -> DataFrame:
    """Assign towns and stations to the nearest centroid on the globe, then rank the regions by sales per station."""
    centres = clusters.collect_centroids(model)
    station_counts_df = (
        _with_nearest_cluster(filter_located_stations(raw_df), centres)
        .groupBy("cluster")
        .agg(*named_columns(stations="count(*)"))
    )
    aggregate_dfs = [
        model.select("cluster", *CENTROID_COLUMNS),
        _aggregate_region_demand(towns, sales_df, centres),
        station_counts_df,
    ]
    units_per_station_sql = "units_sold / greatest(stations, 1)"
    return (
        outer_join_aggregates(aggregate_dfs, ["cluster"])
        .fillna(0, ["n_towns", "stations", "units_sold"])
        .selectExpr(
            "cluster",
            *CENTROID_COLUMNS,
            "n_towns",
            "stations",
            "units_sold",
            f"{units_per_station_sql} AS units_per_station",
        )
        .selectExpr(
            "*",
            "row_number() OVER (ORDER BY units_per_station DESC, cluster) AS priority",
        )
    )


def assign_archetypes(
    model: DataFrame, features: DataFrame, towns: DataFrame, sales_df: DataFrame
) -> DataFrame:
    """Compute each cluster's share of stations per setting, and assign it an ``archetype`` and a ``strategy``.

    The archetype is the setting that is most over-represented in the cluster compared with the whole
    country. A cluster in which most stations have bad coordinates is labelled ``misplaced`` instead.
    """
    centres = clusters.collect_centroids(model)
    count_exprs = {
        name: f"sum(IF(setting = '{name}', count, 0))" for name in STRATEGIES
    }
    counts_df = (
        _count_stations_by_setting(clusters.assign(features, centres), towns)
        .groupBy("cluster")
        .agg(*named_columns(n="sum(count)", **count_exprs))
    )
    # Ranking by over-representation is equivalent to ranking by the cluster's share of all stations in each setting.
    total_exprs = {f"all_{name}": f"sum({name})" for name in STRATEGIES}
    candidates_sql = ", ".join(
        f"struct(try_divide({name}, all_{name}) AS part, {name} AS stations, '{name}' AS name)"
        for name in STRATEGIES
        if name != "misplaced"
    )
    archetypes_df = with_group_aggregates(
        checkpoint(counts_df), **total_exprs
    ).selectExpr(
        "cluster",
        *(f"{percent_of(name, 'n')} AS {name}_share" for name in STRATEGIES),
        f"IF(misplaced > n / 2, 'misplaced', greatest({candidates_sql}).name) AS archetype",
    )
    cluster_sizes_df = model.select("cluster", *CENTROID_COLUMNS, "stations")
    strategies_sql = literals(text for pair in STRATEGIES.items() for text in pair)
    return (
        outer_join_aggregates(
            [
                cluster_sizes_df,
                _aggregate_region_demand(towns, sales_df, centres),
                archetypes_df,
            ],
            ["cluster"],
        )
        .fillna(0, ["n_towns", "units_sold"])
        .selectExpr("*", f"map({strategies_sql})[archetype] AS strategy")
    )


def _count_stations_by_setting(clustered_df: DataFrame, towns: DataFrame) -> DataFrame:
    """Return each cluster's station ``count`` per grid cell or position, with the corresponding ``setting``.

    A single lookup classifies all stations in a cell, unless the cell may span a boundary between two settings.
    Only stations in those boundary cells are looked up individually.
    """
    grid_row_sql, grid_column_sql = (
        f"floor(({coordinate}) / {literal(_CELL_DEGREES)})"
        for coordinate in ("latitude + 90", "longitude + 180")
    )
    stations_df = clustered_df.selectExpr(
        "*",
        f"IF({has_valid_coordinates()}, {grid_row_sql} * {_CELL_COLUMNS} + {grid_column_sql}, NULL) AS cell",
    )
    cell_centre_exprs = named_columns(
        latitude=f"least((cell DIV {_CELL_COLUMNS} + 0.5D) * {literal(_CELL_DEGREES)} - 90, 90D)",
        longitude=f"((cell % {_CELL_COLUMNS} + 0.5D) * {literal(_CELL_DEGREES)}) % 360 - 180",
    )
    cells_df = (
        stations_df.groupBy("cluster", "cell").count().select("*", *cell_centre_exprs)
    )
    cells_df = checkpoint(_with_setting(cells_df, towns, _CELL_MARGIN_KM))
    boundary_cells_df = cells_df.filter("setting IS NULL").select("cell").distinct()
    boundary_stations_df = skew_safe_join(
        stations_df, boundary_cells_df, ["cell"], "left_semi", _BROADCAST_CELLS
    )
    positions_df = _with_setting(
        boundary_stations_df.groupBy("cluster", "latitude", "longitude").count(),
        towns,
        0.0,
    )
    return union_by_name([cells_df.filter("setting IS NOT NULL"), positions_df]).select(
        "cluster", "count", "setting"
    )


def _with_setting(places: DataFrame, towns: DataFrame, margin_km: float) -> DataFrame:
    """Add the ``setting`` shared by all points within ``margin_km`` of each location, or null if they may differ."""

    def setting_sql(offset_km: float) -> str:
        return f"""CASE WHEN city_km <= {literal(METRO_KM - offset_km)} THEN 'metropolitan'
                        WHEN distance_km <= {literal(TOWN_KM - offset_km)} THEN 'emerging'
                        WHEN distance_km <= {literal(REMOTE_KM - offset_km)} THEN 'highway' ELSE 'misplaced' END"""

    places = checkpoint(places)
    cities_df = towns.filter(f"population >= {METRO_POPULATION}")
    nearest_city_df = with_nearest_town(places, cities_df, METRO_KM + margin_km)
    nearest_city_df = checkpoint(
        nearest_city_df.selectExpr(*places.columns, "distance_km AS city_km")
    )
    shared_setting_sql = f"IF({setting_sql(-margin_km)} = {setting_sql(margin_km)}, {setting_sql(0.0)}, NULL) AS setting"
    return with_nearest_town(nearest_city_df, towns, REMOTE_KM + margin_km).selectExpr(
        *places.columns, shared_setting_sql
    )


def _aggregate_region_demand(
    towns: DataFrame, sales_df: DataFrame, centres: Sequence[Centroid]
) -> DataFrame:
    clustered_towns_df = _with_nearest_cluster(
        with_units_sold(towns.filter(has_valid_coordinates()), sales_df), centres
    )
    return clustered_towns_df.groupBy("cluster").agg(
        *named_columns(n_towns="count(*)", units_sold="sum(units_sold)")
    )


def _with_nearest_cluster(places: DataFrame, centres: Sequence[Centroid]) -> DataFrame:
    """Add the ``cluster`` whose centroid is nearest on the globe, breaking ties by the lower cluster id."""
    if not centres:
        return places.selectExpr("*", "0 AS cluster").limit(0)
    distance_exprs = (
        chord_distance("point", to_cartesian(literal(latitude), literal(longitude)))
        for latitude, longitude, _ in centres
    )
    return (
        places.selectExpr("*", f"{to_cartesian()} AS point")
        .selectExpr("*", f"array({', '.join(distance_exprs)}) AS chords")
        .selectExpr(
            *places.columns,
            "int(array_position(chords, array_min(chords))) - 1 AS cluster",
        )
    )
