"""Distances between towns and stations, for charging coverage and nearest-town lookups."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from voltscout.functions.geo import has_valid_coordinates
from voltscout.functions.numeric import percent_of
from voltscout.functions.sql import literal, literals, named_columns
from voltscout.operators import proximity
from voltscout.operators.cleaning import IS_FAST, filter_located_stations
from voltscout.operators.groups import skew_safe_join, outer_join_aggregates
from voltscout.operators.proximity import POINT, POSITION_COLUMNS, aggregate_by_position
from voltscout.operators.states import IS_KNOWN_STATE, resolve_states
from voltscout.workspace import checkpoint

DESERT_KM = 50.0


def compute_town_distances(
    towns: DataFrame, raw_df: DataFrame, max_km: float = math.inf, **predicates: str
) -> DataFrame:
    """Compute each town's distance to the nearest station matching each predicate, or null beyond ``max_km``.

    ``predicates`` maps distance column names to SQL filters on raw stations. Towns without valid coordinates are dropped.
    """
    stations_df = aggregate_by_position(
        filter_located_stations(raw_df),
        **{name: f"bool_or({expr})" for name, expr in predicates.items()},
    )
    targets_df = stations_df.unpivot("point", list(predicates), "kind", "value").filter(
        "value"
    )
    valid_towns_df = towns.filter(has_valid_coordinates()).selectExpr(
        "town_id", "state_name AS state", "population", *POSITION_COLUMNS
    )
    queries_df = valid_towns_df.selectExpr(
        "town_id", POINT, f"explode(array({literals(predicates)})) AS kind"
    )
    distances_df = proximity.find_nearest(
        queries_df, targets_df, max_km, ["kind"]
    ).selectExpr(
        "town_id",
        *(
            f"IF(kind = {literal(name)}, distance_km, NULL) AS {name}"
            for name in predicates
        ),
    )
    return outer_join_aggregates([valid_towns_df, distances_df], ["town_id"])


def find_charging_deserts(
    towns: DataFrame, raw_df: DataFrame, desert_km: float = DESERT_KM
) -> DataFrame:
    """Compute each geolocated town's uncapped distance to the nearest station and fast charger, and flag deserts."""
    return compute_town_distances(
        towns, raw_df, nearest_km="true", nearest_fast_km=IS_FAST
    ).selectExpr(
        "* EXCEPT (latitude, longitude)",
        f"coalesce(nearest_km > {literal(desert_km)}, true) AS is_desert",
    )


def compute_population_coverage(
    towns: DataFrame, raw_df: DataFrame, radii_km: Sequence[float]
) -> DataFrame:
    """Compute the percentage of each state's population whose town has a station, or a fast one, within each radius."""
    distances_df = compute_town_distances(
        towns, raw_df, max(radii_km), nearest_km="true", nearest_fast_km=IS_FAST
    )
    share_exprs = {
        name: percent_of(
            f"sum(IF({distance_column} <= radius_km, people, 0))", "sum(people)"
        )
        for name, distance_column in [
            ("share_near_station", "nearest_km"),
            ("share_near_fast", "nearest_fast_km"),
        ]
    }
    radius_expr = f"explode(array_distinct(array({literals(map(float, radii_km))})))"
    return (
        distances_df.selectExpr(
            "*", "greatest(population, 0) AS people", f"{radius_expr} AS radius_km"
        )
        .groupBy("state", "radius_km")
        .agg(*named_columns(population="sum(people)", **share_exprs))
    )


def with_nearest_town(rows: DataFrame, towns: DataFrame, max_km: float) -> DataFrame:
    """Add the nearest ``town`` (a struct) and its ``distance_km``; both are null beyond ``max_km``."""
    targets_df = aggregate_by_position(
        towns.filter(has_valid_coordinates()),
        value="min((town_id, state_name, population))",
    )
    queries_df = (
        rows.filter(has_valid_coordinates())
        .select(*POSITION_COLUMNS)
        .distinct()
        .selectExpr("*", POINT)
    )
    nearest_df = proximity.find_nearest(queries_df, targets_df, max_km).selectExpr(
        *POSITION_COLUMNS, "value AS town", "distance_km"
    )
    return skew_safe_join(rows, nearest_df, POSITION_COLUMNS, "left")


def impute_states(
    raw_df: DataFrame, aliases_df: DataFrame, towns: DataFrame, max_km: float = 50.0
) -> DataFrame:
    """Impute the unknown states of geolocated stations from the nearest town within ``max_km``."""
    unknown_state_df = resolve_states(raw_df, aliases_df).filter(
        f"NOT {IS_KNOWN_STATE}"
    )
    stations_df = checkpoint(
        filter_located_stations(unknown_state_df).select("id", *POSITION_COLUMNS)
    )
    return with_nearest_town(stations_df, towns, max_km).selectExpr(
        "id",
        *POSITION_COLUMNS,
        "town.town_id",
        "town.state_name AS state",
        "distance_km",
    )
