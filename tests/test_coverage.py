"""Tests for the spatial jobs and their proximity searches, using brute-force pairwise references."""

import math
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from tests.brute_force import (
    cluster_by_distance,
    haversine_distances_km,
    filter_valid_coordinates,
    filter_brazilian_stations,
    number,
)
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    create_df,
    create_raw_stations_df,
    rows,
    read_table_rows,
)
from voltscout.functions.geo import to_cartesian
from voltscout.operators import coverage, linking, proximity, repairs, siting
from voltscout.plans import cleaning
from voltscout.plans import coverage as jobs
from voltscout.plans.views_sql import VIEWS

TOWNS_SCHEMA = "town_id bigint, state_name string, latitude double, longitude double, population bigint"
TINY_SIZES = proximity.SearchSizes(
    page_rows=7, task_pages=5, task_queries=40, broadcast_rows=30
)


def points(spark, coords):
    df = create_df(
        spark,
        "value bigint, latitude double, longitude double",
        [(i, *coord) for i, coord in enumerate(coords)],
    )
    return df.selectExpr("value", f"{to_cartesian()} AS point")


def generate_clustered_points(seed, size):
    """Generate point clusters from metre to country scale, including at a pole and across the antimeridian."""
    rng = np.random.default_rng(seed)
    cluster_specs = [
        (-23, -46, 1e-4),
        (-23.01, -46, 0.01),
        (-23.5, -46, 0.05),
        (-15, -50, 5),
        (89.9, 0, 0.3),
        (10, 180, 0.2),
    ]
    coords = np.vstack(
        [
            rng.normal((lat, lon), stddev, (size, 2))
            for lat, lon, stddev in cluster_specs
        ]
    )
    return np.column_stack(
        [coords[:, 0].clip(-90, 90), (coords[:, 1] + 180) % 360 - 180]
    )


@pytest.mark.parametrize("max_km", [math.inf, 3.0])
def test_find_nearest_is_exact_with_multi_level_index(spark, max_km):
    queries = np.vstack([generate_clustered_points(1, 30), [(23, 134)]])
    targets = generate_clustered_points(2, 150)
    queries_df = points(spark, queries).withColumnRenamed("value", "asker")
    actual_df = proximity.find_nearest(
        queries_df, points(spark, targets), max_km, sizes=TINY_SIZES
    )
    distances = [haversine_distances_km(query, targets) for query in queries]
    expected = [
        (i, int(km.round(9).argmin()), float(km.min()))
        for i, km in enumerate(distances)
        if km.min() <= max_km
    ]
    assert_same_rows(actual_df.drop("point"), expected)


@pytest.mark.parametrize("enough", [math.inf, 3000])
def test_sum_within_radius_is_exact_up_to_threshold(spark, enough):
    queries = generate_clustered_points(3, 30)
    targets = generate_clustered_points(4, 150)
    sums_df = proximity.sum_within_radius(
        points(spark, queries), points(spark, targets), 5.0, enough, TINY_SIZES
    )
    actual = dict(rows(sums_df.drop("point")))
    expected = [
        min(np.flatnonzero(haversine_distances_km(query, targets) <= 5).sum(), enough)
        for query in queries
    ]
    assert [min(actual.get(i, 0), enough) for i in range(len(queries))] == expected


@pytest.mark.parametrize("max_km", [0.3, 40.0])
def test_components_are_exact_when_summaries_are_inconclusive(spark, max_km):
    coords = generate_clustered_points(5, 150)
    components = defaultdict(list)
    for row in linking.with_component(
        points(spark, coords), max_km, TINY_SIZES
    ).collect():
        components[row.component].append(row.value)
    expected = cluster_by_distance(
        [{"n": i, "at": coord} for i, coord in enumerate(coords)], max_km
    )
    assert sorted(map(sorted, components.values())) == sorted(
        sorted(row["n"] for row in component) for component in expected
    )


def test_nearest_town_ties_are_broken_by_lowest_id(spark, aliases):
    towns_df = create_df(
        spark,
        TOWNS_SCHEMA,
        [
            (9, "W", -10.0, -50.1, 1),
            (4, "E", -10.0, -49.9, None),
            (5, "E2", -10.0, -49.9, 1),
        ],
    )
    station = {"latitude": -10, "longitude": -50}
    raw_df = create_raw_stations_df(
        spark, station, station, {"id": 3, "latitude": -11, "longitude": -50}
    )
    actual_df = coverage.impute_states(raw_df, aliases, towns_df).select(
        "id", "town_id", "state"
    )
    assert_same_rows(actual_df, [(None, 4, "E"), (None, 4, "E"), (3, None, None)])


def test_town_is_charging_desert_when_stations_table_is_empty(spark):
    towns_df = create_df(
        spark, TOWNS_SCHEMA, [(1, "Acre", -9.0, -70.0, None), (2, "Acre", 0.0, 0.0, 5)]
    )
    assert rows(
        coverage.find_charging_deserts(towns_df, create_raw_stations_df(spark))
    ) == [(1, "Acre", None, None, None, True)]


def test_coordinate_errors_are_corrected_when_result_is_near_a_town(spark):
    towns_df = create_df(spark, TOWNS_SCHEMA, [(1, "Parana", -25.0, -50.0, 9)])
    raw_coords = [
        (-25, -50),
        (-50, -25),
        (-50, -25),
        (25, -50),
        (25, 50),
        (10, 130),
        (0, 0),
    ]
    raw_df = create_raw_stations_df(
        spark, *({"latitude": lat, "longitude": lon} for lat, lon in raw_coords)
    )
    corrected = [
        (error_type, -25.0, -50.0, 1)
        for error_type in ("swapped", "swapped", "latitude_sign", "both_signs")
    ]
    actual_df = repairs.find_misplaced_stations(raw_df, towns_df).drop(
        "id", "latitude", "longitude"
    )
    assert_same_rows(actual_df, [*corrected, (None, None, None, None)])


@pytest.fixture(scope="module")
def stations(rough_dir):
    brazilian_stations = filter_brazilian_stations(
        read_table_rows(rough_dir, "charging_stations")
    )
    return [
        row | {"fast": (row["is_fast_dc"] or "").lower() in ("true", "1", "yes")}
        for row in brazilian_stations
    ]


def test_station_sites_match_reference(spark, rough_dir, stations):
    expected = []
    for site in cluster_by_distance(stations, 0.025):
        ids = {row["id"] for row in site} - {None}
        powers = {number(row["power_kw"]) for row in site} - {None}
        min_coord = min(row["at"] for row in site)
        expected.append(
            (
                *min_coord,
                len(site),
                len(ids),
                max(powers, default=None),
                any(row["fast"] for row in site),
            )
        )
    assert_same_rows(jobs.station_sites(spark, rough_dir), expected)


def test_charging_corridors_match_reference(spark, rough_dir, stations):
    state_lookup = dict(
        rows(cleaning.normalize_states(spark, rough_dir).select("raw_state", "state"))
    )
    expected = []
    for corridor in cluster_by_distance([row for row in stations if row["fast"]], 50):
        lats, lons = zip(*(row["at"] for row in corridor))
        states = {state_lookup[row["state_province"]] for row in corridor} - {
            "Nao informado"
        }
        expected.append(
            (
                *min(zip(lats, lons)),
                max(lats),
                min(lons),
                max(lons),
                len(corridor),
                len(states),
            )
        )
    assert_same_rows(jobs.charging_corridors(spark, rough_dir), expected)


def reference_state_ranking(station_rows):
    by_state = (
        pd.DataFrame(station_rows).query("state != 'Nao informado'").groupby("state")
    )
    id_counts = by_state.has_id.sum()
    mean_power = by_state.kw.mean()
    fast_share = by_state.fast.mean()
    scores = (
        55 * id_counts / id_counts.max()
        + 25 * fast_share
        + 20 * mean_power / mean_power.max()
    )
    ranked_states = sorted(
        scores.index, key=lambda state: (-round(scores[state], 9), state)
    )
    return {
        state: (rank, int(id_counts[state]), float(scores[state]))
        for rank, state in enumerate(ranked_states, 1)
    }


def test_repaired_state_ranking_matches_reference(spark, rough_dir):
    columns = "state, matched_by, latitude, longitude, id IS NOT NULL AS has_id, coalesce(kw, 0) AS kw, fast"
    station_rows = (
        connect_duckdb(rough_dir)
        .sql(f"{VIEWS} SELECT {columns} FROM brazil")
        .to_arrow_table()
        .to_pylist()
    )
    towns = sorted(
        filter_valid_coordinates(read_table_rows(rough_dir, "towns")),
        key=lambda town: town["town_id"],
    )
    geolocated_rows = filter_valid_coordinates(station_rows)
    town_coords = np.array([town["at"] for town in towns])
    for row in geolocated_rows:
        km = haversine_distances_km(row["at"], town_coords)
        if row["matched_by"] != "alias" and km.min() <= 50:
            row["state"] = towns[km.argmin()]["state_name"]
    repaired_rows = [
        row for row in station_rows if not filter_valid_coordinates([row])
    ] + [
        min(
            site,
            key=lambda row: (-row["has_id"], -row["kw"], -row["fast"], row["state"]),
        )
        for site in cluster_by_distance(geolocated_rows, 0.025)
    ]
    before = reference_state_ranking(station_rows)
    after = reference_state_ranking(repaired_rows)
    unranked = (None, None, None)
    expected = [
        (state, *before.get(state, unranked), *after.get(state, unranked))
        for state in before | after
    ]
    assert_same_rows(jobs.repaired_state_ranking(spark, rough_dir), expected)


def test_density_clusters_match_reference_dbscan(spark, rough_dir, stations):
    coords = np.array([row["at"] for row in stations])
    is_core = [
        (haversine_distances_km(coord, coords) <= 2).sum() >= 20 for coord in coords
    ]
    clusters = [
        [row["at"] for row in cluster]
        for cluster in cluster_by_distance(
            [row for row, core in zip(stations, is_core) if core], 2
        )
    ]
    core_points = sorted(
        (coord, cluster_id)
        for cluster_id, members in enumerate(clusters)
        for coord in members
    )
    core_coords = np.array([coord for coord, _ in core_points])
    border_points = defaultdict(list)
    for coord in coords[~np.array(is_core)]:
        km = haversine_distances_km(coord, core_coords)
        if km.min() <= 2:
            border_points[core_points[km.argmin()][1]].append(coord)
    expected = [
        (
            *min(core),
            len(core),
            len(core) + len(border_points[cluster_id]),
            *np.mean(core + border_points[cluster_id], axis=0).tolist(),
        )
        for cluster_id, core in enumerate(clusters)
    ]
    assert_same_rows(jobs.metro_density_clusters(spark, rough_dir), expected)


def reference_greedy_selection(deserts, max_sites=10):
    deserts = sorted(deserts, key=lambda town: town["town_id"])
    coords = np.array([town["at"] for town in deserts])
    coverage_matrix = np.array(
        [haversine_distances_km(coord, coords) <= 50 for coord in coords]
    )
    populations = np.array([max(town["population"] or 0, 0) for town in deserts])
    selected = []
    while len(selected) < max_sites and (gains := coverage_matrix @ populations).any():
        best_idx = gains.argmax()
        town = deserts[best_idx]
        selected.append(
            (
                len(selected) + 1,
                town["town_id"],
                town["state_name"],
                int(coverage_matrix[best_idx].sum()),
                int(gains[best_idx]),
            )
        )
        coverage_matrix = coverage_matrix & ~coverage_matrix[best_idx]
    return selected


def test_new_station_siting_matches_greedy_reference(spark, rough_dir, stations):
    station_coords = np.array([row["at"] for row in stations])
    deserts = [
        town
        for town in filter_valid_coordinates(read_table_rows(rough_dir, "towns"))
        if haversine_distances_km(town["at"], station_coords).min() > 50
    ]
    assert_same_rows(
        jobs.new_station_siting(spark, rough_dir), reference_greedy_selection(deserts)
    )


def test_siting_is_exact_with_small_shortlist_and_stops_at_zero_gain(spark):
    rng = np.random.default_rng(6)
    populations = [None, -5, 0, 100, 100, 300]
    data = [
        (i, "Acre", *rng.uniform(-9, -7.8, 2).round(1).tolist(), populations[i % 6])
        for i in range(150)
    ]
    towns_df = create_df(spark, TOWNS_SCHEMA, data)
    expected = reference_greedy_selection(
        filter_valid_coordinates([row.asDict() for row in towns_df.collect()]), 20
    )
    assert 3 < len(expected) < 20
    assert_same_rows(
        siting.select_new_station_sites(
            towns_df, create_raw_stations_df(spark), picks=20, shortlist=3
        ),
        expected,
    )
