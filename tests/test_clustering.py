"""Tests for k-means and the jobs built on it, using NumPy on the full dataset as the reference."""

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.brute_force import (
    best_inertia,
    haversine_distances_km,
    run_lloyd_iterations,
    filter_valid_coordinates,
    filter_brazilian_stations,
    nearest_centres,
    number,
    present,
)
from tests.support import assert_same_rows, create_df, rows, read_table_rows
from voltscout.operators import clusters, kmeans, regions
from voltscout.plans import clustering, network
from voltscout.sources.outputs import Output

FEATURES_SCHEMA = (
    "country_code string, latitude double, longitude double, power_kw double"
)


@pytest.fixture(scope="module")
def countries(rough_dir):
    points_by_country = defaultdict(list)
    for row in read_table_rows(rough_dir, "charging_stations"):
        values = [number(row[name]) for name in clusters.FEATURES]
        if present(row["country_code"]) and None not in values:
            points_by_country[row["country_code"]].append(values)
    return {country: np.array(points) for country, points in points_by_country.items()}


def compute_feature_scales(points):
    return np.where(np.ptp(points, axis=0) > 0, points.std(axis=0), 1)


def validate_and_get_inertia(model, points, k):
    """Validate a model's cluster IDs, sizes, inertias and convergence, and return its total inertia."""
    model = sorted(model, key=lambda row: row.cluster)
    centroids = [
        tuple(row[name] for name in clusters.CENTROID_COLUMNS) for row in model
    ]
    assert [row.cluster for row in model] == list(
        range(min(k, len(np.unique(points, axis=0))))
    )
    assert centroids == sorted(centroids)
    points, centroids = points / compute_feature_scales(
        points
    ), centroids / compute_feature_scales(points)
    labels, costs = nearest_centres(points, centroids)
    for row in model:
        in_cluster = labels == row.cluster
        assert (row.stations, row.inertia) == (
            in_cluster.sum(),
            pytest.approx(costs[in_cluster].sum()),
        )
        assert (
            np.linalg.norm(points[in_cluster].mean(axis=0) - centroids[row.cluster])
            <= 0.0101
        )
    return costs.sum()


def test_station_clustering_is_accurate_and_reproducible_and_writes_outputs(
    spark, rough_dir, countries, tmp_path
):
    points = countries["BR"]
    model = clustering.station_clustering(spark, rough_dir, str(tmp_path)).collect()
    assert validate_and_get_inertia(model, points, 10) <= 1.1 * best_inertia(
        points / compute_feature_scales(points), 10
    )
    assert_same_rows(
        clustering.cluster_centers(spark, rough_dir), [row[:4] for row in model]
    )

    output = Output.at(spark, tmp_path)
    cluster_sizes_df = (
        output.versions("clustered_stations").read().groupBy("cluster").count()
    )
    assert_same_rows(cluster_sizes_df, [(row.cluster, row.stations) for row in model])
    map_points_df = output.versions("map_points").read()
    assert_same_rows(
        map_points_df.groupBy("kind").count(),
        [("station", len(points)), ("centre", 10)],
    )
    expected = [
        (f"POINT ({row.longitude_centro:.6f} {row.latitude_centro:.6f})",)
        for row in model
    ]
    assert_same_rows(map_points_df.where("kind = 'centre'").select("wkt"), expected)


def test_country_clustering_fits_one_model_per_country(spark, rough_dir, countries):
    models = defaultdict(list)
    for row in clustering.country_clustering(spark, rough_dir).collect():
        models[row.country_code].append(row)
    assert set(models) == set(countries)
    inertias = np.array(
        [
            validate_and_get_inertia(models[country], points, 10)
            for country, points in countries.items()
        ]
    )
    reference_inertias = np.array(
        [
            best_inertia(points / compute_feature_scales(points), 10)
            for points in countries.values()
        ]
    )
    assert inertias.sum() <= 1.1 * reference_inertias.sum()
    assert (inertias <= 1.5 * reference_inertias + 1e-9).all()


def test_elbow_curve_decreases_and_is_close_to_reference(spark, rough_dir, countries):
    curve = dict(rows(clustering.kmeans_elbow(spark, rough_dir)))
    points = countries["BR"]
    assert sorted(curve, key=curve.get, reverse=True) == list(range(1, 15))
    assert curve[1] == pytest.approx(3 * len(points))
    assert all(
        curve[k] <= 1.1 * best_inertia(points / compute_feature_scales(points), k)
        for k in (2, 5, 14)
    )


def test_cluster_count_is_capped_at_distinct_points_with_zero_inertia(spark):
    data = [("BR", 0.1, -50.0, 7.4)] * 500 + [
        ("BR", 0.1000001, -50.0, 7.4),
        ("BR", 1e6, -50.0, 7.4),
    ] * 3
    models_df = clusters.fit(create_df(spark, FEATURES_SCHEMA, data), [1, 2, 3, 5])
    assert_same_rows(models_df.groupBy("k").count(), [(1, 1), (2, 2), (3, 3), (5, 3)])
    curve = dict(rows(clusters.compute_elbow_curve(models_df).drop("country_code")))
    assert (curve[1], curve[3], curve[5]) == (pytest.approx(len(data)), 0, 0)


def test_fit_separates_tight_clusters(spark):
    rng = np.random.default_rng(1)
    blobs = np.vstack(
        [
            rng.normal(centre, 0.001, (50, 2))
            for centre in [(0.1, 0.1), (0.1, 0.4), (0.4, 0.1)]
        ]
    )
    points_df = create_df(
        spark,
        "group string, a double, b double",
        [("g", *point) for point in blobs.tolist()],
    )
    assert [row.n for row in kmeans.fit(points_df, [3]).collect()] == [50, 50, 50]


def test_fit_is_independent_of_partitioning_and_broadcast(spark, monkeypatch):
    data = [
        ("g", *point)
        for point in np.random.default_rng(3).normal(size=(60, 2)).tolist()
    ]
    points_df = create_df(spark, "group string, a double, b double", data)
    expected = rows(
        kmeans.fit(points_df.coalesce(1), [3], starts=2).select("n", "inertia")
    )
    monkeypatch.setattr(kmeans, "_BROADCAST_CENTRES", 0)
    assert_same_rows(
        kmeans.fit(points_df.repartition(5), [3], starts=2).select("n", "inertia"),
        expected,
    )


def test_fit_is_robust_to_extreme_outliers(spark, large_dir):
    raw_rows = pq.read_table(f"{large_dir}/charging_stations.parquet")[
        :30_000
    ].to_pylist()
    parsed = [
        [number(row[name]) for name in clusters.FEATURES]
        for row in raw_rows
        if row["country_code"] == "BR"
    ]
    # Synthetic outliers that simulate scaling errors.
    outliers = [
        [-235505200.0, -46.6, 22.0],
        [-23.5, -466333090.0, 22.0],
        [-23.5, -46.6, 99999999999.0],
    ]
    points = np.array([values for values in parsed if None not in values] + outliers)
    models = clusters.fit(
        create_df(
            spark, FEATURES_SCHEMA, [("BR", *point) for point in points.tolist()]
        ),
        [10, 14],
    ).collect()
    for k in (10, 14):
        inertia = sum(row.inertia for row in models if row.k == k)
        assert inertia <= 1.1 * best_inertia(points / compute_feature_scales(points), k)


def test_find_knee_returns_true_cluster_count(spark):
    rng = np.random.default_rng(2)
    blobs = np.vstack(
        [
            rng.normal(centre, 0.2, (80, 3))
            for centre in [(0, 0, 0), (9, 9, 0), (9, 0, 9), (0, 9, 9)]
        ]
    )
    models_df = clusters.fit(
        create_df(spark, FEATURES_SCHEMA, [("BR", *point) for point in blobs.tolist()]),
        range(1, 11),
    )
    assert rows(clusters.find_knee(clusters.compute_elbow_curve(models_df))) == [
        ("BR", 4)
    ]


def test_cluster_count_choice_returns_one_complete_model(spark, rough_dir, countries):
    model = clustering.cluster_count_choice(spark, rough_dir).collect()
    [k] = {row.k for row in model}
    assert 1 < k < 14
    validate_and_get_inertia(model, countries["BR"], k)


def test_standardize_uses_population_stddev_and_maps_constants_to_zero(spark):
    features_df = create_df(
        spark, FEATURES_SCHEMA, [("BR", float(lat), 0.1, 7.4) for lat in (1, 2, 3)]
    )
    expected = [(z, 0.0, 0.0) for z in (-(1.5**0.5), 0.0, 1.5**0.5)]
    assert_same_rows(
        clusters.standardize(features_df).select(*clusters.Z_SCORE_COLUMNS), expected
    )


def test_kmeans_refine_runs_exactly_twenty_iterations(spark, rough_dir, countries):
    scale = compute_feature_scales(countries["BR"])
    centroids = run_lloyd_iterations(
        countries["BR"] / scale, np.array(clusters.DEFAULT_CENTROIDS) / scale, 20
    )
    labels, costs = nearest_centres(countries["BR"] / scale, centroids)
    expected = [
        (i, *centroid, int((labels == i).sum()), float(costs[labels == i].sum()))
        for i, centroid in enumerate((centroids * scale).tolist())
    ]
    assert_same_rows(clustering.kmeans_refine(spark, rough_dir), expected)


def test_refine_breaks_ties_by_lowest_index_and_keeps_empty_cluster_centroids(spark):
    refined_df = clusters.refine_centroids(
        create_df(spark, FEATURES_SCHEMA, [("BR", 0.0, 0.0, 5.0)] * 2),
        [(1, 0, 5), (-1, 0, 5)],
    )
    assert_same_rows(
        refined_df, [(0, 0.0, 0.0, 5.0, 2, 0.0), (1, -1.0, 0.0, 5.0, 0, 0.0)]
    )


def test_priority_regions_match_nearest_centroid_assignment(spark, rough_dir):
    actual = sorted(rows(clustering.priority_regions(spark, rough_dir)))
    centroids = np.array([row[1:3] for row in actual])
    sales_by_town = dict(
        rows(
            network.town_supply_demand(spark, rough_dir).select("town_id", "units_sold")
        )
    )
    brazilian_stations = filter_brazilian_stations(
        read_table_rows(rough_dir, "charging_stations")
    )
    station_counts = Counter(
        haversine_distances_km(row["at"], centroids).argmin()
        for row in brazilian_stations
    )
    sales_by_region = defaultdict(list)
    for town in filter_valid_coordinates(read_table_rows(rough_dir, "towns")):
        sales_by_region[haversine_distances_km(town["at"], centroids).argmin()].append(
            sales_by_town[town["town_id"]]
        )
    sales_per_station = {
        i: sum(sales_by_region[i]) / max(station_counts[i], 1) for i in range(10)
    }
    ranked_regions = sorted(sales_per_station, key=lambda i: -sales_per_station[i])
    expected = [
        (
            *actual[i][:4],
            len(sales_by_region[i]),
            station_counts[i],
            sum(sales_by_region[i], 0.0),
            sales_per_station[i],
            ranked_regions.index(i) + 1,
        )
        for i in sales_per_station
    ]
    assert_same_rows(actual, expected)


def test_archetypes_are_assigned_from_station_settings(spark):
    coords = [(-23.5, -46.6), (-22.5, -47.0), (-21.0, -45.0), (-19.0, -40.0)]
    station_rows = [
        ("BR", lat + i / 1000, lon, 22.0) for lat, lon in coords for i in range(9)
    ]
    features_df = create_df(spark, FEATURES_SCHEMA, station_rows)
    town_rows = [
        (1, -23.5, -46.6, 9_000_000),
        (2, -21.0, -45.0, None),
        (3, -23.499, -46.6, 500),
    ]
    towns_df = create_df(
        spark,
        "town_id bigint, latitude double, longitude double, population bigint",
        town_rows,
    )
    sales_df = create_df(
        spark, "town_id bigint, total double", [(1, 70.0), (1, 30.0), (None, 5.0)]
    )
    towns_df = towns_df.selectExpr("*", "'Acre' AS state_name")
    archetypes_df = regions.assign_archetypes(
        clusters.fit(features_df, [4]), features_df, towns_df, sales_df
    )
    expected = [
        (0, "metropolitan", 100.0),
        (1, "highway", 0.0),
        (2, "emerging", 0.0),
        (3, "misplaced", 0.0),
    ]
    actual_df = archetypes_df.select("cluster", "archetype", "units_sold", "strategy")
    assert_same_rows(
        actual_df, [(*row, regions.STRATEGIES[row[1]]) for row in expected]
    )


def test_station_setting_changes_at_town_radius_boundary(spark):
    features_df = create_df(
        spark,
        FEATURES_SCHEMA,
        [("BR", -20 + km / 111.195, -45.0, 22.0) for km in (9.9, 10.1)],
    )
    towns_df = create_df(
        spark,
        "town_id bigint, latitude double, longitude double, population bigint",
        [(1, -20.0, -45.0, 9)],
    )
    towns_df = towns_df.selectExpr("*", "'Acre' AS state_name")
    sales_df = create_df(spark, "town_id bigint, total double", [])
    archetypes_df = regions.assign_archetypes(
        clusters.fit(features_df, [1], starts=1), features_df, towns_df, sales_df
    )
    assert rows(archetypes_df.select("emerging_share", "highway_share")) == [
        (50.0, 50.0)
    ]


@pytest.mark.parametrize(("gathered", "n_blocks"), [(500_000, 5), (1000, 20)])
def test_to_blocks_combines_group_points_across_batches(
    monkeypatch, gathered, n_blocks
):
    monkeypatch.setattr(kmeans, "_GATHERED_POINTS", gathered)
    points = pd.DataFrame({"group": list("abcde") * 800, "x": np.arange(4000.0)})
    blocks = pd.concat(
        kmeans._to_blocks(points[start : start + 100] for start in range(0, 4000, 100))
    )
    assert len(blocks) == n_blocks
    unpacked = [
        (group, x)
        for group, _, block in blocks.to_numpy()
        for x in np.frombuffer(block).tolist()
    ]
    assert_same_rows(unpacked, points.to_numpy().tolist())


def test_per_station_search_is_limited_to_setting_boundaries(spark, monkeypatch):
    rng = np.random.default_rng(5)
    town_coords = np.array([(-3.0, -45.0), (-3.0, -44.7)])
    station_coords = np.vstack(
        [
            rng.normal(town_coords[0], 0.03, (9000, 2)),
            rng.normal(town_coords[1], 0.1, (1000, 2)),
        ]
    )
    labelled_df = create_df(
        spark,
        "cluster int, latitude double, longitude double",
        [(0, *coord) for coord in station_coords.tolist()],
    )
    town_rows = [
        (1, "Acre", *town_coords[0].tolist(), 900_000),
        (2, "Acre", *town_coords[1].tolist(), 900),
    ]
    towns_df = create_df(
        spark,
        "town_id int, state_name string, latitude double, longitude double, population int",
        town_rows,
    )
    original_search = regions.with_nearest_town
    query_dfs = []
    monkeypatch.setattr(
        regions,
        "with_nearest_town",
        lambda *args: query_dfs.append(args[0]) or original_search(*args),
    )
    actual_df = (
        regions._count_stations_by_setting(labelled_df, towns_df)
        .groupBy("setting")
        .sum("count")
    )
    km_to_city, km_to_town = (
        haversine_distances_km(coord, station_coords) for coord in town_coords
    )
    expected = np.select(
        [km_to_city <= 25, km_to_town <= 10], ["metropolitan", "emerging"], "highway"
    )
    assert_same_rows(actual_df, Counter(expected.tolist()).items())
    assert sum(query_df.count() for query_df in query_dfs) < len(station_coords) / 4
