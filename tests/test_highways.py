"""Tests for charging gaps along roads, using hand-computed cases and a brute-force charger-segment reference."""

import math

import numpy as np
import pytest

from tests.brute_force import filter_valid_coordinates, filter_brazilian_stations
from tests.support import (
    assert_same_rows,
    create_df,
    physical_plan,
    create_raw_stations_df,
    rows,
    read_table_rows,
)
from voltscout.operators import highways
from voltscout.operators.groups import skew_safe_join
from voltscout.plans import coverage

ROADS_SCHEMA = "road_id bigint, road_name string, path array<struct<latitude: double, longitude: double>>"
KM_PER_DEGREE = math.radians(6371)


def unit_vectors(coords):
    lat, lon = np.radians(coords).T
    return np.column_stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )


def reference_charger_gaps(vertices, chargers):
    length_km = 0.0
    min_distances = np.full(len(chargers), np.inf)
    offsets_km = np.zeros(len(chargers))
    for start, end in zip(vertices, vertices[1:]):
        normal = np.cross(start, end)
        angle = math.atan2(np.linalg.norm(normal), start @ end)
        tangent = np.cross(normal, start)
        tangent /= np.linalg.norm(tangent) or 1
        along_track = np.clip(
            np.arctan2(chargers @ tangent, chargers @ start), 0, angle
        )
        projections = np.outer(np.cos(along_track), start) + np.outer(
            np.sin(along_track), tangent
        )
        distances = (
            2 * 6371 * np.arcsin(np.linalg.norm(chargers - projections, axis=1) / 2)
        )
        is_closer = distances < min_distances - 1e-9
        min_distances[is_closer], offsets_km[is_closer] = (
            distances[is_closer],
            length_km + 6371 * along_track[is_closer],
        )
        length_km += 6371 * angle
    return (
        length_km,
        int((min_distances <= 2).sum()),
        np.diff([0, *sorted(offsets_km[min_distances <= 2]), length_km]).max(),
    )


def test_charging_gaps_match_hand_computed_values(spark):
    round_trip_path = [
        (0.0, 10.0),
        None,
        (0.0, 0.0),
        (0.0, 11.0),
        (0.0, 11.0),
        (None, 5.0),
        (95.0, 5.0),
        (0.0, 10.0),
    ]
    roads = [
        (1, "Return", round_trip_path),
        (2, None, [(0.0, 179.5), (0.0, -179.5)]),
        (3, "Lonely", [(5.0, 10.0), (6.0, 10.0)]),
        (4, "Dot", [(0.0, 10.25)] * 2),
        *[(5, "No line", path) for path in (None, [], [(0.0, 10.25), (0.0, 0.0)])],
    ]
    charger_coords = [(1.9 / KM_PER_DEGREE, 10.25)] * 2 + [
        (2.1 / KM_PER_DEGREE, 10.75),
        (0, -179.9),
    ]
    fast_chargers = [
        {"latitude": lat, "longitude": lon, "is_fast_dc": "yes"}
        for lat, lon in charger_coords
    ]
    stations_df = create_raw_stations_df(
        spark, *fast_chargers, {"latitude": 5.5, "longitude": 10, "is_fast_dc": "no"}
    )
    assert_same_rows(
        highways.compute_charging_gaps(
            create_df(spark, ROADS_SCHEMA, roads), stations_df, 2.0
        ),
        [
            (1, "Return", 2 * KM_PER_DEGREE, 2, 1.75 * KM_PER_DEGREE),
            (2, None, KM_PER_DEGREE, 1, 0.6 * KM_PER_DEGREE),
            (3, "Lonely", KM_PER_DEGREE, 0, KM_PER_DEGREE),
            (4, "Dot", 0.0, 2, 0.0),
        ],
    )


def test_highway_charging_gaps_match_reference(spark, rough_dir):
    stations = filter_brazilian_stations(
        read_table_rows(rough_dir, "charging_stations")
    )
    chargers = unit_vectors(
        [
            row["at"]
            for row in stations
            if str(row["is_fast_dc"]).lower() in ("true", "1", "yes")
        ]
    )
    expected = {}
    for road in read_table_rows(rough_dir, "roads"):
        if (
            len(
                vertices := [
                    vertex["at"]
                    for vertex in filter_valid_coordinates(
                        list(filter(None, road["path"] or []))
                    )
                ]
            )
            > 1
        ):
            expected[road["road_id"]] = pytest.approx(
                reference_charger_gaps(unit_vectors(vertices), chargers), abs=1e-4
            )
    actual = {
        row[0]: row[2:]
        for row in rows(coverage.highway_charging_gaps(spark, rough_dir))
    }
    assert actual == expected and sum(n_rows for _, n_rows, _ in actual.values()) > 100


def test_tiling_dense_areas_does_not_change_gaps(spark, monkeypatch):
    monkeypatch.setattr(highways, "_TILE_ROADS", 2)
    monkeypatch.setattr(highways, "_TILE_CHARGERS", 16)
    rng = np.random.default_rng(4)
    paths = rng.normal((-23.5, -46.6), 0.01, (7, 4, 2))
    charger_coords = rng.normal((-23.5, -46.6), 0.02, (400, 2))
    roads_df = create_df(
        spark,
        ROADS_SCHEMA,
        [(i, None, list(map(tuple, path))) for i, path in enumerate(paths.tolist())],
    )
    fast_chargers = [
        {"latitude": lat, "longitude": lon, "is_fast_dc": "1"}
        for lat, lon in charger_coords.tolist()
    ]
    actual = {
        row[0]: row[2:]
        for row in rows(
            highways.compute_charging_gaps(
                roads_df, create_raw_stations_df(spark, *fast_chargers), 2.0
            )
        )
    }
    expected = (
        reference_charger_gaps(unit_vectors(path), unit_vectors(charger_coords))
        for path in paths
    )
    assert actual == {
        i: pytest.approx(gaps, abs=1e-6) for i, gaps in enumerate(expected)
    }


def test_exploded_table_exceeding_size_estimate_is_not_broadcast(spark):
    exploded_df = spark.range(10).selectExpr(
        "explode(sequence(id * 100, id * 100 + 99)) AS id"
    )
    joined_df = skew_safe_join(spark.range(2000), exploded_df, ["id"], max_rows=100)
    assert "Broadcast" not in physical_plan(joined_df) and joined_df.count() == 1000
