"""Geospatial expressions.

Distances are compared as chord lengths between 3D Cartesian points. Chord length is monotonic in great-circle
distance, needs no per-pair trigonometry, and has no discontinuity at the poles or the antimeridian.
"""

from __future__ import annotations

import math

from voltscout.functions.sql import literal

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")

_EARTH_RADIUS_SQL = literal(EARTH_RADIUS_KM)


def has_valid_coordinates(
    latitude: str = "latitude", longitude: str = "longitude"
) -> str:
    """Check that the coordinates are non-null, in range and not the (0, 0) placeholder."""
    return (
        f"coalesce(abs({latitude}) <= 90 AND abs({longitude}) <= 180 "
        f"AND ({latitude} <> 0 OR {longitude} <> 0), false)"
    )


def to_cartesian(latitude: str = "latitude", longitude: str = "longitude") -> str:
    """Convert coordinates to an Earth-centred struct of ``x``, ``y`` and ``z`` in kilometres."""
    axis_distance = f"{_EARTH_RADIUS_SQL} * cos(radians({latitude}))"
    return (
        f"named_struct('x', {axis_distance} * cos(radians({longitude})), "
        f"'y', {axis_distance} * sin(radians({longitude})), 'z', {_EARTH_RADIUS_SQL} * sin(radians({latitude})))"
    )


def chord_distance(point_a: str, point_b: str) -> str:
    """Compute the Euclidean distance between two Cartesian points."""
    return (
        "sqrt("
        + " + ".join(f"pow({point_a}.{axis} - {point_b}.{axis}, 2)" for axis in AXES)
        + ")"
    )


def arc_to_chord_km(distance_km: float) -> float:
    """Convert a great-circle distance to a chord length."""
    return (
        2
        * EARTH_RADIUS_KM
        * math.sin(min(distance_km / (2 * EARTH_RADIUS_KM), math.pi / 2))
    )


def chord_to_arc_km(chord_km: str) -> str:
    """Convert a chord length to a great-circle distance."""
    sin_half_angle = f"{chord_km} / (2 * {_EARTH_RADIUS_SQL})"
    return f"(2 * {_EARTH_RADIUS_SQL} * asin(IF({sin_half_angle} > 1, 1D, {sin_half_angle})))"


def z_order(point: str) -> str:
    """Compute a bigint Z-order (Morton) code, a sort key that approximately preserves spatial locality."""
    quantized_coords = (
        f"floor(({point}.{axis} / {_EARTH_RADIUS_SQL} + 1) / 2 * {2**21 - 1})"
        for axis in AXES
    )
    # Parsing binary digits as octal leaves two zero bits between them, for interleaving the other two axes.
    return " + ".join(
        f"bigint(conv(bin({coord}), 8, 10)) * {2**bit}"
        for bit, coord in enumerate(quantized_coords)
    )


def wkt_point(latitude: str = "latitude", longitude: str = "longitude") -> str:
    """Format a WKT point with six decimals, longitude first. Rounding before formatting avoids negative zero."""
    return f"format_string('POINT (%.6f %.6f)', round({longitude}, 6), round({latitude}, 6))"
