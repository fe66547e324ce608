"""K-means clustering of stations by location and power.

Distances are Euclidean on z-scores, so that power (kW) does not dominate the coordinates (degrees).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from voltscout.functions.cells import number, null_if_missing
from voltscout.functions.geo import wkt_point
from voltscout.functions.sql import literal, named_columns
from voltscout.operators import kmeans
from voltscout.operators.cleaning import BRAZIL
from voltscout.operators.groups import (
    Keys,
    join_group_values,
    skew_safe_join,
    union_by_name,
)
from voltscout.workspace import checkpoint, create_literal_df

Centroid = tuple[float, float, float]

DEFAULT_NUM_CLUSTERS = 10
MAX_CLUSTERS = 14
FEATURES = ("latitude", "longitude", "power_kw")
Z_SCORE_COLUMNS = ("z_latitude", "z_longitude", "z_power")
CENTROID_COLUMNS = ("latitude_centro", "longitude_centro", "potencia_media_kw")

# Reference centroids (latitude, longitude, kW) that keep cluster IDs comparable between releases.
DEFAULT_CENTROIDS: tuple[Centroid, ...] = (
    (-29, -52, 20),
    (-25, -50, 150),
    (-23, -48, 20),
    (-22, -47, 300),
    (-21, -43, 20),
    (-20, -47, 60),
    (-14, -54, 25),
    (-9, -38, 160),
    (-8, -38, 20),
    (-4, -58, 25),
)

_Z_SCORE_EXPRS = [
    f"({name} - {name}_mean) / {name}_scale AS {z}"
    for name, z in zip(FEATURES, Z_SCORE_COLUMNS)
]


def select_complete_features(
    raw_df: DataFrame, country: str | None = BRAZIL
) -> DataFrame:
    """Select stations with numeric coordinates and power whose country code matches exactly (any code if None)."""
    predicate = (
        f"country_code = {literal(country)}"
        if country
        else f"{null_if_missing('country_code')} IS NOT NULL"
    )
    feature_exprs = ", ".join(f"{number(name)} AS {name}" for name in FEATURES)
    parsed_df = raw_df.filter(predicate).selectExpr(
        "id", "country_code", f"inline(array(struct({feature_exprs})))"
    )
    return parsed_df.dropna(subset=list(FEATURES))


def fit_scaler(features_df: DataFrame, by: Keys = ()) -> DataFrame:
    """Compute each feature's mean and population standard deviation; constant features get a scale of 1."""
    agg_exprs = {}
    for name in FEATURES:
        has_variance = f"min({name}) < max({name}) AND stddev_pop({name}) > 0"
        agg_exprs[f"{name}_mean"] = f"IF({has_variance}, avg({name}), min({name}))"
        agg_exprs[f"{name}_scale"] = f"IF({has_variance}, stddev_pop({name}), 1D)"
    return features_df.groupBy(*by).agg(*named_columns(**agg_exprs))


def standardize(features_df: DataFrame) -> DataFrame:
    """Add the z-score of each feature."""
    return join_group_values(features_df, fit_scaler(features_df)).selectExpr(
        *features_df.columns, *_Z_SCORE_EXPRS
    )


def fit(
    features_df: DataFrame,
    k_values: Sequence[int] = (DEFAULT_NUM_CLUSTERS,),
    starts: int = kmeans.STARTS,
    seed: int = kmeans.SEED,
) -> DataFrame:
    """Fit k-means for each country and k, standardizing per country. Cluster IDs follow ascending centroid order."""
    features_df = checkpoint(features_df).selectExpr("country_code AS group", *FEATURES)
    scaler_df = checkpoint(fit_scaler(features_df, ["group"]))
    points_df = skew_safe_join(features_df, scaler_df, ["group"]).selectExpr(
        "group", *_Z_SCORE_EXPRS
    )
    centroid_exprs = (
        f"centre[{axis}] * {name}_scale + {name}_mean AS {column}"
        for axis, (name, column) in enumerate(zip(FEATURES, CENTROID_COLUMNS))
    )
    cluster_id_expr = f"row_number() OVER (PARTITION BY country_code, k ORDER BY {', '.join(CENTROID_COLUMNS)}) - 1"
    return (
        kmeans.fit(points_df, k_values, starts, seed)
        .join(scaler_df, "group")
        .selectExpr(
            "group AS country_code", "k", *centroid_exprs, "n AS stations", "inertia"
        )
        .selectExpr(
            "country_code",
            "k",
            f"{cluster_id_expr} AS cluster",
            *CENTROID_COLUMNS,
            "stations",
            "inertia",
        )
    )


def collect_centroids(model_df: DataFrame) -> list[Centroid]:
    """Collect the k centroids of a single fitted model, ordered by cluster ID."""
    return [
        tuple(row[1:])
        for row in sorted(model_df.select("cluster", *CENTROID_COLUMNS).collect())
    ]


def compute_elbow_curve(models_df: DataFrame) -> DataFrame:
    """For each k in a sweep, return the lowest inertia found with at most k centroids."""
    totals_df = models_df.groupBy("country_code", "k").agg(
        *named_columns(total="sum(inertia)")
    )
    return totals_df.selectExpr(
        "country_code",
        "k",
        "min(total) OVER (PARTITION BY country_code ORDER BY k) AS inertia",
    )


def find_knee(curve_df: DataFrame) -> DataFrame:
    """Find the k at which each elbow curve lies farthest below the straight line between its endpoints."""
    window = "OVER (PARTITION BY country_code)"
    normalized_gain = f"try_divide(max(inertia) {window} - inertia, max(inertia) {window} - min(inertia) {window})"
    normalized_k = f"try_divide(k - min(k) {window}, max(k) {window} - min(k) {window})"
    scored_df = curve_df.selectExpr(
        "*", f"coalesce({normalized_gain} - {normalized_k}, 0D) AS bend"
    )
    return scored_df.groupBy("country_code").agg(
        *named_columns(k="min_by(k, (-bend, k))")
    )


def collect_feature_scales(features_df: DataFrame) -> Centroid:
    """Collect the scale factor used to standardize each feature."""
    return tuple(
        fit_scaler(features_df).select(*(f"{name}_scale" for name in FEATURES)).first()
    )


def assign(features_df: DataFrame, centroids: Sequence[Centroid]) -> DataFrame:
    """Add the nearest centroid's ID as ``cluster`` and the ``z_distance`` to it. Ties go to the lowest ID."""
    scales = collect_feature_scales(features_df)

    def build_squared_distance(centroid: Centroid) -> str:
        axes = zip(FEATURES, centroid, scales)
        return " + ".join(
            f"pow(({name} - {literal(float(value))}) / {literal(scale)}, 2)"
            for name, value, scale in axes
        )

    distances_expr = f"CAST(array({', '.join(map(build_squared_distance, centroids))}) AS ARRAY<DOUBLE>)"
    return features_df.selectExpr("*", f"{distances_expr} AS distances").selectExpr(
        *features_df.columns,
        "int(array_position(distances, array_min(distances))) - 1 AS cluster",
        "sqrt(array_min(distances)) AS z_distance",
    )


def refine_centroids(
    features_df: DataFrame,
    centroids: Sequence[Centroid] = DEFAULT_CENTROIDS,
    max_iter: int = 20,
) -> DataFrame:
    """Refine centroids with up to ``max_iter`` Lloyd iterations, preserving cluster IDs. Empty input returns no rows."""
    features_df = checkpoint(features_df.select(*FEATURES))
    scales = collect_feature_scales(features_df)
    points_df = features_df.selectExpr(
        *(
            f"{name} / {literal(scale)} AS {name}"
            for name, scale in zip(FEATURES, scales)
        )
    )
    fitted = (
        []
        if features_df.isEmpty()
        else kmeans.refine(points_df, np.divide(centroids, scales), max_iter)
    )
    rows = [
        (cluster, *(centroid * scales), n, inertia)
        for cluster, (centroid, n, inertia) in enumerate(fitted)
    ]
    schema = f"cluster int, {' double, '.join(CENTROID_COLUMNS)} double, stations bigint, inertia double"
    return create_literal_df(features_df.sparkSession, rows, schema)


def build_map_layer(labelled_df: DataFrame, centroids: Sequence[Centroid]) -> DataFrame:
    """Return labelled stations and their centroids as well-known text (WKT) points."""
    centroid_rows = [
        ("centre", cluster, *map(float, centroid))
        for cluster, centroid in enumerate(centroids)
    ]
    layers = [
        labelled_df.selectExpr("'station' AS kind", "id", "cluster", *FEATURES),
        create_literal_df(
            labelled_df.sparkSession,
            centroid_rows,
            f"kind string, cluster int, {' double, '.join(FEATURES)} double",
        ),
    ]
    return union_by_name(layers).selectExpr(
        "kind", "id", "cluster", "power_kw", f"{wkt_point()} AS wkt"
    )
