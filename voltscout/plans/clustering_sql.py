"""DuckDB reference queries for the clustering jobs that need no model fitting."""

from voltscout.operators.clusters import FEATURES, DEFAULT_CENTROIDS, Z_SCORE_COLUMNS
from voltscout.plans.views_sql import number

_FEATURE_EXPRS = ", ".join(f"{number(name)} AS {name}" for name in FEATURES)
_SCALE_EXPRS = ", ".join(
    f"coalesce(nullif(stddev_pop({name}) OVER (), 0), 1) AS {name}_scale"
    for name in FEATURES
)
_Z_SCORE_EXPRS = ", ".join(
    f"({name} - avg({name}) OVER ()) / {name}_scale AS {z}"
    for name, z in zip(FEATURES, Z_SCORE_COLUMNS)
)
_SQUARED_DISTANCE = " + ".join(
    f"pow(({name} - c[{i}]) / {name}_scale, 2)" for i, name in enumerate(FEATURES, 1)
)
_CENTROIDS_LITERAL = str([list(centroid) for centroid in DEFAULT_CENTROIDS])

_VIEWS = f"""
WITH features AS (
    SELECT * FROM (SELECT id, {_FEATURE_EXPRS} FROM charging_stations WHERE country_code = 'BR')
    WHERE latitude + longitude + power_kw IS NOT NULL),
scaled AS (SELECT *, {_SCALE_EXPRS} FROM features),
labelled AS (
    SELECT id, latitude, longitude, power_kw, list_position(d, list_min(d)) - 1 AS cluster, list_min(d) AS z_distance
    FROM (SELECT *, [sqrt({_SQUARED_DISTANCE}) FOR c IN {_CENTROIDS_LITERAL}] AS d FROM scaled))
"""

COMPLETE_FEATURES = f"{_VIEWS} SELECT * FROM features"

STANDARDIZE_FEATURES = (
    f"{_VIEWS} SELECT id, latitude, longitude, power_kw, {_Z_SCORE_EXPRS} FROM scaled"
)

CLUSTER_ASSIGN = f"{_VIEWS} SELECT * FROM labelled"

CLUSTER_POINTS = f"""{_VIEWS}
SELECT kind, id, cluster, power_kw,
       replace(printf('POINT (%.6f %.6f)', longitude, latitude), '-0.000000', '0.000000') AS wkt
FROM (SELECT 'station' AS kind, id, cluster, latitude, longitude, power_kw FROM labelled
      UNION ALL
      SELECT 'centre', NULL, n::INTEGER, c[1], c[2], c[3]
      FROM (SELECT unnest({_CENTROIDS_LITERAL}) AS c, unnest(range(10)) AS n))"""
