"""DuckDB reference queries for the nearest-neighbour jobs, using brute-force pairwise comparison."""

from voltscout.plans.views_sql import VIEWS, distance_km, percent_of

CHARGING_DESERTS = f"""{VIEWS}
SELECT *, coalesce(nearest_km > 50, true) AS is_desert
FROM (SELECT town_id, state_name AS state, population,
             (SELECT min({distance_km("t", "s")}) FROM located s) AS nearest_km,
             (SELECT min({distance_km("t", "s")}) FROM located s WHERE fast) AS nearest_fast_km
      FROM located_towns t)"""

POPULATION_COVERAGE = f"""
SELECT state, radius_km, sum(people)::BIGINT AS population,
       {percent_of("sum(people) FILTER (nearest_km <= radius_km)", "sum(people)")} AS share_near_station,
       {percent_of("sum(people) FILTER (nearest_fast_km <= radius_km)", "sum(people)")} AS share_near_fast
FROM (SELECT *, greatest(population, 0) AS people, unnest([5, 10, 25, 50])::DOUBLE AS radius_km
      FROM ({CHARGING_DESERTS}))
GROUP BY 1, 2"""

MISPLACED_STATIONS = f"""{VIEWS},
remote AS (
    SELECT id, latitude, longitude FROM located s
    WHERE NOT EXISTS (SELECT 1 FROM located_towns t WHERE {distance_km("t", "s")} <= 300)),
guesses AS (
    SELECT north, east, unnest(['swapped', 'latitude_sign', 'longitude_sign', 'both_signs']) AS slip,
           unnest([east, -north, north, -north]) AS latitude, unnest([north, east, -east, -east]) AS longitude,
           unnest(range(4)) AS preference
    FROM (SELECT DISTINCT latitude AS north, longitude AS east FROM remote)),
fixes AS (
    SELECT north, east, slip, g.latitude AS fixed_latitude, g.longitude AS fixed_longitude, town_id
    FROM guesses g JOIN located_towns t ON abs(g.latitude) <= 90 AND {distance_km("t", "g")} <= 50
    QUALIFY row_number() OVER (PARTITION BY north, east ORDER BY preference, {distance_km("t", "g")}, town_id) = 1)
SELECT * EXCLUDE (north, east) FROM remote LEFT JOIN fixes ON north = latitude AND east = longitude"""

STATE_FROM_COORDINATES = f"""{VIEWS}
SELECT id, latitude, longitude, town.town_id, town.state_name AS state, town.km AS distance_km
FROM (SELECT id, latitude, longitude,
             (SELECT min(struct_pack(km := {distance_km("t", "s")}, town_id, state_name))
              FROM located_towns t WHERE {distance_km("t", "s")} <= 50) AS town
      FROM located s WHERE state = 'Nao informado')"""
