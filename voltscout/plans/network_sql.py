"""DuckDB reference queries for the network and demand jobs."""

from voltscout.plans.views_sql import (
    VIEWS,
    match_key,
    null_if_missing,
    strip_whitespace,
)

STATION_COUNT = f"{VIEWS} SELECT count(*) AS br_station_count FROM brazil"

STATION_ROLLUP = f"""{VIEWS}
SELECT CASE grouping(country, state, city_name) WHEN 7 THEN 'world' WHEN 3 THEN 'country' WHEN 1 THEN 'state'
            ELSE 'city' END AS level,
       country AS country_code, state, city_name AS city, count(*) AS n_rows, count(id) AS stations,
       count(*) FILTER (fast) AS fast_rows, avg(coalesce(kw, 0)) AS avg_power_kw
FROM stations GROUP BY ROLLUP (country, state, city_name)"""

STATION_CONCENTRATION = f"""{VIEWS}
SELECT (row_number() OVER by_size)::INTEGER AS rank, *, sum(share) OVER by_size AS cumulative_share
FROM (SELECT state, count(*) AS n_rows, 100 * count(*) / sum(count(*)) OVER () AS share FROM brazil GROUP BY 1)
WHERE state <> 'Nao informado' WINDOW by_size AS (ORDER BY n_rows DESC, state)"""

POWER_STATISTICS = f"""{VIEWS}
SELECT country AS country_code, fast AS is_fast_dc, count(*) AS n_rows, avg(kw) AS mean_kw, stddev_samp(kw) AS std_kw,
       min(kw) AS min_kw, quantile_cont(kw, 0.25) AS p25_kw, quantile_cont(kw, 0.5) AS median_kw,
       quantile_cont(kw, 0.75) AS p75_kw, max(kw) AS max_kw
FROM stations WHERE kw IS NOT NULL GROUP BY 1, 2"""

CONNECTOR_MIX = f"""{VIEWS},
offers AS (
    SELECT state, count(*) OVER (PARTITION BY state) AS all_rows, lower({strip_whitespace("availability")}) AS status,
           list_distinct([nullif(upper({strip_whitespace("p")}), '')
                          FOR p IN string_split({null_if_missing("connectors")}, ';')]) AS plugs
    FROM brazil)
SELECT state, connector, count(*) AS n_rows, count(*) FILTER (status = 'operational') AS operational_rows,
       100 * count(*) / max(all_rows) AS share
FROM (SELECT *, unnest(CASE WHEN len(plugs) > 0 THEN plugs ELSE ['UNKNOWN'] END) AS connector FROM offers)
GROUP BY 1, 2"""

CARS_PER_STATION = f"""{VIEWS}
SELECT *, total_units / nullif(br_station_count, 0) AS cars_per_station,
       total_units / nullif(br_fast_count, 0) AS cars_per_fast_station
FROM (SELECT (SELECT trunc(coalesce(sum(quantity), 0))::BIGINT FROM fleet) AS total_units,
             count(*) AS br_station_count, count(*) FILTER (fast) AS br_fast_count
      FROM brazil)"""

_SUPPLY_VIEWS = f"""{VIEWS},
keyed_towns AS (
    SELECT *, town_id = min(town_id) OVER (PARTITION BY state_name, town_key) AS takes_stations
    FROM (SELECT *, {match_key("city")} AS town_key FROM sold_towns)),
supply AS (
    SELECT town_id, t.city, state_name AS state, count(fast) AS stations, count(*) FILTER (fast) AS fast_stations,
           units_sold, units_sold / nullif(count(fast), 0) AS units_per_station
    FROM keyed_towns t
    LEFT JOIN brazil s ON s.state = state_name AND city_key = CASE WHEN takes_stations THEN town_key END
    GROUP BY town_id, t.city, state_name, units_sold)
"""

TOWN_SUPPLY_DEMAND = f"{_SUPPLY_VIEWS} SELECT * FROM supply"

FIRST_MOVER_STATES = f"""{_SUPPLY_VIEWS}
SELECT *, n_towns >= median(n_towns) OVER () AND stations_per_town <= median(stations_per_town) OVER () AS first_mover
FROM (SELECT state, count(*) AS n_towns, count(*) FILTER (s.stations = 0) AS unserved_towns,
             sum(s.stations)::BIGINT AS stations,
             coalesce(sum(units_sold) FILTER (s.stations = 0), 0) AS unserved_units,
             sum(s.stations) / count(*) AS stations_per_town
      FROM supply s GROUP BY 1)"""


def _correlations_sql(group_key: str) -> str:
    sales_rank, stations_rank = (
        f"rank() OVER (PARTITION BY {group_key} ORDER BY {column}) + (count(*) OVER (PARTITION BY {group_key}, {column}) - 1) / 2"
        for column in ("units_sold", "stations")
    )
    return f"""count(*) AS n_towns, nullif(corr(units_sold, stations), 'NaN') AS pearson,
               nullif(corr(x, y), 'NaN') AS spearman
        FROM (SELECT *, {sales_rank} AS x, {stations_rank} AS y FROM supply)"""


SALES_INFRASTRUCTURE_CORRELATION = f"""{_SUPPLY_VIEWS}
SELECT 'state' AS scope, state, {_correlations_sql("state")} GROUP BY state
UNION ALL SELECT 'country', NULL, {_correlations_sql("true")}"""

DEMAND_HEAT_MAP = f"""{VIEWS},
cells AS (
    SELECT floor(4 * latitude)::INTEGER AS cell_y, floor(4 * longitude)::INTEGER AS cell_x,
           coalesce(sum(units_sold), 0) AS units_sold, count(fast) AS stations, coalesce(sum(kw), 0) AS power_kw
    FROM (FROM located_towns UNION ALL BY NAME FROM located) GROUP BY 1, 2)
SELECT a.*, sum(b.units_sold) AS near_units, sum(b.stations)::BIGINT AS near_stations,
       sum(b.units_sold) / nullif(sum(b.stations), 0) AS pressure
FROM cells a JOIN cells b ON abs(a.cell_y - b.cell_y) <= 1 AND abs(a.cell_x - b.cell_x) <= 1 GROUP BY ALL"""
