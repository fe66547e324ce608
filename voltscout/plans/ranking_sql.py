"""DuckDB reference queries for the ranking jobs."""

from voltscout.plans.views_sql import VIEWS, clean_stations, published, score_locations

_SCORE_CTES = f"""{VIEWS},
scores AS {score_locations("brazil")},
contenders AS (
    SELECT state, stations, cities, avg_power_kw, fast_dc_rate,
           stations / greatest(max(stations) OVER (), 1) AS relative_stations,
           avg_power_kw / greatest(max(avg_power_kw) OVER (), 1) AS relative_power
    FROM scores)
"""

TOP_STATES = f"{_SCORE_CTES} SELECT * FROM {published('scores')}"

STATE_DETAIL = f"{TOP_STATES} WHERE state = 'Parana'"

FILTER_MIN_FAST_RATE = f"{TOP_STATES} WHERE fast_dc_rate >= 40"

STATE_SCORE = f"{_SCORE_CTES} SELECT state, stations, cities, avg_power_kw, fast_dc_rate, score FROM scores"

KNOWN_STATES_OR_ALL = f"{_SCORE_CTES} SELECT * FROM contenders"

RECOMMENDED_STATE = f"{_SCORE_CTES} SELECT coalesce(arg_min(state, rank), 'Sem dados') AS recommended_state FROM scores"

STATE_METRICS = f"""{VIEWS}
SELECT state, count(id) AS stations, count(DISTINCT city_name) AS cities,
       avg(coalesce(kw, 0)) AS avg_power_kw, avg(fast::DOUBLE) * 100 AS fast_dc_rate
FROM brazil GROUP BY 1"""

WORLD_STATE_RANKING = f"""{VIEWS},
world AS (SELECT * FROM {clean_stations("charging_stations", "country = 'BR'")} WHERE country IS NOT NULL)
SELECT grp AS country_code, state, rank, stations, cities, avg_power_kw, fast_dc_rate, score
FROM {score_locations("world", within="country")} WHERE rank <= 20"""

CITY_RANKING = f"""{VIEWS},
in_cities AS (SELECT * FROM brazil WHERE state <> 'Nao informado' AND city_key IS NOT NULL)
SELECT grp AS state, city_key, rank, stations, avg_power_kw, fast_dc_rate, score
FROM {score_locations("in_cities", place="city_key", within="state")}"""

SCORE_WEIGHT_SENSITIVITY = f"""{_SCORE_CTES},
weighted AS (
    SELECT *, unnest(range(0, 101 - a, 5)) AS b FROM (SELECT *, unnest(range(0, 101, 5)) AS a FROM contenders)),
ranks AS (
    SELECT state, a, b, row_number() OVER (
        PARTITION BY a, b
        ORDER BY round(a * relative_stations + b * fast_dc_rate / 100 + (100 - a - b) * relative_power, 9) DESC, state
    )::INTEGER AS rank
    FROM weighted)
SELECT state, max(rank) FILTER (a = 55 AND b = 25) AS base_rank, min(rank) AS best_rank, max(rank) AS worst_rank,
       avg(rank) AS mean_rank, count(*) FILTER (rank = 1) AS wins
FROM ranks GROUP BY 1"""
