"""DuckDB reference queries for the cleaning jobs."""

from voltscout.plans.views_sql import (
    MONTH_LIST,
    VIEWS,
    match_key,
    number,
    parse_percentage,
    null_if_missing,
)

PREPARE_FLEET = f"{VIEWS} SELECT * FROM fleet"

PREPARE_SALES = f"{VIEWS} SELECT sheet_id, town_id, manufacturer, year, {MONTH_LIST}, total FROM sales"

PREPARE_STATIONS = f"""{VIEWS}
SELECT id, city_name AS city, country AS country_code, state, coalesce(kw, 0) AS power_kw, fast AS is_fast_dc
FROM stations"""

FILTER_COUNTRY = f"{PREPARE_STATIONS} WHERE country = 'BR'"

DROP_INVALID_YEARS = f"SELECT *, trunc({number('ano')})::INTEGER AS year FROM sales_sheets WHERE year IS NOT NULL"

BACKFILL_TOTAL = f"""{VIEWS}
SELECT sheet_id, year, stated_total, month_sum, total, stated_total IS NULL AS backfilled FROM sales"""

PARSE_MARKET_SHARE = f"""
SELECT marketshare, count(*) AS n_rows, {parse_percentage("marketshare")} AS market_share FROM vehicle_fleet GROUP BY 1"""

PARSE_FLAG = f"""{VIEWS}
SELECT is_fast_dc, count(*) AS n_rows, fast AS is_fast,
       fast OR coalesce(lower(is_fast_dc) IN ('false', '0', 'no'), false) AS readable
FROM stations GROUP BY ALL"""

CLEAN_LABELS = f"""{VIEWS}
SELECT country_code, city, count(*) AS n_rows, country AS clean_country_code, city_name AS clean_city
FROM stations GROUP BY ALL"""

NORMALIZE_STATES = f"""{VIEWS}
SELECT state_province AS raw_state, state, matched_by, count(*) AS n_rows FROM stations GROUP BY ALL"""

TITLE_CASE = f"""{VIEWS}
SELECT state_province AS raw_state, state, count(*) AS n_rows FROM stations WHERE matched_by = 'title' GROUP BY ALL"""

STATE_ALIAS_SUGGESTIONS = f"""{VIEWS},
misses AS (SELECT state_key, count(*) AS n_rows FROM brazil WHERE matched_by = 'title' GROUP BY 1),
compared AS (
    -- DuckDB counts edits in bytes, so each letter outside ASCII is first made a single byte.
    SELECT misses.*, state_name,
           levenshtein(regexp_replace(state_key, '[^a-z0-9]', '?', 'g'), {match_key("state_name")})::INTEGER AS n
    FROM misses LEFT JOIN state_aliases ON state_name <> 'Nao informado')
SELECT state_key, n_rows, CASE WHEN n <= 3 THEN state_name END AS suggested_state, CASE WHEN n <= 3 THEN n END AS edits
FROM compared QUALIFY row_number() OVER (PARTITION BY state_key ORDER BY n, state_name) = 1"""

TEXT_KEY = f"""
SELECT *, first_value(city) OVER (PARTITION BY match_key ORDER BY n_rows DESC, city) AS usual_spelling
FROM (SELECT city, {match_key("city")} AS match_key, count(*) AS n_rows
      FROM charging_stations WHERE {null_if_missing("city")} IS NOT NULL GROUP BY city)"""
