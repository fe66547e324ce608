"""DuckDB reference queries for the profiling and validation jobs."""

from voltscout.plans.quality import NUMERIC_COLUMNS
from voltscout.plans.views_sql import (
    HAS_VALID_COORDINATES,
    VIEWS,
    number,
    null_if_missing,
)

_NUMERIC_CELL_COUNTS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) - count(text) AS missing_cells,
               count(value) AS number_cells, count(text) - count(value) AS invalid_cells,
               min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
        FROM (SELECT {null_if_missing(column)} AS text, {number(column)} AS value FROM {table})"""
    for table, columns in NUMERIC_COLUMNS.items()
    for column in columns
)

COERCE_NUMERIC = f"SELECT * FROM ({_NUMERIC_CELL_COUNTS})"

DISTINCT_VALUES = f"""
SELECT 'fabricante' AS column_name, {null_if_missing("fabricante")} AS value FROM vehicle_fleet
UNION SELECT 'modelo', {null_if_missing("modelo")} FROM vehicle_fleet"""

PREVIEW_ROWS = "SELECT * FROM vehicle_fleet ORDER BY ALL NULLS LAST LIMIT 5"

SALES_TOTAL_CHECK = f"""{VIEWS}
SELECT sheet_id, count(*) AS n_rows, count(*) - count(year) AS dropped_rows,
       count(year) FILTER (stated_total IS NULL) AS backfilled_rows,
       count(year) FILTER (abs(stated_total - month_sum) > 0.5) AS mismatched_rows,
       count(DISTINCT year) FILTER (copies > 1) AS repeated_years,
       coalesce(max(year) - min(year) + 1 - count(DISTINCT year), 0) AS skipped_years
FROM (SELECT *, count(*) OVER (PARTITION BY sheet_id, year) AS copies FROM sheet_rows) GROUP BY 1"""

STATION_QUARANTINE = f"""{VIEWS},
faults AS (
    SELECT concat_ws(',',
        CASE WHEN id IS NULL THEN 'no_id' WHEN count(*) OVER (PARTITION BY id) > 1 THEN 'repeated_id' END,
        CASE WHEN regexp_full_match({null_if_missing("country_code")}, '[A-Za-z][A-Za-z]') IS NOT TRUE THEN 'bad_country' END,
        CASE WHEN state = 'Nao informado' THEN 'no_state' END,
        CASE WHEN city_key IS NULL THEN 'no_city' END,
        CASE WHEN ({HAS_VALID_COORDINATES}) IS NOT TRUE THEN 'bad_position' END,
        CASE WHEN (kw > 0) IS NOT TRUE THEN 'bad_power' END,
        CASE WHEN (fast OR lower(is_fast_dc) IN ('false', '0', 'no')) IS NOT TRUE THEN 'bad_flag' END) AS names
    FROM (SELECT * REPLACE ({number("latitude")} AS latitude, {number("longitude")} AS longitude) FROM stations))
SELECT coalesce(nullif(names, ''), 'ok') AS reasons, count(*) AS n_rows FROM faults GROUP BY 1"""
