"""DuckDB reference queries for the streaming and history jobs, evaluated in batch over the full feed."""

from voltscout.operators.changes import STATION_VALUE_COLUMNS
from voltscout.plans.views_sql import VIEWS, clean_stations, published, score_locations

_STATION_COLUMN_LIST = ", ".join(STATION_VALUE_COLUMNS)

_UPDATE_CTES = f"""{VIEWS},
updates AS (
    SELECT DISTINCT * FROM station_updates
    WHERE id IS NOT NULL AND changed_at IS NOT NULL AND change_kind IN ('upsert', 'delete')),
merged AS (
    SELECT id, {_STATION_COLUMN_LIST}, update_id FROM updates
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, update_id DESC) = 1 AND change_kind = 'upsert'
    UNION ALL SELECT id, {_STATION_COLUMN_LIST}, NULL FROM charging_stations ANTI JOIN updates USING (id)),
raw_versions AS (
    SELECT *, (SELECT min(changed_at) FROM updates u
               WHERE u.id = v.id AND changed_at > coalesce(valid_from, '-infinity')) AS valid_to
    FROM (SELECT id, {_STATION_COLUMN_LIST}, update_id, changed_at AS valid_from FROM updates
          QUALIFY update_id = max(update_id) OVER (PARTITION BY id, changed_at) AND change_kind = 'upsert'
          UNION ALL SELECT id, {_STATION_COLUMN_LIST}, NULL, NULL FROM charging_stations) v),
versions AS {clean_stations("raw_versions")}
"""

STATIONS_UPSERT = f"{_UPDATE_CTES} SELECT * FROM merged"

STREAM_STATE_RANKING = f"""{_UPDATE_CTES},
network AS (SELECT * FROM {clean_stations("merged")} WHERE country = 'BR')
SELECT * FROM {published(score_locations("network"))}"""

STATION_HISTORY = f"""{_UPDATE_CTES}
SELECT id, update_id, valid_from, valid_to, city_name AS city, country AS country_code, state,
       coalesce(kw, 0) AS power_kw, fast AS is_fast_dc
FROM versions"""

STATE_RANK_HISTORY = f"""{_UPDATE_CTES},
months AS (
    SELECT DISTINCT date_trunc('month', changed_at)::DATE AS began, began + INTERVAL 1 MONTH AS ended FROM updates),
networks AS (
    SELECT * FROM months JOIN versions ON coalesce(valid_from < ended, true) AND coalesce(valid_to >= ended, true)
    WHERE country = 'BR')
SELECT grp AS month_start, state, rank, stations, avg_power_kw, fast_dc_rate, score
FROM {score_locations("networks", within="began")}"""

STREAM_STATION_ACTIVITY = f"""{_UPDATE_CTES}
SELECT changed_at::DATE AS day, count(*) FILTER (NOT late AND change_kind = 'upsert') AS upserts,
       count(*) FILTER (NOT late AND change_kind = 'delete') AS deletes,
       count(DISTINCT id) FILTER (NOT late) AS stations, count(*) FILTER (late) AS late_updates
FROM (SELECT *, published_at > changed_at + INTERVAL 48 HOUR AS late FROM updates) GROUP BY 1"""

STREAM_STATE_SALES = f"""{VIEWS}
SELECT coalesce(state_name, 'Nao informado') AS state, manufacturer, year, sum(total) AS units, count(*) AS n_rows
FROM sales LEFT JOIN towns USING (town_id) GROUP BY ALL"""
