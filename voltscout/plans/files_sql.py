"""DuckDB reference queries for the file jobs that need no CSV parsing."""

from voltscout.plans.cleaning_sql import PREPARE_FLEET
from voltscout.plans.ranking_sql import STATE_SCORE
from voltscout.sources.layouts import LAYOUTS

SOURCE_FALLBACK_SCAN = f"""
WITH wanted AS (
    SELECT DISTINCT delivery_id, unnest({[layout.file_name for layout in LAYOUTS]}) AS file_name FROM landed_files),
candidates AS (
    SELECT *, string_split(file_path, '/')[-1] AS file_name,
           CASE WHEN starts_with(file_path, 'download/') THEN 1 WHEN file_path = 'docs/' || file_name THEN 2
                WHEN file_path = file_name THEN 3 END AS place
    FROM landed_files WHERE place IS NOT NULL)
SELECT delivery_id, file_name, coalesce(['download', 'docs', 'root'][place], 'missing') AS found_in, file_id, file_path
FROM wanted LEFT JOIN candidates USING (delivery_id, file_name)
QUALIFY row_number() OVER (
    PARTITION BY delivery_id, file_name ORDER BY place, file_path, landed_at DESC, file_id DESC) = 1"""

SOURCE_AUDIT_BUNDLE = f"""
SELECT f.delivery_id, file_name, file_id, f.file_path, strlen(file_text) AS size_bytes, sha256(file_text) AS sha256
FROM ({SOURCE_FALLBACK_SCAN}) JOIN landed_files f USING (file_id)
QUALIFY count(*) OVER (PARTITION BY f.delivery_id) = 3"""

CSV_SINK = """
SELECT nullif(modelo, '') AS modelo, nullif(fabricante, '') AS fabricante,
       nullif(quantidade, '') AS quantidade, nullif(marketshare, '') AS marketshare
FROM vehicle_fleet"""

CSV_SINK_SEMICOLON = PREPARE_FLEET

JSON_SINK = STATE_SCORE
