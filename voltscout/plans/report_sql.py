"""DuckDB reference queries for the report jobs."""

from voltscout.plans.market_sql import MARKET_VIEWS
from voltscout.plans.sales_sql import compound_growth, growth_series, unpivot_months
from voltscout.plans.views_sql import MONTH_NAMES, VIEWS, published, score_locations

_REPORT_CTES = f"""{MARKET_VIEWS},
ranking AS {published(score_locations("brazil"))},
years AS {growth_series("national")},
months AS (
    SELECT i::INTEGER AS month_idx, {MONTH_NAMES}[i] AS month, round_even(coalesce(sum(sold), 0), 0)::BIGINT AS units
    FROM range(1, 13) calendar(i) LEFT JOIN {unpivot_months("national")} ON month_idx = i GROUP BY i)
"""

KPI_SUMMARY = f"""{_REPORT_CTES},
best AS (SELECT * FROM months ORDER BY units DESC, month_idx LIMIT 1)
SELECT * EXCLUDE (top_5_share),
       (SELECT CASE WHEN count(*) = 0 THEN 0 ELSE max(cagr) END FROM {compound_growth("national")}) AS growth_cagr,
       (SELECT month FROM best) AS best_month, (SELECT units FROM best) AS best_month_units,
       (SELECT count(*) FROM brazil) AS br_station_count,
       coalesce((SELECT state FROM ranking WHERE rank = 1), 'Sem dados') AS recommended_state
FROM market"""

CHART_SERIES = f"""{_REPORT_CTES}
SELECT 'state_stations' AS chart, rank AS position, state AS label, stations::DOUBLE AS value, fast_dc_rate FROM ranking
UNION ALL SELECT 'manufacturer_share', rank, manufacturer, trunc(units), NULL FROM makers WHERE rank <= 8
UNION ALL SELECT 'yearly_sales', position, year::VARCHAR, units, NULL FROM years
UNION ALL SELECT 'yoy_growth', position, year::VARCHAR, growth, NULL FROM years
UNION ALL SELECT 'monthly_sales', month_idx, month, units, NULL FROM months"""

DASHBOARD_MODELS_EXPORT = f"""{MARKET_VIEWS}
SELECT rank, model AS modelo, manufacturer AS fabricante, units AS quantidade, market_share
FROM model_rows WHERE rank <= 12"""

DASHBOARD_STATES_EXPORT = f"{_REPORT_CTES} SELECT * RENAME (state AS estado) FROM ranking WHERE fast_dc_rate >= 40"

FORMAT_LOCALE = f"""{VIEWS}
SELECT model, manufacturer, replace(format('{{:,}}', trunc(quantity)::BIGINT), ',', '.') AS quantity_text,
       CASE WHEN tenths < 0 THEN '-' ELSE '' END || replace(format('{{:,}}', abs(tenths) // 10), ',', '.')
           || ',' || abs(tenths) % 10 AS share_text,
       '03/08/2026, 14:05:09' AS generated_text
FROM (SELECT *, round(coalesce(market_share, 0)::VARCHAR::DECIMAL(30, 12) * 10)::BIGINT AS tenths FROM fleet)"""
