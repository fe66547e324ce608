"""DuckDB reference queries for the sales jobs."""

from voltscout.plans.market_sql import scaled_top_ten_sql
from voltscout.plans.views_sql import (
    MONTH_LIST,
    MONTH_NAMES,
    VIEWS,
    percent_of,
    round_two_decimals,
)


def unpivot_months(table: str) -> str:
    """Return a subquery that unpivots the month columns into one row per input row and month."""
    return f"(SELECT *, unnest(range(1, 13))::INTEGER AS month_idx, unnest([{MONTH_LIST}]) AS sold FROM {table})"


def growth_series(table: str) -> str:
    """Return a subquery for each sheet's rounded yearly units, with their position and growth over the previous row."""
    growth_expr = round_two_decimals(
        "(units - lag(units) OVER series) / nullif(lag(units) OVER series, 0) * 100"
    )
    return f"""(
        SELECT sheet_id, (row_number() OVER series)::INTEGER AS position, year, units, {growth_expr} AS growth
        FROM (SELECT sheet_id, year, round_even(total, 0)::BIGINT AS units FROM {table})
        WINDOW series AS (PARTITION BY sheet_id ORDER BY year, units))"""


def compound_growth(table: str) -> str:
    """Return a subquery for each sheet's first and last yearly units and the CAGR between them."""
    cagr_expr = round_two_decimals(
        "(pow(last_units / first_units, 1 / (periods - 1)) - 1) * 100"
    )
    return f"""(
        SELECT *, CASE WHEN periods = 1 OR first_units <= 0 THEN 0
                       WHEN last_units >= 0 OR periods = 2 THEN {cagr_expr} END AS cagr
        FROM (SELECT sheet_id, count(*) AS periods, min(year) AS first_year, max(year) AS last_year,
                     arg_min(units, position) AS first_units, arg_max(units, position) AS last_units
              FROM {growth_series(table)} GROUP BY 1))"""


YOY_GROWTH = f"{VIEWS} SELECT * FROM {growth_series('sales')}"

YEARLY_SALES = f"{VIEWS} SELECT sheet_id, year, units FROM {growth_series('sales')}"

SALES_CAGR = f"{VIEWS} SELECT * FROM {compound_growth('sales')}"

DROP_LAST_YEAR = (
    f"{VIEWS} SELECT sheet_id, year, total FROM sales QUALIFY year < max(year) OVER ()"
)

MONTHLY_TOTALS = f"""{VIEWS}
SELECT town_id, month_idx, {MONTH_NAMES}[month_idx] AS month, round_even(coalesce(sum(sold), 0), 0)::BIGINT AS units
FROM {unpivot_months("sales")} GROUP BY 1, 2"""

BEST_MONTH = f"""{VIEWS}
SELECT sheet_id, month_idx, {MONTH_NAMES}[month_idx] AS month,
       round_even(coalesce(sum(sold) FILTER (year IS NOT NULL), 0), 0)::BIGINT AS units
FROM {unpivot_months("sheet_rows")} GROUP BY 1, 2
QUALIFY row_number() OVER (PARTITION BY sheet_id ORDER BY units DESC, month_idx) = 1"""

MONTHLY_SALES_SERIES = f"""{VIEWS}
SELECT *, sum(units) OVER (in_time RANGE 11 PRECEDING) AS rolling_units, sum(units) OVER in_time AS cumulative_units
FROM (SELECT town_id, year, month_idx, sum(sold) AS units
      FROM {unpivot_months("sales")} WHERE town_id IS NOT NULL AND sold IS NOT NULL GROUP BY ALL)
WINDOW in_time AS (PARTITION BY town_id ORDER BY year * 12 + month_idx)"""

SEASONAL_INDEX = f"""{VIEWS}
SELECT manufacturer, month_idx, avg(sold * 12 / month_sum) AS seasonal_index, count(*) AS n_rows
FROM {unpivot_months("sales")}
WHERE manufacturer IS NOT NULL AND list_count([{MONTH_LIST}]) = 12 AND month_sum > 0 GROUP BY ALL"""

MANUFACTURER_SHARE_BY_YEAR = f"""{VIEWS},
shares AS (
    SELECT year, manufacturer, sum(total) AS units,
           {percent_of("sum(total)", "sum(sum(total)) OVER (PARTITION BY year)")} AS share
    FROM sales GROUP BY 1, 2)
SELECT a.*, row_number() OVER (PARTITION BY a.year ORDER BY a.units DESC, a.manufacturer)::INTEGER AS rank,
       a.share - b.share AS share_change
FROM shares a LEFT JOIN shares b ON b.manufacturer = a.manufacturer AND b.year = a.year - 1
WHERE a.manufacturer IS NOT NULL"""

YEAR_TO_DATE_GROWTH = f"""{VIEWS},
cells AS {unpivot_months("sales")},
latest AS (SELECT year, month_idx FROM cells WHERE sold IS NOT NULL ORDER BY 1 DESC, 2 DESC LIMIT 1)
SELECT town_id, l.year, l.month_idx AS through_month,
       coalesce(sum(sold) FILTER (c.year = l.year AND c.month_idx <= l.month_idx), 0) AS units,
       coalesce(sum(sold) FILTER (c.year < l.year AND c.month_idx <= l.month_idx), 0) AS previous_units,
       100 * (units - previous_units) / nullif(previous_units, 0) AS growth
FROM cells c JOIN latest l ON c.year IN (l.year, l.year - 1) WHERE town_id IS NOT NULL GROUP BY 1, 2, 3"""

SALES_TRENDS_STUDY = f"""{VIEWS}
SELECT 'manufacturer' AS section, rank AS position, manufacturer AS label, units, scaled
FROM {scaled_top_ten_sql("manufacturer")}
UNION ALL SELECT 'model', * FROM {scaled_top_ten_sql("model")}
UNION ALL SELECT 'year', row_number() OVER (ORDER BY year, total)::INTEGER, year::VARCHAR, total, NULL
FROM national WHERE year < (SELECT max(year) FROM national)"""
