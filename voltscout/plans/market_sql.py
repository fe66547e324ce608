"""DuckDB reference queries for the fleet jobs."""

from voltscout.plans.views_sql import (
    VIEWS,
    match_key,
    percent_of,
    strip_whitespace,
    round_two_decimals,
)


def ranked_totals_sql(group_column: str) -> str:
    """Build a subquery that ranks manufacturers or models by total units."""
    return f"""(
        SELECT row_number() OVER (ORDER BY sum(quantity) DESC, {group_column})::INTEGER AS rank, {group_column}, sum(quantity) AS units
        FROM fleet WHERE {group_column} IS NOT NULL GROUP BY {group_column})"""


def scaled_top_ten_sql(group_column: str) -> str:
    """Build a subquery for the top ten rows of ``ranked_totals_sql``, with units min-max scaled to [0, 1]."""
    return f"""(
        SELECT *,
               coalesce((units - min(units) OVER ()) / nullif(max(units) OVER () - min(units) OVER (), 0), 0) AS scaled
        FROM {ranked_totals_sql(group_column)} WHERE rank <= 10)"""


MARKET_VIEWS = f"""{VIEWS},
makers AS {ranked_totals_sql("manufacturer")},
model_rows AS (
    SELECT row_number() OVER (
               ORDER BY quantity DESC, model NULLS LAST, manufacturer NULLS LAST, shown)::INTEGER AS rank,
           model, manufacturer, trunc(quantity)::BIGINT AS units, shown AS market_share
    FROM (SELECT *, {round_two_decimals("coalesce(market_share, 0)")} AS shown FROM fleet)),
market_sums AS (
    SELECT trunc(coalesce(sum(quantity), 0))::BIGINT AS total_units, count(DISTINCT model) AS total_models,
           count(DISTINCT manufacturer) AS total_manufacturers,
           coalesce((SELECT manufacturer FROM makers WHERE rank = 1), 'Sem dados') AS top_manufacturer,
           coalesce((SELECT trunc(units)::BIGINT FROM makers WHERE rank = 1), 0) AS top_manufacturer_units,
           (SELECT sum(units) FROM makers WHERE rank <= 5) AS top_5_units, count(*) AS n_rows
    FROM fleet),
market AS (
    SELECT * EXCLUDE (top_5_units, n_rows),
           {round_two_decimals(percent_of("top_manufacturer_units", "total_units"))} AS top_manufacturer_share,
           {round_two_decimals(percent_of("top_5_units", "total_units"))} AS top_5_share,
           CASE WHEN n_rows = 0 THEN 'Sem dados' ELSE (SELECT model FROM model_rows WHERE rank = 1) END AS top_model,
           coalesce((SELECT units FROM model_rows WHERE rank = 1), 0) AS top_model_units
    FROM market_sums)
"""

MARKET_SUMMARY = f"{MARKET_VIEWS} SELECT * FROM market"

FLEET_TOTALS = (
    f"{MARKET_VIEWS} SELECT total_units, total_models, total_manufacturers FROM market"
)

LEADER_SHARE = f"{MARKET_VIEWS} SELECT top_manufacturer, top_manufacturer_units, top_manufacturer_share FROM market"

TOP_K_CONCENTRATION = f"{MARKET_VIEWS} SELECT top_5_share FROM market"

TOP_MODEL = f"{MARKET_VIEWS} SELECT top_model, top_model_units FROM market"

TOP_MODEL_ROWS = f"{MARKET_VIEWS} SELECT * FROM model_rows WHERE rank <= 50"

TOP_MANUFACTURERS = f"{MARKET_VIEWS} SELECT * FROM makers WHERE rank <= 8"

TOP_MODELS_GROUPED = (
    f"{VIEWS} SELECT * FROM {ranked_totals_sql('model')} WHERE rank <= 10"
)

MINMAX_SCALE = f"{VIEWS} SELECT * FROM {scaled_top_ten_sql('manufacturer')}"

MANUFACTURER_TOTALS = f"""{MARKET_VIEWS}
SELECT rank, manufacturer, trunc(makers.units)::BIGINT AS units,
       (SELECT count(DISTINCT model) FROM fleet WHERE fleet.manufacturer = makers.manufacturer) AS models,
       {percent_of("makers.units", "(SELECT sum(quantity) FROM fleet)")} AS share,
       {percent_of("sum(makers.units) OVER (ORDER BY rank)", "(SELECT sum(quantity) FROM fleet)")} AS cumulative_share
FROM makers"""

TOP_MODELS_PER_MANUFACTURER = f"""{VIEWS}
SELECT manufacturer, row_number() OVER (PARTITION BY manufacturer ORDER BY units DESC, model)::INTEGER AS rank,
       model, units, {percent_of("units", "all_units")} AS share
FROM (SELECT manufacturer, model, sum(quantity) AS units,
             sum(sum(quantity)) OVER (PARTITION BY manufacturer) AS all_units
      FROM fleet GROUP BY 1, 2)
WHERE manufacturer IS NOT NULL AND model IS NOT NULL QUALIFY rank <= 10"""

FLEET_CORRECTION = f"""{VIEWS},
prefixes AS (SELECT DISTINCT upper({strip_whitespace("manufacturer")}) || ' ' AS prefix FROM fleet),
names AS (SELECT *, upper({strip_whitespace("model")}) AS name FROM fleet),
cuts AS (
    SELECT *, coalesce((SELECT max(length(prefix)) FROM prefixes WHERE starts_with(name, prefix)), 0) AS cut
    FROM names),
keyed AS (SELECT *, {match_key("name[cut + 1:]")} AS model_key FROM cuts),
sums AS (
    SELECT *, sum(quantity) OVER (PARTITION BY model_key, model) AS of_model,
           sum(quantity) OVER (PARTITION BY model_key, manufacturer) AS of_maker
    FROM keyed WHERE model_key <> '')
SELECT model_key, first(model ORDER BY of_model DESC, model) AS model,
       first(manufacturer ORDER BY manufacturer IS NULL, of_maker DESC, manufacturer) AS manufacturer,
       sum(quantity) AS units, count(*) AS n_rows, count(DISTINCT model) AS spellings
FROM sums GROUP BY 1"""
