"""The cleaning rules and cleaned views that the DuckDB statements of this package build on.

The statements say in the plainest way what each job returns. They share no code with the jobs and
make no attempt to scale.
"""

from __future__ import annotations

import string

from voltscout.functions.cells import MISSING_TOKENS
from voltscout.operators.cleaning import MONTHS

MONTH_LIST = ", ".join(MONTHS)
MONTH_NAMES = str(list(MONTHS))

_ASCII_ALPHANUMERIC = string.ascii_letters + string.digits
_FULL_WIDTH_ALPHANUMERIC = "".join(
    chr(ord(letter) + 0xFEE0) for letter in _ASCII_ALPHANUMERIC
)


def null_if_missing(cell: str) -> str:
    """Null for a missing value."""
    return f"CASE WHEN {cell} NOT IN {MISSING_TOKENS} THEN {cell} END"


def number(cell: str) -> str:
    """A finite decimal number, else null."""
    value = rf"TRY_CAST(regexp_extract({cell}, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE)"
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def strip_whitespace(text: str) -> str:
    """Without white space at either end."""
    return rf"regexp_replace({text}, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')"


def parse_percentage(cell: str) -> str:
    """A number with an optional decimal comma and percent sign."""
    return number(f"replace(replace({strip_whitespace(cell)}, '%', ''), ',', '.')")


def match_key(text: str) -> str:
    """DuckDB has no NFKD, so of the compatibility forms only full-width letters and one ligature fold."""
    plain = f"replace(translate({text}, '{_FULL_WIDTH_ALPHANUMERIC}', '{_ASCII_ALPHANUMERIC}'), 'ﬁ', 'fi')"
    return rf"regexp_replace(lower(strip_accents({plain})), '[^\pL\pN]', '', 'g')"


def title_case(text: str) -> str:
    """Every run of letters capitalised."""
    return rf"array_to_string([upper(r[1]) || lower(r[2:]) FOR r IN regexp_extract_all({text}, '\pL+|\PL+')], '')"


def round_two_decimals(value: str) -> str:
    """The nearest hundredth."""
    return f"(round_even(({value}) * 100, 0) / 100)"


def percent_of(part: str, whole: str) -> str:
    """A percentage, or 0 without a whole."""
    return f"coalesce({part} / nullif({whole}, 0) * 100, 0)"


def distance_km(a: str, b: str) -> str:
    """The haversine distance between two rows that have a latitude and a longitude."""
    north, east = (
        f"pow(sin(radians({a}.{name} - {b}.{name}) / 2), 2)"
        for name in ("latitude", "longitude")
    )
    return f"(12742 * asin(least(1, sqrt({north} + cos(radians({a}.latitude)) * cos(radians({b}.latitude)) * {east}))))"


def clean_sales(table: str) -> str:
    """Every row of a sales table with numbers for its cells; ``year`` is null if it is not dated."""
    months = ", ".join(f"{number(month)} AS {month}" for month in MONTHS)
    return f"""(
        SELECT *, coalesce(list_sum([{MONTH_LIST}]), 0) AS month_sum, coalesce(stated_total, month_sum) AS total
        FROM (SELECT * EXCLUDE (total) REPLACE ({months}),
                     trunc({number("ano")})::INTEGER AS year, {number("total")} AS stated_total
              FROM {table}))"""


def clean_stations(table: str, aliases_apply: str = "true") -> str:
    """Raw station rows with their cleaned values beside them."""
    return f"""(
        SELECT s.*,
               CASE WHEN state_key IN ('', 'na', 'nan', 'none', 'null', 'naoinformado', 'notinformed') THEN 'unknown'
                    WHEN alias_key IS NULL THEN 'title' ELSE 'alias' END AS matched_by,
               CASE matched_by WHEN 'unknown' THEN 'Nao informado' WHEN 'alias' THEN state_name
                    ELSE {title_case(strip_whitespace("state_province"))} END AS state
        FROM (SELECT *, coalesce({match_key(null_if_missing("state_province"))}, '') AS state_key,
                     upper({null_if_missing("country_code")}) AS country,
                     coalesce({strip_whitespace(null_if_missing("city"))}, 'Nao informada') AS city_name,
                     nullif({match_key(null_if_missing("city"))}, '') AS city_key,
                     {number("power_kw")} AS kw,
                     coalesce(lower(is_fast_dc) IN ('true', '1', 'yes'), false) AS fast
              FROM {table}) s
        LEFT JOIN state_aliases ON alias_key = CASE WHEN {aliases_apply} THEN state_key END)"""


def score_locations(stations: str, place: str = "state", within: str = "''") -> str:
    """The metrics, score and rank of every ``place`` among those that share ``grp``."""
    return f"""(
        SELECT *, row_number() OVER (PARTITION BY grp ORDER BY round(score, 9) DESC, {place})::INTEGER AS rank
        FROM (SELECT *, 55 * (stations / greatest(max(stations) OVER (PARTITION BY grp), 1)) + 25 * fast_dc_rate / 100
                        + 20 * (avg_power_kw / greatest(max(avg_power_kw) OVER (PARTITION BY grp), 1)) AS score
              FROM (SELECT {within} AS grp, {place}, count(id) AS stations, count(DISTINCT city_name) AS cities,
                           avg(coalesce(kw, 0)) AS avg_power_kw, avg(fast::DOUBLE) * 100 AS fast_dc_rate
                    FROM {stations} GROUP BY 1, 2
                    QUALIFY {place} <> 'Nao informado' OR count(*) OVER (PARTITION BY grp) = 1)))"""


def published(scores: str) -> str:
    """The 20 best states, rounded."""
    return f"""(
        SELECT rank, state, stations, cities, {round_two_decimals("avg_power_kw")} AS avg_power_kw,
               {round_two_decimals("fast_dc_rate")} AS fast_dc_rate, {round_two_decimals("score")} AS attractiveness_score
        FROM {scores} WHERE rank <= 20)"""


HAS_VALID_COORDINATES = "abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0)"

VIEWS = f"""
WITH RECURSIVE
fleet AS (
    SELECT {null_if_missing("modelo")} AS model, {null_if_missing("fabricante")} AS manufacturer,
           coalesce({number("quantidade")}, 0) AS quantity, {parse_percentage("marketshare")} AS market_share
    FROM vehicle_fleet),
sheet_rows AS (SELECT *, {null_if_missing("fabricante")} AS manufacturer FROM {clean_sales("sales_sheets")}),
sales AS (SELECT * FROM sheet_rows WHERE year IS NOT NULL),
national AS (SELECT *, 0 AS sheet_id FROM {clean_sales("national_sales")} WHERE year IS NOT NULL),
stations AS {clean_stations("charging_stations")},
brazil AS (SELECT * FROM stations WHERE country = 'BR'),
located AS (
    SELECT * FROM (SELECT * REPLACE ({number("latitude")} AS latitude, {number("longitude")} AS longitude) FROM brazil)
    WHERE {HAS_VALID_COORDINATES}),
sold_towns AS (
    SELECT *, coalesce((SELECT sum(total) FROM sales WHERE sales.town_id = towns.town_id), 0) AS units_sold FROM towns),
located_towns AS (SELECT * FROM sold_towns WHERE {HAS_VALID_COORDINATES})
"""
